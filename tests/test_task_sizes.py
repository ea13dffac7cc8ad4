"""Work is dealt out by the number of rows, and tasks hold only a few large texts at once."""

from __future__ import annotations

import json
import re

from pyspark import TaskContext
from pyspark.sql import functions as F

from rainline.functions.angles import compass_label
from rainline.operators.nearest import LOCATIONS_HELD, near_pairs
from rainline.plans import forecasts
from rainline.schemas import DOUBLE_MEASURES, FORECAST_REPLIES
from rainline.sources import observations
from rainline.sources.fetch import fetch_requests
from rainline.sources.forecasts import reply_rows


def test_requests_from_one_partition_are_sent_by_several_tasks(spark):
    def transport():
        return lambda p: (200, "text/plain", str(TaskContext.get().partitionId()))

    replies = fetch_requests(spark.range(1000).coalesce(1), transport, ["id"], sleep=lambda s: None).collect()
    assert sorted(r.id for r in replies) == list(range(1000))
    assert len({r.body for r in replies}) > 1



def test_xml_payloads_are_parsed_a_few_at_a_time(spark):
    # Made-up feeds for this test: one station with one observation each.
    body = "<a><Stations><Station><StationNameThai>s</StationNameThai><Observation><Temperature>{}</Temperature></Observation></Station></Stations></a>"
    n = 9 * observations.PAYLOADS_HELD + 50
    feeds = spark.createDataFrame([(k, None, "text/xml", body.format(k)) for k in range(n)],
                                  "reply_id long, fetched_at timestamp, content_type string, body string").coalesce(1)
    rows = observations.xml_rows(feeds).select("reply_id", "tc").collect()
    assert sorted((r.reply_id, r.tc) for r in rows) == [(k, float(k)) for k in range(n)]



def test_fields_of_a_forecast_are_read_in_one_pass(spark):
    # A made-up reply: numbers as text, junk, JSON null, a coordinate and a time of the forecast's own.
    data = {"tc": " 30.5 ", "rh": "1d", "slp": None, "rain": 2, "cond": "3", "lat": None, "time": None}
    body = json.dumps({"WeatherForecasts": [{"location": {"lat": "7", "lon": 8}, "forecasts": [{"time": "t", "data": data}, {"time": "u", "data": []}]}]})
    values = {"reply_id": 1, "coordinate_id": 2, "req_lat": "1", "req_lon": "2", "status": 200, "body": body}
    rows = reply_rows(spark.createDataFrame([tuple(values.get(f.name) for f in FORECAST_REPLIES.fields)], FORECAST_REPLIES))
    first, second = rows.orderBy("pos").collect()
    assert (first.tc, first.rh, first.slp, first.rain, first.cond, first.lat, first.lon, first.time) == (30.5, None, None, 2.0, 3, None, 8.0, None)
    assert (second.tc, second.lat, second.lon, second.time) == (None, 7.0, 8.0, "u")
    optimized = rows._jdf.queryExecution().optimizedPlan().toString()
    assert optimized.count("try_variant_get(") < len(DOUBLE_MEASURES)
    # Plans list later steps first: a block's place is read before its forecasts become rows.
    assert optimized.index("$.forecasts") < optimized.index("$.location.lat")


def test_wind_labels_of_numbers_are_found_without_text(spark):
    winds = spark.createDataFrame([(0.0,), (11.25,), (348.75,), (-90.0,), (float("nan"),), (float("inf"),), (None,)], "degrees double")
    labels = winds.select(compass_label(F.col("degrees")).alias("label"))
    assert [r.label for r in labels.collect()] == ["N", "NNE", "N", "W", None, None, None]
    assert "regexp" not in labels._jdf.queryExecution().optimizedPlan().toString()



def test_tasks_of_the_nearest_point_search_follow_the_locations(spark):
    n = 3 * LOCATIONS_HELD
    places = spark.range(n).select(F.col("id").alias("__k"), (F.col("id") % 97 / 10).alias("__lat"), (F.col("id") % 89 / 10).alias("__lon"))
    grid = spark.range(400).select(F.col("id").alias("__gid"), (F.col("id") % 20 / 2).alias("__glat"), F.floor(F.col("id") / 20).cast("double").alias("__glon"))
    pairs = near_pairs(places, grid)
    assert pairs.select("__k").distinct().count() == n
    assert "REPARTITION_BY_NUM" in pairs._jdf.queryExecution().toString()



def test_a_task_of_the_nearest_point_search_holds_a_thousand_locations(spark):
    places = spark.range(4000).select(F.col("id").alias("__k"), (F.col("id") % 97 / 10).alias("__lat"), (F.col("id") % 89 / 10).alias("__lon"))
    grid = spark.range(20).select(F.col("id").alias("__gid"), F.col("id").cast("double").alias("__glat"), F.col("id").cast("double").alias("__glon"))
    assert re.search(r"hashpartitioning\(__k#\d+L?, 4\), REPARTITION_BY_NUM", near_pairs(places, grid)._jdf.queryExecution().toString())


def test_a_batch_for_several_steps_is_stored(spark, sf_small):
    plan = forecasts._ordered_batch(spark, sf_small, True)._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" not in plan and "Join" not in plan
