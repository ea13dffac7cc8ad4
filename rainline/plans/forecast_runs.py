"""Forecast runs from end to end: plan the requests, fetch and land the replies, load them;
and finish runs that were interrupted."""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainline.config import RunClock, new_run_dir
from rainline.functions.segments import request_segments
from rainline.functions.time import local_date, local_hour
from rainline.operators.store import staged
from rainline.plans.forecasts import Load, hourly_rows, hourly_table, load_hourly, load_rows, parse_replies, whole_fetches
from rainline.plans.locations import choose_locations, with_coordinates
from rainline.plans.maintenance import gate, purge_table
from rainline.schemas import HOURLY_KEY
from rainline.sources.fetch import RetryPolicy, fetch_requests
from rainline.sources.forecasts import FETCH_KEY

# What a request sends to the service.
REQUEST_PARAMS = ("lat", "lon", "date", "hour", "duration")
HORIZON, MOST_HOURS = 48, 12
CYCLE_REPORT = ("run_ts timestamp, locations long, failed long, inserted long, updated long, score double, missing_pct double, "
                "passed boolean, purged long, stored long")


def _pieces(fetches: DataFrame, horizon: int, most_hours: int) -> DataFrame:
    """The requests of fetches (``coordinate_id``, ``run_ts``, ``lat``, ``lon``) from the
    run's local hour on, ``date`` and ``hour`` naming where a piece starts."""
    pieces = request_segments(fetches, local_hour(F.col("run_ts")), horizon, most_hours)
    return pieces.withColumn("date", F.date_add(local_date(F.col("run_ts")), F.col("day")).cast("string")).drop("day")


def hourly_requests(spark: SparkSession, coordinates: DataFrame, run: RunClock, horizon: int = HORIZON, most_hours: int = MOST_HOURS) -> DataFrame:
    """Requests for the hours from the run's local hour on, for every location with both
    coordinates: ``coordinate_id``, ``run_ts`` and the columns of ``REQUEST_PARAMS``."""
    places = with_coordinates(spark, coordinates).select(
        F.col("id").alias("coordinate_id"), F.col("lat_text").alias("lat"), F.col("lon_text").alias("lon"), run.instant_col().alias("run_ts"))
    return _pieces(places, horizon, most_hours)


def unanswered(requests: DataFrame, parsed: DataFrame) -> DataFrame:
    """The requests without a readable reply among ``parsed`` (see ``parse_replies``), with
    ``tries``, the replies that each has already."""
    key = ["coordinate_id", "run_ts", "date", "hour", "duration"]
    held = parsed.select("coordinate_id", "run_ts", F.col("req_date").cast("string").alias("date"), F.col("req_hour").alias("hour"), "duration", "reply_id", "failed")
    answers = held.groupBy(*key).agg(F.count_distinct("reply_id").alias("tries"), F.min("failed").alias("open"))
    return requests.join(answers, key, "left").where(F.coalesce("open", F.lit(True))).drop("open").fillna(0, ["tries"])


def land_replies(requests: DataFrame, transport: Callable[[], Callable[[dict], tuple]], policy: RetryPolicy,
                 params: Sequence[str] = REQUEST_PARAMS, partitions: int | None = None, sleep: Callable[[float], None] = time.sleep) -> DataFrame:
    """Send the requests and store every raw reply beside its request, so that nothing
    later sends one again; the stored replies have the columns a load reads.

    A reply's id is made from its run, location and request and from how often that was
    answered before (``tries``), so ids stay unique over runs that are landed together. A
    reply counts as landed after ``after``, if the requests have that column.
    """
    for name, kind in (("tries", "long"), ("after", "timestamp")):
        if name not in requests.columns:
            requests = requests.withColumn(name, F.lit(0 if name == "tries" else None).cast(kind))
    replies = fetch_requests(requests, transport, list(params), policy, partitions, sleep).select(
        F.xxhash64("coordinate_id", F.lit("hourly"), "run_ts", "date", "hour", "duration", "tries").alias("reply_id"),
        "coordinate_id", F.lit("hourly").alias("plan"), "run_ts", F.greatest("landed_at", F.col("after") + F.expr("interval 1 second")).alias("landed_at"),
        F.col("lat").alias("req_lat"), F.col("lon").alias("req_lon"), F.col("date").cast("date").alias("req_date"),
        F.col("hour").alias("req_hour"), "duration", "status", "content_type", "attempts", "error", "body")
    return staged(replies, "forecast_replies")


def run_hourly(spark: SparkSession, coordinates: DataFrame, stored: DataFrame, run: RunClock,
               transport: Callable[[], Callable[[dict], tuple]], policy: RetryPolicy = RetryPolicy(),
               params: Sequence[str] = REQUEST_PARAMS, partitions: int | None = None,
               sleep: Callable[[float], None] = time.sleep) -> Load:
    """Request the next 48 hours of every location and load them into ``stored``.

    ``transport`` makes the function that sends a request (see ``rainline.sources.fetch``)
    and ``partitions`` bounds the requests in flight. A location with a failed request
    loads nothing and is listed in ``failures``.
    """
    requests = hourly_requests(spark, coordinates, run)
    return load_hourly(spark, land_replies(requests, transport, policy, params, partitions, sleep), stored)


def resume_hourly(spark: SparkSession, landed: DataFrame, stored: DataFrame, transport: Callable[[], Callable[[dict], tuple]],
                  policy: RetryPolicy = RetryPolicy(), params: Sequence[str] = REQUEST_PARAMS, partitions: int | None = None,
                  sleep: Callable[[float], None] = time.sleep) -> tuple[Load, DataFrame]:
    """Finish the hourly fetches among the ``landed`` replies and load them into ``stored``.

    Only requests without a readable reply are sent, whether their replies failed or never
    came. Every readable reply then loads; failed ones are passed over. Returns the load,
    whose ``failures`` are the fetches that still lack replies (``n_missing``), and the newly
    landed replies; with those among ``landed``, another call sends nothing.
    """
    parsed = parse_replies(landed)
    fetches = landed.groupBy(*FETCH_KEY).agg(F.max("req_lat").alias("lat"), F.max("req_lon").alias("lon"), F.max("landed_at").alias("after"))
    planned = _pieces(fetches, HORIZON, MOST_HOURS)
    new = land_replies(unanswered(planned, parsed), transport, policy, params, partitions, sleep)
    parsed = parsed.union(parse_replies(new))
    missing = unanswered(planned, parsed).groupBy(*FETCH_KEY).agg(F.count("*").alias("n_missing"))
    return load_rows(spark, parsed.where("pos is not null"), missing, stored), new


def forecast_cycle(spark: SparkSession, coordinates: DataFrame, stored: DataFrame, runs: Sequence[RunClock],
                   transport: Callable[[RunClock], Callable[[], Callable[[dict], tuple]]], policy: RetryPolicy = RetryPolicy(),
                   params: Sequence[str] = REQUEST_PARAMS, ids: Sequence[int] = (), partitions: int | None = None,
                   sleep: Callable[[float], None] = time.sleep) -> tuple[DataFrame, DataFrame]:
    """Scheduled forecast runs, each continuing the table that the last one stored.

    A run chooses its locations (see ``choose_locations``), fetches and loads their next
    hours, checks the table's quality and removes rows past their retention; a failed check
    stops nothing. ``transport`` gives the transport of a run. Returns one row of counts a
    run, and the table after the last. Loads and purges write only the days they touch.
    """
    path, report = new_run_dir(spark, "weather_forecast"), []
    table = hourly_table(spark, stored, path)
    for run in runs:
        as_of, before = run.local_text[:10], table.read().count()
        chosen = staged(coordinates.join(choose_locations(spark, coordinates, ids), "id", "left_semi"), "chosen_locations")
        requests = hourly_requests(spark, chosen, run)
        rows, failures = whole_fetches(parse_replies(land_replies(requests, transport(run), policy, params, partitions, sleep)))
        load = load_rows(spark, rows, failures, stored, path)
        n_loaded, n_after = hourly_rows(rows).select(*HOURLY_KEY).distinct().count(), load.table.count()
        checked = gate(load.table, as_of).first()
        left = purge_table(table, as_of).count()
        report.append((run.instant, with_coordinates(spark, chosen).count(), load.failures.count(), n_after - before, n_loaded - (n_after - before),
                       checked["score"], checked["missing_pct"], checked["passed"], n_after - left, left))
    return spark.createDataFrame(report, CYCLE_REPORT), table.read()
