"""Forecast and observation loads checked row for row against plain-Python statements
of the same rules (tests/brute.py)."""

from __future__ import annotations

import pytest

from rainline.plans import forecasts, observations
from tests import brute
from tests.conftest import _norm, rows_of


def _sorted(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_flatten_matches_python(spark, folder):
    got = rows_of(forecasts.forecast_flatten(spark, folder))
    cols = ["reply_id", "block", "pos", "coordinate_id", "lat", "lon", "time"] + brute.MEASURES + ["cond", "wdfn"]
    want = _sorted(tuple(r[c] for c in cols) for r in brute.flatten(brute.table(folder, "forecast_replies")))
    assert got == want


def test_fetch_failures_match_python(spark, folder):
    got = rows_of(forecasts.fetch_failures(spark, folder))
    bad = brute.failed_fetches(brute.table(folder, "forecast_replies"))
    want = _sorted((k[0], k[1], k[2], len(v[0]), len(v[1])) for k, v in bad.items())
    assert got == want


def test_hourly_load_matches_python(spark, folder):
    got = rows_of(forecasts.hourly_forecast_etl(spark, folder))
    assert got == _sorted(brute.hourly_after_load(folder))


def test_daily_load_matches_python(spark, folder):
    got = rows_of(forecasts.daily_forecast_etl(spark, folder))
    assert got == _sorted(brute.daily_after_load(folder))


def test_streaming_load_equals_batch_load(spark, folder):
    assert rows_of(forecasts.incremental_forecast_ingest(spark, folder)) == _sorted(brute.hourly_after_load(folder))


def test_observation_parse_matches_python(spark, folder):
    got = rows_of(observations.observations_mixed(spark, folder))
    cols = ["reply_id", "station_pos", "obs_pos", "station_name_th", "province", "date"] + [c for _, c in brute.OBS]
    want = _sorted(tuple(r[c] for c in cols) for r in brute.parse_observations(brute.table(folder, "observation_replies")))
    assert got == want


def test_observation_load_matches_python(spark, folder):
    got = rows_of(observations.current_observations_etl(spark, folder))
    assert got == _sorted(brute.observations_after_load(folder))


def test_observation_stream_equals_batch(spark, folder):
    got = rows_of(observations.incremental_observations_ingest(spark, folder))
    assert got == _sorted(brute.observations_after_load(folder))


def _service():
    """A made-up service that knows the temperature of every hour but refuses latitude 2."""
    def request(p: dict) -> tuple:
        if p["lat"] == "2.0":
            return 404, "text/plain", "unknown"
        hours = ",".join('{"time": "%sT%02d:00:00+07:00", "data": {"tc": %d}}' % (p["date"], h, h)
                         for h in range(int(p["hour"]), int(p["hour"]) + int(p["duration"])))
        return 200, "application/json", '{"WeatherForecasts": [{"forecasts": [' + hours + "]}]}"

    return request


def test_a_run_fetches_and_loads(spark):
    from rainline.config import RunClock
    from rainline.plans.forecast_runs import run_hourly
    from rainline.schemas import WEATHER_FORECAST

    places = spark.createDataFrame([(1, 1.0, 100.0), (2, 2.0, 100.0), (3, None, 100.0)], "id long, latitude double, longitude double")
    load = run_hourly(spark, places, spark.createDataFrame([], WEATHER_FORECAST), RunClock.at_local("2026-03-20 22:10:00"), _service, sleep=lambda s: None)
    rows = load.table.orderBy("forecast_datetime").collect()
    assert [(r.coordinate_id, r.tc) for r in rows] == [(1, float((22 + k) % 24)) for k in range(48)]
    assert {r.coordinate_id for r in load.failures.collect()} == {2}


def test_only_repeated_replies_are_searched_for_copies(spark):
    # Made-up parsed replies: "a" and those without an id are stored twice, "d" holds no forecast.
    rows = [("a", 0, 0, 1.0), ("a", 0, 1, 2.0)] * 2 + [("b", 0, 0, 3.0), ("b", 1, 0, 4.0), (None, 0, 0, 5.0), (None, 0, 0, 5.0), ("d", None, None, None)]
    parsed = spark.createDataFrame(rows, "reply_id string, block int, pos int, tc double")
    once = forecasts.without_copies(parsed.where("pos is not null"), parsed)
    assert sorted(once.collect(), key=repr) == sorted({r for r in rows if r[2] is not None}, key=repr)
    plan = once._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Aggregate") < plan.index("LeftSemi")  # copies are looked for among the matches alone


def test_both_tables_are_written_from_one_choice_of_rows(spark, sf_small, monkeypatch):
    seen, write = [], forecasts.upsert_winners
    monkeypatch.setattr(forecasts, "upsert_winners", lambda table, winners, key: seen.append(winners) or write(table, winners, key))
    forecasts.forecast_dual_write(spark, sf_small)
    assert len(seen) == 2
    assert not any("Aggregate" in w._jdf.queryExecution().optimizedPlan().toString() for w in seen)
