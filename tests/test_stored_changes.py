"""Changes of the stored hourly table, one by one, against plain-Python statements of their
rules; and runs that are finished later."""

from __future__ import annotations

from collections import Counter

import pytest

from rainline.config import RunClock
from rainline.plans import forecasts
from rainline.plans.forecast_runs import resume_hourly, run_hourly
from rainline.plans.gazetteer import fill_gazetteer
from rainline.schemas import WEATHER_FORECAST
from rainline.sources.fetch import TransportError
from tests import brute
from tests.conftest import _norm, rows_of

KEY = ("coordinate_id", "forecast_datetime")


def _sorted(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def batch(folder):
    """The hourly rows to apply, in their order."""
    rows = brute.loaded_rows(brute.table(folder, "forecast_replies"), "hourly")
    return sorted(rows, key=lambda r: (r["run_ts"], r["landed_at"], r["reply_id"], r["block"], r["pos"]))


@pytest.fixture(scope="module")
def stored(folder):
    return {(r["coordinate_id"], r["forecast_datetime"]): r for r in brute.table(folder, "weather_forecast")}


def _table(rows):
    return _sorted(tuple(r[c] for c in brute.STORED_COLS) for r in rows)


def test_upsert_of_some_columns(spark, folder, batch, stored):
    stored, loose = {k: dict(r) for k, r in stored.items()}, []
    for row in batch:
        held = dict.fromkeys(brute.STORED_COLS) | {k: row[k] for k in KEY}
        if row["forecast_datetime"] is None:
            loose.append(held)
        else:
            held = stored.setdefault(tuple(row[k] for k in KEY), held)
        held.update({c: row[c] for c in ("tc", "rh", "slp", "updated_at")})
    applied = forecasts.upsert_supplied_columns(spark, folder)
    assert rows_of(applied.table) == _table([*stored.values(), *loose]) and applied.submitted == len(batch)


def test_upsert_with_an_update_list(spark, folder, batch, stored):
    stored = {k: dict(r) for k, r in stored.items()}
    for row in batch:
        if row["forecast_datetime"] is not None:
            stored.setdefault(tuple(row[k] for k in KEY), dict(row)).update(tc=row["tc"], updated_at=row["updated_at"])
    assert rows_of(forecasts.upsert_columns(spark, folder)) == _table(stored.values())


def test_insert_of_unseen_keys(spark, folder, batch, stored):
    stored = dict(stored)
    for row in batch:
        if row["forecast_datetime"] is not None:
            stored.setdefault(tuple(row[k] for k in KEY), row)
    assert rows_of(forecasts.insert_ignore(spark, folder)) == _table(stored.values())


def test_append_is_all_or_nothing_and_violations_are_counted(spark, folder, batch, stored):
    keys = Counter(tuple(row[k] for k in KEY) for row in batch)
    result = forecasts.append_checked(spark, folder)
    assert result.ok == (None not in {k[1] for k in keys} and max(keys.values()) == 1 and not keys.keys() & stored.keys())
    if not result.ok:
        assert rows_of(result.table) == _table(stored.values())
    known = {r["id"] for r in brute.table(folder, "coordinates")}
    want = [("not_null" if k[1] is None else "duplicate_key", *k, n) for k, n in keys.items() if k[1] is None or n > 1]
    want += [("foreign_key", *k, n) for k, n in keys.items() if k[0] not in known]
    assert rows_of(forecasts.constraint_check(spark, folder)) == _sorted(want)


def test_second_table_holds_the_loaded_rows(spark, folder, batch):
    rows = {tuple(row[k] for k in KEY): row for row in batch if row["forecast_datetime"] is not None}
    assert rows_of(forecasts.forecast_dual_write(spark, folder)) == _table(rows.values())


def test_completed_rows_and_failed_fetches(spark, folder, batch):
    rows = [r for plan in ("hourly", "daily") for r in brute.loaded_rows(brute.table(folder, "forecast_replies"), plan)]
    columns = ["reply_id", "block", "pos"]
    got = forecasts.drop_failed_locations(spark, folder).select(*columns, "coordinate_id", "tc", "run_ts")
    assert rows_of(got) == _sorted(tuple(r[c] for c in [*columns, "coordinate_id", "tc", "run_ts"]) for r in rows)
    got = {tuple(r)[:3]: r for r in forecasts.forecast_enrich(spark, folder).collect()}
    assert all(got[tuple(r[c] for c in columns)].wdfn == r["wdfn"] for r in rows)


def _service(failing: set):
    """A made-up service that refuses the hours in ``failing`` and counts nothing else."""
    def factory():
        def request(p: dict) -> tuple:
            if (p["date"], int(p["hour"])) in failing:
                return 404, "text/plain", "no"
            hours = ",".join('{"time": "%sT%02d:00:00+07:00", "data": {"tc": %d}}' % (p["date"], h, h) for h in range(int(p["hour"]), int(p["hour"]) + int(p["duration"])))
            return 200, "application/json", '{"WeatherForecasts": [{"forecasts": [' + hours + "]}]}"
        return request
    return factory


def test_interrupted_runs_are_finished_and_keep_all_replies(spark):
    from rainline.plans import forecast_runs
    from rainline.sources.forecasts import flatten_replies

    places = spark.createDataFrame([(1, 1.0, 100.0), (2, 2.0, 100.0)], "id long, latitude double, longitude double")
    none, quiet, policy = spark.createDataFrame([], WEATHER_FORECAST), {"sleep": lambda s: None}, forecast_runs.RetryPolicy()
    landed = None
    for day in ("2026-03-20", "2026-03-21"):
        requests = forecast_runs.hourly_requests(spark, places, RunClock.at_local(f"{day} 22:10:00"))
        new = forecast_runs.land_replies(requests, _service({("2026-03-22", 0)}), policy, **quiet)
        landed = new if landed is None else landed.union(new)
    assert landed.select("reply_id").distinct().count() == landed.count() == 2 * 2 * 5
    assert flatten_replies(landed).dropDuplicates(["reply_id", "block", "pos"]).count() == 2 * 2 * (48 - 12)
    lost = landed.where("hour(run_ts) <> 15 or req_date <> '2026-03-21' or req_hour <> 12")
    assert run_hourly(spark, places, none, RunClock.at_local("2026-03-20 22:10:00"), _service({("2026-03-22", 0)}), **quiet).table.count() == 0
    load, new = resume_hourly(spark, lost, none, _service(set()), **quiet)
    assert {(str(r.req_date), r.req_hour) for r in new.collect()} == {("2026-03-22", 0), ("2026-03-21", 12)}
    assert load.table.count() == 2 * 72 and load.failures.count() == 0
    again, more = resume_hourly(spark, lost.union(new), load.table, _service(set()), **quiet)
    assert more.count() == 0 and rows_of(again.table) == rows_of(load.table)


def _geocoder():
    """A made-up geocoder that knows ``here``, has no ``nowhere`` and never answers ``late``."""
    def request(p: dict) -> tuple:
        if p["query"].startswith("late"):
            raise TransportError("timed out")
        return 200, "application/json", '{"latitude": 1.5, "longitude": 2}' if p["query"] == "here, Thailand" else "{}"
    return request


def test_gazetteer_asks_for_each_name_once(spark):
    stored = spark.createDataFrame([(7, "known, Thailand", 3.0, 4.0, 0.5)], "place_id long, query string, latitude double, longitude double, importance double")
    names = spark.createDataFrame([("here",), ("nowhere",), ("late",), ("known",)], "name string")
    first = fill_gazetteer(names, stored, _geocoder, sleep=lambda s: None)
    assert {(r.name, r.attempts, r.answered) for r in first.asked.collect()} == {("here", 1, True), ("nowhere", 1, True), ("late", 5, False)}
    assert {tuple(r)[:4] for r in first.gazetteer.collect()} == {(7, "known, Thailand", 3.0, 4.0), (8, "here, Thailand", 1.5, 2.0), (9, "nowhere, Thailand", None, None)}
    second = fill_gazetteer(names, first.gazetteer, _geocoder, sleep=lambda s: None)
    assert [r.name for r in second.asked.collect()] == [r.name for r in second.silent.collect()] == ["late"]
