"""Streaming loads over landing folders split into several files: micro-batches of any
size, a stop and restart from the checkpoint, and a rerun give the batch load's table."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pyarrow.parquet as pq
import pytest

from rainline.plans.forecasts import load_hourly
from rainline.schemas import FORECAST_REPLIES
from rainline.sources.tables import read_table
from rainline.streaming.forecasts import ForecastIngest
from rainline.streaming.observations import ObservationIngest
from tests import brute
from tests.conftest import _norm, rows_of


def _land(src: str, order: str, parts: int, folder: str, duplicate_first: bool = False) -> list[str]:
    t = pq.read_table(src).sort_by(order)
    n = t.num_rows
    paths = []
    for i in range(parts):
        piece = t.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        p = os.path.join(folder, f"part-{i:04d}.parquet")
        paths.append(p)
        pq.write_table(piece, p)
    if duplicate_first:
        pq.write_table(t.slice(0, n // parts), os.path.join(folder, f"part-{parts:04d}.parquet"))
    return paths


@pytest.mark.parametrize("parts", [3, 7])
def test_forecast_stream_with_restart_equals_batch(spark, sf, parts):
    work = tempfile.mkdtemp(prefix="stream-test-")
    staging = os.path.join(work, "all")
    os.makedirs(staging)
    paths = _land(f"{sf}/forecast_replies.parquet", "landed_at", parts, staging, duplicate_first=True)
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    state = os.path.join(work, "state")
    base = read_table(spark, sf, "weather_forecast")
    half = len(paths) // 2
    for p in sorted(os.listdir(staging))[:half]:
        os.link(os.path.join(staging, p), os.path.join(landing, p))
    ForecastIngest(spark, base, state).run(landing, max_files_per_trigger=1)
    for p in sorted(os.listdir(staging))[half:]:
        os.link(os.path.join(staging, p), os.path.join(landing, p))
    ingest = ForecastIngest(spark, base, state)
    ingest.run(landing, max_files_per_trigger=1)
    want = sorted((tuple(_norm(v) for v in r) for r in brute.hourly_after_load(sf)), key=repr)
    assert rows_of(ingest.table()) == want
    ForecastIngest(spark, base, state).run(landing, max_files_per_trigger=2)
    assert rows_of(ingest.table()) == want


def test_observation_stream_with_restart_equals_batch(spark, sf):
    work = tempfile.mkdtemp(prefix="stream-test-")
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    staging = os.path.join(work, "all")
    os.makedirs(staging)
    _land(f"{sf}/observation_replies.parquet", "fetched_at", 4, staging, duplicate_first=True)
    names = sorted(os.listdir(staging))
    for p in names[:2]:
        os.link(os.path.join(staging, p), os.path.join(landing, p))
    state = os.path.join(work, "state")
    ObservationIngest(spark, state).run(landing, max_files_per_trigger=1)
    for p in names[2:]:
        os.link(os.path.join(staging, p), os.path.join(landing, p))
    ingest = ObservationIngest(spark, state)
    ingest.run(landing, max_files_per_trigger=1)
    want = sorted((tuple(_norm(v) for v in r) for r in brute.observations_after_load(sf)), key=repr)
    assert rows_of(ingest.table()) == want


def _reply(number: int, location: int, run: int, day: str, status: int = 200, plan: str = "hourly") -> tuple:
    """A made-up reply with one forecast at noon of ``day``."""
    body = {"WeatherForecasts": [{"location": {"lat": 1.0, "lon": 2.0},
                                  "forecasts": [{"time": f"{day}T12:00:00+07:00", "data": {"tc": number / 2}}]}]}
    held = {"reply_id": number, "coordinate_id": location, "plan": plan, "run_ts": dt.datetime(2026, 1, 1, run),
            "landed_at": dt.datetime(2026, 1, 2, 0, number), "req_lat": "1", "req_lon": "2", "status": status,
            "attempts": 1, "body": json.dumps(body) if status == 200 else None}
    return tuple(held.get(f.name) for f in FORECAST_REPLIES.fields)


def test_batches_without_rows_and_late_failures_equal_the_batch_load(spark, sf_small, tmp_path):
    batches = [[_reply(1, 1, 1, "2026-01-03", status=503)],  # failures only
               [_reply(2, 1, 1, "2026-01-03", plan="daily")],  # nothing of this plan
               [_reply(3, 2, 2, "2031-05-05"), _reply(4, 3, 2, "2026-01-04")],
               [_reply(5, 2, 2, "2031-05-06", status=500)]]  # empties 2031-05-05 again
    base, landing, state = read_table(spark, sf_small, "weather_forecast"), str(tmp_path / "landing"), str(tmp_path / "state")
    # A start that was cut short left a part of the table.
    base.limit(3).selectExpr("*", "date'2000-01-01' as forecast_day").write.partitionBy("forecast_day").parquet(f"{state}/target")
    for batch in batches:
        spark.createDataFrame(batch, FORECAST_REPLIES).coalesce(1).write.mode("append").parquet(landing)
        ingest = ForecastIngest(spark, base, state)
        ingest.run(landing)
        whole = load_hourly(spark, spark.read.schema(FORECAST_REPLIES).parquet(landing).where("plan = 'hourly'"), base)
        assert rows_of(ingest.table()) == rows_of(whole.table)
    assert {r["coordinate_id"] for r in whole.failures.collect()} == {1, 2}
