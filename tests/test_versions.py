"""Tables kept in versions: a load writes only the days it touches and all or nothing."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rainline.operators import merge
from rainline.operators.versions import VersionedTable
from tests.conftest import rows_of

SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("at", T.TimestampType()), T.StructField("value", T.StringType())])


def _rows(spark, rows):
    """Rows (id, local January day and hour, value); day 0 has no time."""
    return spark.createDataFrame([(i, dt.datetime(2026, 1, day, hour, tzinfo=dt.timezone(dt.timedelta(hours=7))) if day else None, v)
                                  for i, day, hour, v in rows], SCHEMA)


def _upsert(old, new):
    return merge.upsert(old, new, ["id", "at"], ["value"])


def _written(table):
    return {f for f in table.folders().values() if f}


def test_a_load_writes_only_the_days_it_touches(spark, tmp_path):
    stored = _rows(spark, [(i, 1 + i % 5, 3, "old") for i in range(20)] + [(99, 0, 0, "old")])
    table = VersionedTable(spark, str(tmp_path), SCHEMA, "at", stored)
    assert rows_of(table.read()) == rows_of(stored)
    after = table.merge(_rows(spark, [(0, 1, 3, "new"), (7, 3, 3, "new"), (50, 3, 0, "new")]), _upsert)
    want = _rows(spark, [(i, 1 + i % 5, 3, "new" if i in (0, 7) else "old") for i in range(20)] + [(99, 0, 0, "old"), (50, 3, 0, "new")])
    assert rows_of(after) == rows_of(want)
    assert {f.rsplit("=")[1] for f in _written(table)} == {"2026-01-01", "2026-01-03"}
    before = _written(table)
    table.merge(_rows(spark, [(50, 3, 0, "newer"), (98, 0, 0, "x")]), _upsert)
    assert len(_written(table) - before) == 2 and len(_written(table) & before) == 1
    assert rows_of(table.read(version=1)) == rows_of(want)
    assert sorted(r.id for r in table.read([dt.date(2026, 1, 1), None]).collect()) == [0, 5, 10, 15, 98, 99]


def test_a_load_that_stops_halfway_leaves_the_version_before(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SCHEMA, "at", cluster_by=["id"])
    first = table.merge(_rows(spark, [(1, 1, 1, "a"), (2, 2, 1, "b")]), _upsert)
    want = rows_of(first)
    fail = F.udf(lambda v: 1 / 0, "string")
    with pytest.raises(Exception):
        table.merge(_rows(spark, [(1, 1, 1, "c")]), lambda old, new: new.withColumn("value", fail("value")))
    os.makedirs(tmp_path / "versions" / "00000002")  # a list that was never finished
    (tmp_path / "versions" / "00000002" / "part-0.parquet").write_bytes(b"PAR1")
    assert table.versions() == [1] and rows_of(table.read()) == want
    table.merge(_rows(spark, [(3, 3, 1, "d")]), _upsert)
    assert table.versions() == [1, 3] and table.read().count() == 3


def test_emptied_days_and_empty_batches(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SCHEMA, "at", _rows(spark, [(1, 1, 1, "a"), (2, 2, 1, "b")]))
    table.merge(_rows(spark, []), _upsert)
    assert table.versions() == []
    table.replace(_rows(spark, []), [dt.date(2026, 1, 1)])
    assert [r.id for r in table.read().collect()] == [2]
