"""Edge cases of the column functions and DataFrame operators on small rows built here."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rainline.functions import clean_text, compass16, lenient_number, unit_short
from rainline.functions.segments import request_segments
from rainline.functions.time import local_date, parse_instant, parse_local_or_offset
from rainline.operators import merge
from rainline.operators.ids import continue_ids, first_seen_ids, gapless_ids, max_id, row_ids
from rainline.operators.nearest import near_pairs, nearest_point
from rainline.operators.shaping import collect_in_order, normalize_headers


def col_values(spark, values, fn, typ="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {typ}")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


def test_compass_bins_and_wrapping(spark):
    vals = ["0", "11.24", "11.25", "348.74", "348.75", "360", "-90", "725", " 45 "]
    assert col_values(spark, vals, compass16) == ["N", "N", "NNE", "NNW", "N", "N", "W", "N", "NE"]


def test_compass_rejects_missing_and_non_finite(spark):
    assert col_values(spark, [None, "", "abc", "NaN", "Infinity"], compass16) == [None] * 5
    assert col_values(spark, [float("nan"), float("inf"), None], compass16, "double") == [None] * 3


def test_lenient_number(spark):
    vals = [".96", " 7 ", "", "{}", "1d", "NaN", "inf", "-1.5e3", " 12　", None]
    assert col_values(spark, vals, lenient_number) == [0.96, 7.0, None, None, None, None, None, -1500.0, 12.0, None]


def test_clean_text_strips_unicode_space_only(spark):
    # Made-up names with tabs, no-break and ideographic spaces around inner spaces.
    vals = [None, "\t a b  ", "　ก ข\n", "x"]
    assert col_values(spark, vals, clean_text) == ["", "a b", "ก ข", "x"]
    twice = col_values(spark, vals, lambda c: clean_text(clean_text(c)))
    assert twice == ["", "a b", "ก ข", "x"]


def test_unit_short(spark):
    assert col_values(spark, ["THB/ kg.", "a/b/c", "kg", None, "THB/ กก."], unit_short) == ["kg", "b", None, None, "กก"]


def _segments(spark, h, n):
    plan = spark.createDataFrame([(1, h, n)], "id long, h int, n int")
    return [(r.day, r.hour, r.duration) for r in request_segments(plan, "h", F.col("n"), 12).orderBy("day", "hour").collect()]


def test_request_segments_examples(spark):
    assert _segments(spark, 14, 48) == [(0, 14, 10), (1, 0, 12), (1, 12, 12), (2, 0, 12), (2, 12, 2)]
    assert _segments(spark, 7, 48) == [(0, 7, 12), (0, 19, 5), (1, 0, 12), (1, 12, 12), (2, 0, 7)]
    assert _segments(spark, 23, 5) == [(0, 23, 1), (1, 0, 4)]
    assert _segments(spark, 5, 0) == []


@settings(max_examples=25, deadline=None)
@given(h=st.integers(0, 23), n=st.integers(1, 100))
def test_segments_tile_the_horizon(spark, h, n):
    segs = _segments(spark, h, n)
    assert sum(d for _, _, d in segs) == n
    pos = h
    for day, hour, dur in segs:
        assert day * 24 + hour == pos and 1 <= dur <= 12 and hour + dur <= 24
        pos += dur


def test_time_parsing_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2025-10-23T00:00:00+07:00",), ("2026-01-03T05:00:00Z",), ("junk",), (None,)], "t string")
        got = [r[0] for r in df.select(local_date(parse_instant(F.col("t")))).collect()]
        assert got == [dt.date(2025, 10, 23), dt.date(2026, 1, 3), None, None]
        loc = spark.createDataFrame([("2026-02-23 05:00:00",)], "t string").select(
            F.unix_timestamp(parse_local_or_offset(F.col("t")))).first()[0]
        assert loc == int(dt.datetime(2026, 2, 22, 22, 0, tzinfo=dt.timezone.utc).timestamp())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


TARGET = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.StringType()), T.StructField("w", T.StringType())])


def _state(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_upsert_last_row_wins_nulls_overwrite(spark):
    target = spark.createDataFrame([(1, "a", "keep")], TARGET)
    batch = spark.createDataFrame([(1, "b", 0), (1, None, 1), (2, "c", 2)], "k long, v string, o int")
    assert _state(merge.upsert(target, batch, ["k"], ["o"])) == [(1, None, "keep"), (2, "c", None)]
    assert _state(merge.upsert(target, batch.limit(0), ["k"], ["o"])) == [(1, "a", "keep")]


def test_upsert_appends_null_keys(spark):
    target = spark.createDataFrame([], TARGET)
    batch = spark.createDataFrame([(None, "x", 0), (None, "x", 1)], "k long, v string, o int")
    assert _state(merge.upsert(target, batch, ["k"], ["o"])) == [(None, "x", None), (None, "x", None)]


def test_upsert_columns_new_key_from_first_row(spark):
    target = spark.createDataFrame([(1, "a", "s")], TARGET)
    batch = spark.createDataFrame([(1, "b", "t", 0), (2, "c", "first", 1), (2, "d", "last", 2)], "k long, v string, w string, o int")
    got = merge.upsert(target, batch, ["k"], ["o"], update_cols=["v"], insert_from_first=True)
    assert _state(got) == [(1, "b", "s"), (2, "d", "first")]


def test_insert_ignore_first_row_and_stored_win(spark):
    target = spark.createDataFrame([(1, "a", None)], TARGET)
    batch = spark.createDataFrame([(1, "b", 0), (2, "c", 1), (2, "d", 2)], "k long, v string, o int")
    assert _state(merge.insert_ignore(target, batch, ["k"], ["o"])) == [(1, "a", None), (2, "c", None)]


def test_touch_stamps_matched_rows(spark):
    target = spark.createDataFrame([(1, "a", "old"), (2, "b", "old")], TARGET)
    batch = spark.createDataFrame([(1, "a", "old")], TARGET)
    got = merge.upsert(target, batch, ["k"], [F.lit(0)], touch=("w", F.lit("now")), unique_batch=True)
    assert _state(got) == [(1, "a", "now"), (2, "b", "old")]


def test_fill_defaults_keeps_explicit_null(spark):
    batch = spark.createDataFrame([(1, None)], "k long, v string")
    got = merge.fill_defaults(batch, TARGET, {"v": F.lit("dv"), "w": F.lit("dw")}).first()
    assert tuple(got) == (1, None, "dw")


def test_nearest_point_ties_nulls_and_far_points(spark):
    grid = spark.createDataFrame([(2, 0.0, 1.0), (1, 0.0, -1.0), (3, 50.0, 50.0), (4, None, 0.0)], "id long, latitude double, longitude double")
    locs = spark.createDataFrame([("a", 0.0, 0.0), ("b", None, 1.0), ("c", -80.0, -170.0)], "k string, lat double, lon double")
    got = {r.k: (r.coordinate_id, r.d2) for r in nearest_point(locs, "k", "lat", "lon", grid, out_d2="d2").collect()}
    assert got["a"] == (1, 1.0) and got["b"] == (None, None) and got["c"][0] == 1


def test_nearest_point_equals_brute_force(spark):
    rnd = random.Random(7)
    grid = [(i, rnd.uniform(5, 20), rnd.uniform(97, 106)) for i in range(300)]
    grid += [(300 + i, grid[i][1], grid[i][2]) for i in range(20)]  # repeated points
    locs = [(f"l{i}", rnd.uniform(0, 25), rnd.uniform(90, 110)) for i in range(200)]
    g = spark.createDataFrame(grid, "id long, latitude double, longitude double")
    l = spark.createDataFrame(locs, "k string, lat double, lon double")
    got = {r.k: r.coordinate_id for r in nearest_point(l, "k", "lat", "lon", g).collect()}
    for k, la, lo in locs:
        want = min(grid, key=lambda p: ((la - p[1]) ** 2 + (lo - p[2]) ** 2, p[0]))[0]
        assert got[k] == want


def test_far_locations_meet_few_grid_points(spark):
    # Locations with swapped coordinates lie far from every grid point.
    grid = spark.range(20_000).select(F.col("id").alias("__gid"), (5 + F.rand(1) * 15).alias("__glat"), (97 + F.rand(2) * 9).alias("__glon"))
    locations = spark.range(200).select(F.col("id").alias("__k"), (97 + F.rand(3) * 9).alias("__lat"), (5 + F.rand(4) * 15).alias("__lon"))
    assert 200 <= near_pairs(locations, grid).count() < 200 * 20_000 / 50


def test_a_stray_grid_point_adds_few_comparisons(spark):
    # One grid point has its coordinates swapped, which stretches the grid tenfold.
    grid = spark.range(50_000).select(F.col("id").alias("__gid"), (5 + F.rand(1) * 15).alias("__glat"), (97 + F.rand(2) * 9).alias("__glon"))
    stray = spark.createDataFrame([(50_000, 100.0, 13.0)], "__gid long, __glat double, __glon double")
    locations = spark.range(100).select(F.col("id").alias("__k"), (5 + F.rand(3) * 15).alias("__lat"), (97 + F.rand(4) * 9).alias("__lon"))
    plain, stretched = (near_pairs(locations, g).count() for g in (grid, grid.union(stray)))
    assert 100 <= stretched <= 2 * plain < 2_000


def test_nearest_point_without_grid_or_numbers(spark):
    shape = "id long, latitude double, longitude double"
    places = spark.createDataFrame([(1, 2.0, 3.0), (2, float("nan"), 3.0)], shape)
    none = nearest_point(places, "id", "latitude", "longitude", spark.createDataFrame([], shape))
    assert sorted((r.id, r.coordinate_id) for r in none.collect()) == [(1, None), (2, None)]
    itself = nearest_point(places, "id", "latitude", "longitude", places)
    assert {r.id: r.coordinate_id for r in itself.collect()} == {1: 1, 2: None}


def test_ids_gapless_and_first_seen(spark):
    df = spark.createDataFrame([(3, "B"), (1, "B"), (2, "A"), (4, None), (5, None)], "o long, p string").repartition(3)
    got = {r.o: r.pid for r in first_seen_ids(df, ["p"], "o", "PROV", "pid").collect()}
    assert got == {1: "PROV1", 3: "PROV1", 2: "PROV2", 4: "PROV3", 5: "PROV3"}
    ids = sorted(r.rid for r in gapless_ids(spark.range(0, 1000).repartition(7), ["id"]).collect())
    assert ids == list(range(1, 1001))
    rows = {r.o: r.sid for r in row_ids(df, ["o"], "SUBDIST", "sid").collect()}
    assert rows == {1: "SUBDIST1", 2: "SUBDIST2", 3: "SUBDIST3", 4: "SUBDIST4", 5: "SUBDIST5"}


def test_rows_that_break_declared_rules(spark):
    from rainline.operators.constraints import Rule, broken_rules, rule_counts

    rows = spark.createDataFrame([(1, "a", 5), (1, "a", 24), (None, "a", None), (None, "a", -1), (2, "äöü", 0), (3, None, 23), (3, None, 1)], "id long, name string, hour int")
    parent = spark.createDataFrame([(1,), (1,), (3,), (None,)], "key long")
    rules = [Rule("not_null", ("id",)), Rule("unique", ("id", "name")), Rule("reference", ("id",), parent=parent), Rule("range", ("hour",), 0, 23), Rule("length", ("name",), high=2)]
    broken = broken_rules(rows, rules)
    assert [r.n_bad for r in rule_counts(broken, rules).orderBy(F.expr("array_position(array('not_null', 'unique', 'reference', 'range', 'length'), rule)")).collect()] == [2, 2, 1, 2, 1]
    assert sorted((r.id or 0, r.hour or 0, r.broken) for r in broken.collect()) == [(0, -1, [0, 3]), (0, 0, [0]), (1, 5, [1]), (1, 24, [1, 3]), (2, 0, [2, 4])]
    assert broken_rules(rows.limit(0), rules).count() == 0


def test_max_and_continue_ids(spark):
    empty = spark.createDataFrame([], "id long")
    assert max_id(empty).first()[0] == 0
    stored = spark.createDataFrame([(41,), (7,)], "id long")
    new = spark.createDataFrame([("b",), ("a",)], "x string")
    assert {r.x: r.id for r in continue_ids(new, stored, ["x"]).collect()} == {"a": 42, "b": 43}
    assert {r.x: r.id for r in continue_ids(new, empty, ["x"]).collect()} == {"a": 1, "b": 2}


def test_collect_in_order_keeps_duplicates(spark):
    df = spark.createDataFrame([(1, "P", "2"), (2, "P", "1"), (3, "P", "2"), (4, None, "9")], "o long, p string, c string")
    assert [tuple(r) for r in collect_in_order(df, ["p"], "c", "o", "codes").collect()] == [("P", ["2", "1", "2"])]


def test_normalize_headers(spark):
    df = spark.createDataFrame([(1, 2)], "`  Province (Thai) ` int, `Postal Code` int")
    assert normalize_headers(df).columns == ["province_(thai)", "postal_code"]


def test_ids_stay_gapless_when_rows_carry_other_columns(spark):
    from pyspark.sql import functions as F

    from rainline.operators import ids

    # The text column makes rows of uneven size, so range boundaries are sampled anew.
    rows = spark.range(60_000).select(F.xxhash64("id").alias("k"), F.repeat(F.lit("x"), (F.col("id") % 50).cast("int")).alias("t"), F.lit(1).alias("n"))
    for _ in range(2):
        out = ids.gapless_ids(rows, ["k"], "rid").select("rid", "k").orderBy("k").toPandas()
        assert out["rid"].tolist() == list(range(1, 60_001))
    keyed = spark.range(40_000).select((F.col("id") % 15_000).alias("key"), F.col("id").alias("at"))
    seen = ids.first_seen_ids(keyed, ["key"], "at", "K", "kid").toPandas()
    assert (seen["kid"] == "K" + (seen["key"] + 1).astype(str)).all()
