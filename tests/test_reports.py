"""Reports compared with plain-Python statements of their rules, and the market job run
for two ranges in turn."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from rainline.operators.store import export_csv
from rainline.plans import geography, prices, reports
from rainline.sources.observations import payload_rows, unparsable_payloads, xml_rows
from rainline.sources.tables import read_table
from tests import brute
from tests.conftest import _norm, rows_of


def _same(df, want) -> None:
    assert rows_of(df) == sorted((tuple(_norm(v) for v in r) for r in want), key=repr)


def _by_run(tables_dir: str) -> dict:
    """Location and hour: the last landed forecast of each run."""
    found = defaultdict(dict)
    rows = [r for r in brute.loaded_rows(brute.table(tables_dir, "forecast_replies"), "hourly") if r["forecast_datetime"]]
    for r in sorted(rows, key=lambda r: (r["landed_at"], r["reply_id"], r["block"], r["pos"])):
        found[r["coordinate_id"], r["forecast_datetime"]][r["run_ts"]] = r
    return found


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_forecast_revisions(spark, data_root, folder):
    want = []
    for key, runs in _by_run(f"{data_root}/{folder}").items():
        moved = []
        for c in ("tc", "rain"):
            values = [runs[t][c] for t in sorted(runs) if runs[t][c] is not None]
            moved += [values[-1] - values[0], max(values) - min(values)] if len(values) > 1 else [None, None]
        want.append((*key, len(runs), *moved))
    got = reports.forecast_revisions(spark, f"{data_root}/{folder}")
    rounded = [F.round(c, 6) for c in got.columns[3:]]
    _same(got.select(*got.columns[:3], *rounded), [(*r[:3], *(None if v is None else round(v, 6) + 0.0 for v in r[3:])) for r in want])


def test_observation_quality(spark, sf):
    days = defaultdict(list)
    for row in brute.observations_after_load(sf):
        days[row[2] and row[2].astimezone(brute.LOCAL).date()].append(row)
    at = {c: 3 + k for k, (_, c) in enumerate(brute.OBS)}
    want = []
    for day, rows in days.items():
        held = [sum(r[at[c]] is not None for r in rows) for c in ("tc", "rh", "slp")]
        want.append((day, len(rows), *held, *(math.floor(n * 10000 / len(rows) + 0.5) / 100 for n in held)))
    _same(reports.observation_quality(spark, sf), want)


def test_forecast_verification(spark, sf):
    stations = {}
    for s in brute.table(sf, "stations"):
        k = (brute.clean(s["StationNameThai"]), brute.clean(s["Province"]))
        stations[k] = min(s["StationID"], stations.get(k, s["StationID"]))
    near = {r["station_id"]: r["coordinate_id"] for r in geography.nearest_station_points(spark, sf).collect()}
    runs, pairs = _by_run(sf), defaultdict(list)
    for row in brute.observations_after_load(sf):
        station, tc = stations.get(row[:2]) if all(row[:2]) else None, row[4]
        for run, f in runs.get((near.get(station), row[2]), {}).items():
            ahead = row[2] - run.replace(minute=0, second=0, microsecond=0)
            if ahead.total_seconds() >= 0 and None not in (tc, f["tc"]):
                pairs[station, ahead.days].append((f["tc"], tc))
    assert pairs
    _same(reports.forecast_verification(spark, sf), [
        (*k, len(p), sum(f for f, _ in p) / len(p), sum(o for _, o in p) / len(p), sum(abs(f - o) for f, o in p) / len(p),
         math.sqrt(sum((f - o) ** 2 for f, o in p) / len(p))) for k, p in pairs.items()])


def test_province_forecast(spark, sf):
    subdistricts = geography.subdistricts_dim(spark, sf).collect()
    names = {r["province_id"]: r["province"] for r in geography.location_hierarchy(spark, sf).collect()}
    served, stored = defaultdict(set), defaultdict(list)
    for r in subdistricts:
        served[r["province_id"]].add(r["coordinate_id"])
    for f in brute.table(sf, "weather_forecast"):
        stored[f["coordinate_id"], f["forecast_datetime"].astimezone(brute.LOCAL).date()].append(f)
    found = defaultdict(list)
    for province, locations in served.items():
        for (location, day), rows in stored.items():
            if location in locations:
                found[province, day].append(rows)
    want = []
    for (province, day), groups in found.items():
        tc = [f["tc"] for rows in groups for f in rows if f["tc"] is not None]
        rain = [[f["rain"] for f in rows if f["rain"] is not None] for rows in groups]
        rain = [sum(r) for r in rain if r]
        want.append((province, day, names[province], len(groups), min(tc, default=None), max(tc, default=None),
                     sum(rain) / len(rain) if rain else None))
    _same(reports.province_forecast(spark, sf), want)


def test_market_job_continues_its_tables(spark, sf, tmp_path):
    mapping = str(tmp_path / "mapping")
    export_csv(read_table(spark, sf, "mapping_list").coalesce(1), mapping)
    first = prices.refresh_market(spark, sf, mapping, start="2025-12-01", end="2025-12-20")
    second = prices.refresh_market(spark, sf, mapping, first, "2025-12-15", "2025-12-31")
    before, after = first.prices.collect(), second.prices.collect()
    ids = [r["id"] for r in after]
    assert len(set(ids)) == len(ids)
    highest = max(r["id"] for r in before)
    early = {r["id"]: r for r in after if r["id"] <= highest}
    assert all(early[r["id"]] == r for r in before if r["date"].day < 15 or r["product_id"] is None)
    assert all(r["date"].day < 15 or r["product_id"] is None for r in early.values())
    assert max(r["date"].day for r in after) == 31


def test_xml_stations_at_any_depth_in_document_order(spark):
    # Made-up feeds: empty, nested and repeated lists, and one that is cut off.
    station = "<Station><StationNameThai>{}</StationNameThai>{}<Observation><Temperature unit='c'>1.5</Temperature></Observation></Station>"
    nested = station.format("a", "<Stations>" + station.format("b", "") + "</Stations>")
    body = f"<r><Stations /><x><Stations>{nested}{station.format('c', '')}</Stations></x>{station.format('no', '')}<Stations>{station.format('d', '')}</Stations></r>"
    feeds = spark.createDataFrame([(1, None, body), (2, "text/xml", body[:-9]), (3, None, None), (4, "application/JSON", "{")],
                                  "reply_id long, content_type string, body string").withColumn("fetched_at", F.current_timestamp())
    got = xml_rows(feeds).where("parsed").orderBy("station_pos").collect()
    assert [(r["reply_id"], r["station_pos"], r["station_name_th"], r["tc"]) for r in got] == [(1, k, n, 1.5) for k, n in enumerate("abcd")]
    assert {(r["reply_id"], r["format"]) for r in unparsable_payloads(payload_rows(feeds)).collect()} == {(2, "xml"), (3, "xml"), (4, "json")}


def test_alert_spells_match_python(spark, sf_small):
    names = {r["id"]: r["location_name"] for r in brute.table(sf_small, "coordinates")}
    rows = [dict(zip(brute.STORED_COLS, r)) for r in brute.hourly_after_load(sf_small)]
    want, open_spells = [], {}
    for row in sorted(rows, key=lambda r: r["forecast_datetime"]):
        for kind, measure, least in (("heat", "tc", 35), ("rain", "rain", 5), ("wind", "ws10m", 5)):
            value, at, key = row[measure], row["forecast_datetime"], (row["coordinate_id"], kind)
            if value is None or value < least:
                continue
            spell = open_spells.get(key)
            if spell is None or (at - spell[3]).total_seconds() > 3 * 3600:
                spell = open_spells[key] = [*key, at, at, 0, value, at, names.get(key[0])]
                want.append(spell)
            spell[3], spell[4] = at, spell[4] + 1
            if value > spell[5]:
                spell[5:7] = value, at
    assert want and rows_of(reports.weather_alerts(spark, sf_small)) == sorted((tuple(_norm(v) for v in w) for w in want), key=repr)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_forecast_correction_uses_only_past_errors(spark, data_root, folder):
    sf = f"{data_root}/{folder}"
    stations = {}
    for s in brute.table(sf, "stations"):
        k = (brute.clean(s["StationNameThai"]), brute.clean(s["Province"]))
        stations[k] = min(s["StationID"], stations.get(k, s["StationID"]))
    near = {r["station_id"]: r["coordinate_id"] for r in geography.nearest_station_points(spark, sf).collect()}
    runs, errors = _by_run(sf), defaultdict(list)
    for row in brute.observations_after_load(sf):
        place = near.get(stations.get(row[:2]) if all(row[:2]) else None)
        for run, f in runs.get((place, row[2]), {}).items():
            if row[2] >= run.replace(minute=0, second=0, microsecond=0) and None not in (row[4], f["tc"]):
                errors[place].append((row[2], run, f["tc"] - row[4]))
    want, month = [], dt.timedelta(hours=720)
    for row in brute.hourly_after_load(sf):
        r = dict(zip(brute.STORED_COLS, row))
        made = r["created_at"]
        past = [e for seen, run, e in errors[r["coordinate_id"]] if made and max(seen, run) <= made <= seen + month]
        tc = r["tc"] if r["tc"] is None or not past else r["tc"] - sum(past) / len(past)
        want.append((r["coordinate_id"], r["forecast_datetime"], r["tc"], len(past), tc))
    assert any(w[3] for w in want) or folder == "odd"
    got = sorted((tuple(r) for r in reports.forecast_correction(spark, sf).collect()), key=lambda r: r[:2])
    assert len(got) == len(want)
    for g, w in zip(got, sorted(want, key=lambda r: r[:2])):
        assert (g[0], g[2], g[3]) == (w[0], w[2], w[3]) and g[4] == pytest.approx(w[4], abs=1e-6)


def test_an_error_counts_for_a_month_from_when_it_is_known(spark):
    at = lambda day, hour=0: dt.datetime(2026, 1, 1, hour, tzinfo=dt.timezone.utc) + dt.timedelta(days=day)
    pairs = spark.createDataFrame([(1, at(1), at(1, 1), 30.0, 28.0), (1, at(2), at(1), 31.0, 30.0), (2, at(1), at(0), 9.0, 1.0)],
                                  "coordinate_id long, forecast_datetime timestamp, run_ts timestamp, tc double, observed double")
    made = [at(1), at(1, 1), at(2), at(31), at(31, 1), at(32), at(32, 1), None]
    forecasts = spark.createDataFrame([(1, at(90 + k), 20.0, m) for k, m in enumerate(made)], "coordinate_id long, forecast_datetime timestamp, tc double, created_at timestamp")
    got = [(r.n_pairs, r.tc_corrected) for r in reports.corrected(forecasts, pairs).orderBy("forecast_datetime").collect()]
    assert got == [(0, 20.0), (1, 18.0), (2, 18.5), (2, 18.5), (1, 19.0), (1, 19.0), (0, 20.0), (0, 20.0)]


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_untranslated_names_get_the_nearest_text(spark, data_root, folder):
    rows, mapping = (brute.table(f"{data_root}/{folder}", t) for t in ("daily_product_prices", "mapping_list"))
    want = []
    for field, th, en in prices.TRANSLATED:
        texts = {m[th]: m[en] for m in sorted(mapping, key=lambda m: m["id"]) if m[th] is not None}
        texts = {t: e for t, e in texts.items() if e is not None}
        dates = defaultdict(list)
        for r in rows:
            if r[field] is not None and r[field] not in texts:
                dates[r[field]].append(r["date_time"].date())
        for value, held in dates.items():
            distance, near = min((_edits(value.strip(), t.strip()), t) for t in texts)
            want.append((field, value, len(held), max(held), near, texts[near], distance))
    assert want
    _same(prices.mapping_gaps(spark, f"{data_root}/{folder}"), want)
    none = prices.untranslated(read_table(spark, f"{data_root}/{folder}", "daily_product_prices"), read_table(spark, f"{data_root}/{folder}", "mapping_list").limit(0))
    assert none.where("suggestion is not null or distance is not null").count() == 0 and none.count() > len(want)
