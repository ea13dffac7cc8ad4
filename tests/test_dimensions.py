"""Price and geography tables checked against plain-Python statements of their rules."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from rainline.plans import geography, prices
from tests import brute
from tests.conftest import _norm, rows_of

LO, HI = dt.datetime(2025, 12, 1), dt.datetime(2025, 12, 31)
RUN_LOCAL = dt.datetime(2026, 4, 1, 8, 0, 0)


def _sorted(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def nulls_first(row):
    return tuple((0,) if v is None else (1, v) for v in row)


def best_by_id(mapping, key, value):
    out = {}
    for m in sorted(mapping, key=lambda m: m["id"]):
        if m[key] is not None:
            out[m[key]] = m[value]
    return out


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def in_range(folder):
    return [r for r in brute.table(folder, "daily_product_prices") if r["date_time"] and LO <= r["date_time"] <= HI]


def test_products_dim(spark, folder):
    mapping = brute.table(folder, "mapping_list")
    en, grp, cat = (best_by_id(mapping, "name_th", "name_en"), best_by_id(mapping, "group_type_th", "group_type_en"),
                    best_by_id(mapping, "category_th", "category_en"))
    combos = {(r["category_name"], r["price_type"], r["product_id"], r["product_name"]) for r in in_range(folder)}
    best, nulls = {}, []
    for g, c, i, n in combos:
        row = (i, n, en.get(n), g, grp.get(g), c, cat.get(c), None, None, RUN_LOCAL, RUN_LOCAL)
        if i is None:
            nulls.append(row)
        elif i not in best or nulls_first((n, g, c)) > nulls_first((best[i][1], best[i][3], best[i][5])):
            best[i] = row
    assert rows_of(prices.products_dim(spark, folder)) == _sorted(list(best.values()) + nulls)


def short_units(mapping):
    out = {}
    for m in sorted(mapping, key=lambda m: m["id"]):
        u = m["unit_th"]
        if u is not None and "/" in u:
            out[u.split("/")[1].strip().replace(".", "")] = m["unit_en"]
    return out


def unit_of(units, name, currency, name_en):
    if name in units:
        return units[name]
    return None if currency is None or name_en is None else f"{currency}/{name_en}"


def test_unit_lookup(spark, folder):
    units = short_units(brute.table(folder, "mapping_list"))
    distinct = {(r["unit_name"], r["currency_code"], r["unit_name_en"]) for r in brute.table(folder, "daily_product_prices")}
    want = [(u, c, e, unit_of(units, u, c, e)) for u, c, e in distinct]
    assert rows_of(prices.unit_lookup(spark, folder)) == _sorted(want)


def test_product_prices(spark, folder):
    units = short_units(brute.table(folder, "mapping_list"))
    cols = ["date_time", "product_id", "max_price", "min_price", "unit_name", "currency_code", "unit_name_en"]
    distinct = sorted({tuple(r[c] for c in cols) for r in in_range(folder)}, key=nulls_first)
    kept, nulls = {}, []
    for i, (d, p, mx, mn, u, cur, uen) in enumerate(distinct, start=1):
        row = (i, p, d, mx, mn, u, unit_of(units, u, cur, uen), RUN_LOCAL, RUN_LOCAL)
        if p is None:
            nulls.append(row)
        else:
            kept[(p, d)] = row
    assert rows_of(prices.product_prices(spark, folder)) == _sorted(list(kept.values()) + nulls)


def hierarchy_rows(folder):
    sheet = sorted(brute.table(folder, "address_sheet"), key=lambda r: r["row_no"])
    prov, dist = {}, {}
    out = []
    for n, r in enumerate(sheet, start=1):
        prov.setdefault(r["province"], f"PROV{len(prov) + 1}")
        dist.setdefault((r["district"], r["postal_code"]), f"DIST{len(dist) + 1}")
        out.append(dict(r, province_id=prov[r["province"]], district_id=dist[(r["district"], r["postal_code"])],
                        subdistrict_id=f"SUBDIST{n}"))
    return out


def test_location_hierarchy(spark, folder):
    cols = ["row_no", "province", "province_thai", "district", "district_thai", "subdistrict", "subdistrict_thai",
            "postal_code", "latitude", "longitude", "province_id", "district_id", "subdistrict_id"]
    got = [tuple(_norm(v) for v in r) for r in geography.location_hierarchy(spark, folder).collect()]
    assert got == [tuple(_norm(r[c]) for c in cols) for r in hierarchy_rows(folder)]


def nearest(grid, lat, lon):
    if lat is None or lon is None:
        return None
    pts = [g for g in grid if g["latitude"] is not None and g["longitude"] is not None]
    return min(pts, key=lambda g: ((lat - g["latitude"]) ** 2 + (lon - g["longitude"]) ** 2, g["id"]))["id"]


def gazetteer_points(folder):
    out = {}
    for g in sorted(brute.table(folder, "gazetteer"), key=lambda g: -g["place_id"]):
        out[g["query"]] = (g["latitude"], g["longitude"])
    return out


def test_provinces_dim(spark, folder):
    h = hierarchy_rows(folder)
    grid = brute.table(folder, "coordinates")
    gaz = gazetteer_points(folder)
    regions = {m["province_name"]: m["region_id"] for m in brute.table(folder, "region_members")}
    want = {}
    for r in h:
        p = want.setdefault(r["province_id"], {"name_en": r["province"], "name_th": r["province_thai"], "codes": []})
        p["codes"].append(r["postal_code"])
    rows = []
    for pid, p in want.items():
        lat, lon = gaz.get(f"{p['name_en']}, Thailand", (None, None)) if p["name_en"] is not None else (None, None)
        rows.append((pid, p["name_th"], p["name_en"], p["codes"], lat, lon, regions.get(p["name_en"], ""),
                     nearest(grid, lat, lon), RUN_LOCAL, RUN_LOCAL))
    assert rows_of(geography.provinces_dim(spark, folder)) == _sorted(rows)


def test_subdistricts_dim(spark, folder):
    h = hierarchy_rows(folder)
    grid = brute.table(folder, "coordinates")
    dn, pn = {}, {}
    for r in h:
        dn.setdefault(r["district_id"], (r["district"], r["district_thai"]))
        pn.setdefault(r["province_id"], (r["province"], r["province_thai"]))

    def join(*parts):
        return None if any(p is None for p in parts) else ", ".join(parts)

    rows = [(r["subdistrict_id"], r["province_id"], r["district_id"], r["postal_code"], r["subdistrict"],
             r["subdistrict_thai"], r["latitude"], r["longitude"],
             join(r["subdistrict"], dn[r["district_id"]][0], pn[r["province_id"]][0], "Thailand"),
             join(r["subdistrict_thai"], dn[r["district_id"]][1], pn[r["province_id"]][1], "ประเทศไทย"),
             nearest(grid, r["latitude"], r["longitude"]), RUN_LOCAL, RUN_LOCAL) for r in h]
    assert rows_of(geography.subdistricts_dim(spark, folder)) == _sorted(rows)


def test_stations_dim(spark, folder):
    h = hierarchy_rows(folder)
    names = {}
    for r in h:
        if r["province_id"] not in names:
            names[r["province_id"]] = r["province_thai"]
    by_name = {}
    for pid, th in sorted(names.items(), key=lambda kv: int(kv[0][4:])):
        by_name[th] = pid
    rows = [(s["StationID"], s["WmoCode"], brute.num(s["Latitude"]), brute.num(s["Longitude"]), s["StationNameThai"],
             s["StationNameEnglish"], by_name.get(s["Province"]) if s["Province"] is not None else None,
             RUN_LOCAL, RUN_LOCAL) for s in brute.table(folder, "stations")]
    assert rows_of(geography.stations_dim(spark, folder)) == _sorted(rows)
    assert rows_of(geography.csv_round_trip(spark, folder)) == _sorted(rows)


def grid_members(folder):
    out = []
    for f in brute.table(folder, "grid_files"):
        doc = brute.loads(f["body"])
        coords = doc.get("coordinates") if isinstance(doc, dict) else None
        if not isinstance(coords, dict):
            continue
        for pos, (k, v) in enumerate(coords.items()):
            v = v if isinstance(v, dict) else {}
            prov = v.get("province")
            out.append((f["file_id"], k, pos, brute.num(v.get("latitude")), brute.num(v.get("longitude")),
                        prov if isinstance(prov, str) or prov is None else json.dumps(prov)))
    return out


def test_keyed_json_rows_and_coordinates(spark, folder):
    members = grid_members(folder)
    assert rows_of(geography.keyed_grid_rows(spark, folder)) == _sorted(members)
    first = {}
    for m in sorted(members, key=lambda m: (m[0], m[2])):
        first.setdefault(m[1], m)
    rnd = lambda x: None if x is None else round(x * 1e6) / 1e6
    want = [(f"COOR{k}", rnd(m[3]), rnd(m[4]), RUN_LOCAL, RUN_LOCAL) for k, m in first.items()]
    assert rows_of(geography.coordinates_dim(spark, folder)) == _sorted(want)
