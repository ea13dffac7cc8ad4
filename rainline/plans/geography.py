"""Administrative geography: grid coordinates, regions, provinces, districts, subdistricts and
stations, built from the address sheet, grid files, station list and gazetteer.

Ids are numbered by first appearance in sheet order (``row_no``); every lookup is an
equi-join reduced to one row per key beforehand; the nearest grid point is the exact
cell join of ``rainline.operators.nearest``.
"""

from __future__ import annotations

from dataclasses import dataclass


from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rainline.config import RunClock, new_run_dir
from rainline.functions.geo import round_half_even
from rainline.functions.text import clean_text, lenient_number
from rainline.operators.ids import appearance_ids, continue_ids, first_seen_ids, max_id, row_ids
from rainline.operators.lookup import lookup_map
from rainline.operators.nearest import nearest_point
from rainline.operators.shaping import collect_in_order, first_per_key, normalize_headers
from rainline.operators.store import export_csv, read_csv, staged
from rainline.sources.documents import keyed_json_rows
from rainline.sources.tables import read_table

RUN_CLOCK = RunClock.at_local("2026-04-01 08:00:00")
COUNTRY_EN, COUNTRY_TH = "Thailand", "ประเทศไทย"
NTZ = T.TimestampNTZType()


def _stamp(df: DataFrame, run: RunClock) -> DataFrame:
    s = run.local_ntz_col()
    return df.withColumns({"created_at": s, "updated_at": s})


# Hierarchy ids ----------------------------------------------------------------------------

def hierarchy(sheet: DataFrame) -> DataFrame:
    """Sheet rows with province_id (distinct province values), district_id (distinct
    (district, postal_code) pairs) and subdistrict_id (row rank), all numbered from 1 by
    first appearance in ``row_no`` order; NULL equals NULL."""
    keys = {"province_id": (["province"], "PROV"), "district_id": (["district", "postal_code"], "DIST")}
    return appearance_ids(sheet, "row_no", keys, ("subdistrict_id", "SUBDIST")).select(*sheet.columns, "province_id", "district_id", "subdistrict_id")


def location_hierarchy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hierarchy(read_table(spark, tables_dir, "address_sheet")).orderBy("row_no")


def first_seen_district_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    sheet = read_table(spark, tables_dir, "address_sheet")
    return first_seen_ids(sheet, ["district", "postal_code"], "row_no", "DIST", "district_id").select("row_no", "district_id")


def subdistrict_row_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    sheet = read_table(spark, tables_dir, "address_sheet")
    return row_ids(sheet.select("row_no"), ["row_no"], "SUBDIST", "subdistrict_id")


def normalize_sheet_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalize_headers(read_table(spark, tables_dir, "address_sheet"))


def first_row_per_district(spark: SparkSession, tables_dir: str) -> DataFrame:
    return first_per_key(read_table(spark, tables_dir, "address_sheet"), ["district"], "row_no")


def postal_codes(sheet: DataFrame) -> DataFrame:
    return collect_in_order(sheet, ["province"], "postal_code", "row_no", "postal_codes")


def collect_postal_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return postal_codes(read_table(spark, tables_dir, "address_sheet"))


# Lookups ----------------------------------------------------------------------------------

def region_of(df: DataFrame, name_col: str, members: DataFrame, out: str = "region_id") -> DataFrame:
    """Region id of a province by exact name; ``''`` when the province has no region."""
    j = lookup_map(df, name_col, members, "province_name", "region_id", "region_id", out, broadcast=True)
    return j.withColumn(out, F.coalesce(F.col(out), F.lit("")))


def region_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    sheet = read_table(spark, tables_dir, "address_sheet")
    provinces = sheet.where(F.col("province").isNotNull()).select("province").distinct()
    return region_of(provinces, "province", read_table(spark, tables_dir, "region_members")).select("province", "region_id")


REGION_LOOKUP_SQL = """
SELECT p.province, coalesce(r.region_id, '') AS region_id
FROM (SELECT DISTINCT province FROM address_sheet WHERE province IS NOT NULL) p
LEFT JOIN (SELECT province_name, max(region_id) AS region_id FROM region_members GROUP BY province_name) r
  ON r.province_name = p.province
"""


def geocode(df: DataFrame, name_col: str, gazetteer: DataFrame, suffix: str = ", " + COUNTRY_EN) -> DataFrame:
    """Add ``latitude, longitude`` of the gazetteer entry whose query equals the name plus
    ``suffix`` exactly (lowest place_id among several). A miss stays NULL, never (0, 0)."""
    g = (gazetteer.groupBy("query")
         .agg(F.min_by(F.struct("latitude", "longitude"), F.col("place_id")).alias("__pt")))
    j = df.join(g, on=F.concat(F.col(name_col), F.lit(suffix)) == g["query"], how="left")
    return j.withColumns({"latitude": F.col("__pt.latitude"), "longitude": F.col("__pt.longitude")}).drop("query", "__pt")


def district_names(sheet: DataFrame) -> DataFrame:
    return sheet.where(F.col("district").isNotNull()).select(F.col("district").alias("name")).distinct()


def geocode_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    names = district_names(read_table(spark, tables_dir, "address_sheet"))
    return geocode(names, "name", read_table(spark, tables_dir, "gazetteer")).select("name", "latitude", "longitude")


GEOCODE_JOIN_SQL = """
SELECT n.name, g.lat AS latitude, g.lon AS longitude
FROM (SELECT DISTINCT district AS name FROM address_sheet WHERE district IS NOT NULL) n
LEFT JOIN (SELECT query, arg_min(latitude, place_id) AS lat, arg_min(longitude, place_id) AS lon
           FROM gazetteer GROUP BY query) g ON g.query = n.name || ', Thailand'
"""


def apply_overrides(df: DataFrame, name_col: str, overrides: DataFrame) -> DataFrame:
    """Replace ``latitude, longitude`` of names listed in ``overrides`` (columns ``name,
    latitude, longitude``), whatever the current value."""
    o = overrides.select(F.col("name").alias("__oname"), F.col("latitude").alias("__olat"),
                         F.col("longitude").alias("__olon")).dropDuplicates(["__oname"])
    j = df.join(o, on=F.col(name_col) == F.col("__oname"), how="left")
    hit = F.col("__oname").isNotNull()
    return (j.withColumns({"latitude": F.when(hit, F.col("__olat")).otherwise(F.col("latitude")),
                           "longitude": F.when(hit, F.col("__olon")).otherwise(F.col("longitude"))})
            .drop("__oname", "__olat", "__olon"))


def grid_points(coordinates: DataFrame) -> DataFrame:
    return coordinates.select("id", "latitude", "longitude")


def station_points(stations: DataFrame) -> DataFrame:
    return stations.select(F.col("StationID").alias("station_id"),
                           lenient_number(F.col("Latitude")).alias("latitude"),
                           lenient_number(F.col("Longitude")).alias("longitude"))


def nearest_station_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    st = station_points(read_table(spark, tables_dir, "stations"))
    grid = grid_points(read_table(spark, tables_dir, "coordinates"))
    return nearest_point(st, "station_id", "latitude", "longitude", grid, out_d2="d2").select("station_id", "coordinate_id", "d2")


NEAREST_POINT_SQL = """
WITH st AS (
  SELECT StationID AS station_id,
         CASE WHEN regexp_matches(trim(Latitude), '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN trim(Latitude)::DOUBLE END AS lat,
         CASE WHEN regexp_matches(trim(Longitude), '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN trim(Longitude)::DOUBLE END AS lon
  FROM stations),
cand AS (
  SELECT st.station_id, c.id, (st.lat - c.latitude) ^ 2 + (st.lon - c.longitude) ^ 2 AS d2
  FROM st JOIN coordinates c ON c.latitude IS NOT NULL AND c.longitude IS NOT NULL
  WHERE st.lat IS NOT NULL AND st.lon IS NOT NULL)
SELECT st.station_id, b.id AS coordinate_id, b.d2
FROM st LEFT JOIN (SELECT station_id, arg_min(id, (d2, id)) AS id, min(d2) AS d2 FROM cand GROUP BY station_id) b
  USING (station_id)
"""


# Dimension tables -------------------------------------------------------------------------

def coordinates_rows(grid_files: DataFrame, run: RunClock = RUN_CLOCK) -> DataFrame:
    """Grid points as ``COOR<key>`` rows rounded to 6 places (halves to even); a key in
    several files keeps its first occurrence by file id, then document order."""
    rows = keyed_json_rows(grid_files)
    first = (rows.groupBy("key").agg(F.min_by(F.struct("latitude", "longitude"), F.struct("file_id", "pos")).alias("__p"))
             .select("key", "__p.*"))
    out = first.select(F.concat(F.lit("COOR"), F.col("key")).alias("id"),
                       round_half_even(F.col("latitude")).alias("latitude"),
                       round_half_even(F.col("longitude")).alias("longitude"))
    return _stamp(out, run)


def _export(df: DataFrame, spark: SparkSession, name: str) -> DataFrame:
    """Export ``df`` as headed CSV to a fresh folder and return the exported rows."""
    path = new_run_dir(spark, name)
    export_csv(df, path)
    return df


def coordinates_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = coordinates_rows(read_table(spark, tables_dir, "grid_files"))
    return _export(rows, spark, "coordinates_csv")


def keyed_grid_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keyed_json_rows(read_table(spark, tables_dir, "grid_files"))


def province_names(h: DataFrame) -> DataFrame:
    """One row per province id: its value and the Thai name of its first sheet row."""
    first = first_per_key(h.select("province_id", "province", "province_thai", "row_no"), ["province_id"], "row_no")
    return first.select("province_id", F.col("province").alias("name_en"), F.col("province_thai").alias("name_th"))


def stations_rows(stations: DataFrame, h: DataFrame, run: RunClock = RUN_CLOCK) -> DataFrame:
    """Typed stations: text as given, numeric coordinates, province id found by exact Thai
    province name (the highest PROV number wins among provinces sharing a name)."""
    names = province_names(h).select(
        F.col("name_th").alias("__pname"), F.col("province_id"),
        F.substring(F.col("province_id"), 5, 20).cast("long").alias("__pnum"))
    st = stations.select(
        F.col("StationID").alias("id"), F.col("WmoCode").alias("wmo_station_number"),
        lenient_number(F.col("Latitude")).alias("latitude"), lenient_number(F.col("Longitude")).alias("longitude"),
        F.col("StationNameThai").alias("name_th"), F.col("StationNameEnglish").alias("name_en"), F.col("Province"))
    st = lookup_map(st, "Province", names, "__pname", "province_id", "__pnum", "province_id")
    return _stamp(st.drop("Province"), run)


def stations_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    h = staged(hierarchy(read_table(spark, tables_dir, "address_sheet")), "numbered_sheet")
    rows = stations_rows(read_table(spark, tables_dir, "stations"), h)
    return _export(rows, spark, "stations_csv")


STATIONS_COLUMNS = ["id", "wmo_station_number", "latitude", "longitude", "name_th", "name_en", "province_id",
                    "created_at", "updated_at"]
STATIONS_SCHEMA = T.StructType([T.StructField(c, T.DoubleType() if c in ("latitude", "longitude") else
                                              (NTZ if c.endswith("_at") else T.StringType())) for c in STATIONS_COLUMNS])


def csv_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the station table as headed CSV files and read them back with its schema."""
    h = staged(hierarchy(read_table(spark, tables_dir, "address_sheet")), "numbered_sheet")
    rows = stations_rows(read_table(spark, tables_dir, "stations"), h).select(*STATIONS_COLUMNS)
    path = new_run_dir(spark, "stations_csv")
    export_csv(rows, path)
    return read_csv(spark, path, STATIONS_SCHEMA, empty_as_null=False)


def regions_rows(members: DataFrame, run: RunClock = RUN_CLOCK) -> DataFrame:
    """One row per region; a region labelled several ways takes its shortest label
    (``RE4`` is ``East``, not ``Eastern``)."""
    r = members.groupBy("region_id").agg(
        F.min_by(F.col("region_name_en"), F.struct(F.length("region_name_en"), F.col("region_name_en"))).alias("name_en"),
        F.min_by(F.col("region_name_th"), F.struct(F.length("region_name_th"), F.col("region_name_th"))).alias("name_th"))
    return _stamp(r.select(F.col("region_id").alias("id"), "name_en", "name_th"), run)


def provinces_rows(h: DataFrame, gazetteer: DataFrame, members: DataFrame, grid: DataFrame,
                   run: RunClock = RUN_CLOCK) -> DataFrame:
    names = province_names(h)
    codes = (h.groupBy("province_id")
             .agg(F.array_sort(F.collect_list(F.struct("row_no", "postal_code"))).alias("__l"))
             .select("province_id", F.transform("__l", lambda x: x["postal_code"]).alias("postal_code")))
    p = names.join(codes, on="province_id", how="inner")
    p = geocode(p, "name_en", gazetteer)
    p = region_of(p, "name_en", members)
    p = nearest_point(p, "province_id", "latitude", "longitude", grid)
    p = p.select(F.col("province_id").alias("id"), "name_th", "name_en", "postal_code", "latitude", "longitude",
                 "region_id", F.col("coordinate_id").cast("long"))
    return _stamp(p, run)


def provinces_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Provinces with postal codes, point, region and nearest grid location; the region
    table is written and both are exported as headed CSV."""
    h = staged(hierarchy(read_table(spark, tables_dir, "address_sheet")), "numbered_sheet")
    members = read_table(spark, tables_dir, "region_members")
    p = provinces_rows(h, read_table(spark, tables_dir, "gazetteer"), members,
                       grid_points(read_table(spark, tables_dir, "coordinates")))
    _export(regions_rows(members), spark, "regions_csv")
    return _export(p, spark, "provinces_csv")


def districts_rows(h: DataFrame, gazetteer: DataFrame, grid: DataFrame, overrides: DataFrame | None = None,
                   run: RunClock = RUN_CLOCK) -> DataFrame:
    first = first_per_key(h.select("district_id", "postal_code", "district", "district_thai", "province_id", "row_no"),
                          ["district_id"], "row_no")
    d = first.select(F.col("district_id").alias("id"), "postal_code", F.col("district_thai").alias("name_th"),
                     F.col("district").alias("name_en"), "province_id")
    d = geocode(d, "name_en", gazetteer)
    if overrides is not None:
        d = apply_overrides(d, "name_en", overrides)
    d = nearest_point(d, "id", "latitude", "longitude", grid)
    d = d.select("id", "postal_code", "name_th", "name_en", "province_id", "latitude", "longitude",
                 F.col("coordinate_id").cast("long"))
    return _stamp(d, run)


def districts_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    h = staged(hierarchy(read_table(spark, tables_dir, "address_sheet")), "numbered_sheet")
    d = districts_rows(h, read_table(spark, tables_dir, "gazetteer"),
                       grid_points(read_table(spark, tables_dir, "coordinates")))
    return _export(d, spark, "districts_csv")


def with_full_address(h: DataFrame) -> DataFrame:
    """Add both full addresses: subdistrict, district and province names of their first
    sheet rows, and the country; any NULL part makes that address NULL."""
    dn = first_per_key(h.select("district_id", "district", "district_thai", "row_no"), ["district_id"], "row_no")
    dn = dn.select("district_id", F.col("district").alias("__d_en"), F.col("district_thai").alias("__d_th"))
    pn = province_names(h).select("province_id", F.col("name_en").alias("__p_en"), F.col("name_th").alias("__p_th"))
    j = h.join(dn, on="district_id", how="left").join(pn, on="province_id", how="left")
    sep = F.lit(", ")
    return j.withColumns({
        "full_address_eng": F.concat(F.col("subdistrict"), sep, F.col("__d_en"), sep, F.col("__p_en"), sep, F.lit(COUNTRY_EN)),
        "full_address_th": F.concat(F.col("subdistrict_thai"), sep, F.col("__d_th"), sep, F.col("__p_th"), sep, F.lit(COUNTRY_TH)),
    }).drop("__d_en", "__d_th", "__p_en", "__p_th")


def full_address(spark: SparkSession, tables_dir: str) -> DataFrame:
    h = staged(hierarchy(read_table(spark, tables_dir, "address_sheet")), "numbered_sheet")
    return with_full_address(h).select("subdistrict_id", "full_address_eng", "full_address_th")


def subdistricts_rows(h: DataFrame, grid: DataFrame, run: RunClock = RUN_CLOCK) -> DataFrame:
    s = with_full_address(h)
    s = nearest_point(s, "subdistrict_id", "latitude", "longitude", grid)
    s = s.select(F.col("subdistrict_id").alias("id"), "province_id", "district_id", "postal_code",
                 F.col("subdistrict").alias("name_en"), F.col("subdistrict_thai").alias("name_th"),
                 "latitude", "longitude", "full_address_eng", "full_address_th", F.col("coordinate_id").cast("long"))
    return _stamp(s, run)


def subdistricts_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    h = staged(hierarchy(read_table(spark, tables_dir, "address_sheet")), "numbered_sheet")
    s = subdistricts_rows(h, grid_points(read_table(spark, tables_dir, "coordinates")))
    return _export(s, spark, "subdistricts_csv")


@dataclass
class Built:
    name: str
    path: str
    table: DataFrame


def build_all(spark: SparkSession, tables_dir: str) -> list[Built]:
    """Build and export every geography table. The numbered sheet is computed once and
    persisted, since five tables read it."""
    h = staged(hierarchy(read_table(spark, tables_dir, "address_sheet")), "numbered_sheet")
    grid = grid_points(read_table(spark, tables_dir, "coordinates"))
    gaz = read_table(spark, tables_dir, "gazetteer")
    members = read_table(spark, tables_dir, "region_members")
    tables = {
        "coordinates": coordinates_rows(read_table(spark, tables_dir, "grid_files")),
        "regions": regions_rows(members),
        "provinces": provinces_rows(h, gaz, members, grid),
        "districts": districts_rows(h, gaz, grid),
        "subdistricts": subdistricts_rows(h, grid),
        "stations": stations_rows(read_table(spark, tables_dir, "stations"), h),
    }
    out = []
    for name, df in tables.items():
        df = staged(df, name)
        path = new_run_dir(spark, name + "_csv")
        export_csv(df, path)
        out.append(Built(name, path, df))
    return out


def geography_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build all geography tables and return one row per exported table with its row
    count and folder."""
    built = build_all(spark, tables_dir)
    parts = [b.table.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(b.name).alias("table_name"), "rows",
                                                                 F.lit(b.path).alias("path")) for b in built]
    res = parts[0]
    for p in parts[1:]:
        res = res.unionByName(p)
    return res


# Column-level jobs on raw geography tables ---------------------------------------------------

def clean_station_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    st = read_table(spark, tables_dir, "stations")
    return st.select(F.col("StationID").alias("station_id"), clean_text(F.col("StationNameThai")).alias("name_th"),
                     clean_text(F.col("Province")).alias("province"))


def station_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    st = read_table(spark, tables_dir, "stations")
    return st.select(F.col("StationID").alias("station_id"), lenient_number(F.col("Latitude")).alias("latitude"),
                     lenient_number(F.col("Longitude")).alias("longitude"),
                     lenient_number(F.col("HeightAboveMSL")).alias("height"))


def rounded_gazetteer(spark: SparkSession, tables_dir: str) -> DataFrame:
    g = read_table(spark, tables_dir, "gazetteer")
    return g.select("place_id", round_half_even(F.col("latitude")).alias("latitude"),
                    round_half_even(F.col("longitude")).alias("longitude"))


def coordinates_max_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    return max_id(read_table(spark, tables_dir, "coordinates"))


MAX_ID_SQL = "SELECT coalesce(max(id), 0)::BIGINT AS max_id FROM coordinates"


def gazetteer_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gazetteer places numbered after the highest stored location id, by place_id."""
    g = read_table(spark, tables_dir, "gazetteer").select("place_id")
    return continue_ids(g, read_table(spark, tables_dir, "coordinates"), ["place_id"]).select("place_id", "id")


CONTINUE_IDS_SQL = """
SELECT place_id, (SELECT coalesce(max(id), 0) FROM coordinates) + row_number() OVER (ORDER BY place_id) AS id
FROM gazetteer
"""


def stamped_region_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Region membership rows stamped with the run's local wall clock."""
    return _stamp(read_table(spark, tables_dir, "region_members"), RUN_CLOCK)
