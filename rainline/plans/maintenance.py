"""Stored-forecast maintenance and monitoring: quality reports, the quality gate,
upcoming-forecast listings, retention, location switches and audit stamps."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rainline.config import LOCAL_ZONE, RunClock, instant_lit, local_midnight, new_run_dir
from rainline.functions.time import local_date, local_hour
from rainline.operators import merge
from rainline.operators.store import read_back, write_table
from rainline.operators.versions import DAY, VersionedTable, days_of
from rainline.plans.forecasts import hourly_table
from rainline.schemas import COORDINATES, HOURLY_KEY, WEATHER_FORECAST
from rainline.sources.tables import read_table

QUALITY_AS_OF = "2026-03-25"
QUALITY_DAYS = 7


def _since(as_of: str, days: int, zone: str = LOCAL_ZONE) -> Column:
    start = (_dt.date.fromisoformat(as_of) - _dt.timedelta(days=days)).isoformat()
    return instant_lit(local_midnight(start, zone))


def completeness(rows: DataFrame, day: Column, name: str) -> DataFrame:
    """Per day, newest first: row count, non-NULL counts of temperature, humidity and
    pressure, and each as a percentage rounded to 2 places (halves away from zero)."""
    measures = {"temperature": "tc", "humidity": "rh", "pressure": "slp"}
    g = rows.groupBy(day.alias(name)).agg(F.count(F.lit(1)).alias("total_records"),
                                          *[F.count(c).alias(f"records_with_{m}") for m, c in measures.items()])

    def pct(c: str) -> Column:
        exact = F.col(c).cast("decimal(20,0)") * F.lit(100) / F.col("total_records").cast("decimal(20,0)")
        return F.round(exact, 2).cast("double")

    return g.select("*", *[pct(f"records_with_{m}").alias(f"{m}_completeness_pct") for m in measures]).orderBy(F.desc(name))


def data_quality(forecasts: DataFrame, as_of: str = QUALITY_AS_OF, days: int = QUALITY_DAYS,
                 zone: str = LOCAL_ZONE) -> DataFrame:
    """Per local ingestion date since ``as_of - days``: row count, non-NULL counts of
    temperature, humidity and pressure, and each as a percentage rounded to 2 places
    (halves away from zero), newest date first."""
    recent = forecasts.where(F.col("created_at") >= _since(as_of, days, zone))
    return completeness(recent, local_date(F.col("created_at"), zone), "ingestion_date")


def forecast_data_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return data_quality(read_table(spark, tables_dir, "weather_forecast"))


FORECAST_DATA_QUALITY_SQL = """
WITH recent AS (
  SELECT (created_at AT TIME ZONE 'Asia/Bangkok')::DATE AS ingestion_date, tc, rh, slp
  FROM weather_forecast
  WHERE created_at >= TIMESTAMPTZ '2026-03-18 00:00:00+07:00'
)
SELECT ingestion_date,
       count(*) AS total_records,
       count(tc) AS records_with_temperature,
       count(rh) AS records_with_humidity,
       count(slp) AS records_with_pressure,
       round(count(tc)::DECIMAL(20,0) * 100 / count(*)::DECIMAL(20,0), 2)::DOUBLE AS temperature_completeness_pct,
       round(count(rh)::DECIMAL(20,0) * 100 / count(*)::DECIMAL(20,0), 2)::DOUBLE AS humidity_completeness_pct,
       round(count(slp)::DECIMAL(20,0) * 100 / count(*)::DECIMAL(20,0), 2)::DOUBLE AS pressure_completeness_pct
FROM recent GROUP BY ingestion_date ORDER BY ingestion_date DESC
"""


def gate(forecasts: DataFrame, as_of: str = QUALITY_AS_OF, days: int = QUALITY_DAYS,
         min_score: float = 80.0, max_missing_pct: float = 20.0, min_rows: int = 100,
         zone: str = LOCAL_ZONE) -> DataFrame:
    """One row: recent_rows, score (mean completeness of tc, rh, slp), missing_pct (100
    minus the worst completeness) and whether the gate passes."""
    recent = forecasts.where(F.col("created_at") >= _since(as_of, days, zone))
    g = recent.agg(F.count(F.lit(1)).alias("recent_rows"),
                   *[F.count(c).alias("n_" + c) for c in ("tc", "rh", "slp")])

    def pct(c: str) -> Column:
        return F.when(F.col("recent_rows") > 0, F.col("n_" + c) / F.col("recent_rows") * F.lit(100.0)).otherwise(F.lit(0.0))

    p = g.select("recent_rows", *[pct(c).alias("p_" + c) for c in ("tc", "rh", "slp")])
    score = (F.col("p_tc") + F.col("p_rh") + F.col("p_slp")) / F.lit(3.0)
    missing = F.lit(100.0) - F.least("p_tc", "p_rh", "p_slp")
    out = p.select(F.col("recent_rows").cast("long"), score.alias("score"), missing.alias("missing_pct"))
    return out.withColumn("passed", (F.col("score") >= min_score) & (F.col("missing_pct") <= max_missing_pct)
                          & (F.col("recent_rows") >= min_rows))


def quality_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gate(read_table(spark, tables_dir, "weather_forecast"))


UPCOMING_AS_OF = "2026-03-20"


def upcoming(forecasts: DataFrame, coordinates: DataFrame, as_of: str = UPCOMING_AS_OF,
             zone: str = LOCAL_ZONE) -> DataFrame:
    """Stored forecasts dated ``as_of`` or later (local date) of active locations, with
    the location's name and position, unordered. Every stored row qualifies; this is not
    a latest-per-key selection."""
    f = forecasts.where(F.col("forecast_datetime") >= instant_lit(local_midnight(as_of, zone)))
    f = f.withColumns({"date": local_date(F.col("forecast_datetime"), zone),
                               "hour": local_hour(F.col("forecast_datetime"), zone)})
    active = coordinates.where(F.col("is_active") == F.lit(True)).select(
        F.col("id").alias("coordinate_id"), "location_name", "latitude", "longitude")
    j = f.join(active, on="coordinate_id", how="inner")
    cols = ["coordinate_id", "forecast_datetime", "date", "hour"]
    cols += [c.name for c in WEATHER_FORECAST.fields if c.name not in ("coordinate_id", "forecast_datetime")]
    cols += ["location_name", "latitude", "longitude"]
    return j.select(*cols)


def latest_forecasts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upcoming forecasts of active locations ordered by location, local date and hour."""
    u = upcoming(read_table(spark, tables_dir, "weather_forecast"), read_table(spark, tables_dir, "coordinates"))
    return u.orderBy("coordinate_id", "date", "hour")


def ordered_top_n(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """The first ``n`` upcoming forecasts in location, date and hour order. The sort is a
    top-k (each partition keeps its best ``n`` before the final merge)."""
    u = upcoming(read_table(spark, tables_dir, "weather_forecast"), read_table(spark, tables_dir, "coordinates"))
    top = u.orderBy("coordinate_id", "date", "hour").limit(n)
    return top.select("coordinate_id", "forecast_datetime", "tc", "location_name")


LATEST_FORECASTS_SQL = """
SELECT w.coordinate_id, w.forecast_datetime,
       (w.forecast_datetime AT TIME ZONE 'Asia/Bangkok')::DATE AS date,
       hour(w.forecast_datetime AT TIME ZONE 'Asia/Bangkok')::INTEGER AS hour,
       w.* EXCLUDE (coordinate_id, forecast_datetime),
       c.location_name, c.latitude, c.longitude
FROM weather_forecast w JOIN coordinates c ON c.id = w.coordinate_id AND c.is_active
WHERE (w.forecast_datetime AT TIME ZONE 'Asia/Bangkok')::DATE >= DATE '2026-03-20'
ORDER BY w.coordinate_id, date, hour
"""

ORDERED_TOP_N_SQL = """
SELECT w.coordinate_id, w.forecast_datetime, w.tc, c.location_name
FROM weather_forecast w JOIN coordinates c ON c.id = w.coordinate_id AND c.is_active
WHERE (w.forecast_datetime AT TIME ZONE 'Asia/Bangkok')::DATE >= DATE '2026-03-20'
ORDER BY w.coordinate_id, (w.forecast_datetime AT TIME ZONE 'Asia/Bangkok')::DATE,
         hour(w.forecast_datetime AT TIME ZONE 'Asia/Bangkok')
LIMIT 100
"""

PURGE_AS_OF = "2026-03-15"
KEEP_DAYS = 30


def purge(forecasts: DataFrame, as_of: str = PURGE_AS_OF, keep_days: int = KEEP_DAYS,
          zone: str = LOCAL_ZONE) -> DataFrame:
    """Rows created at or after local midnight of ``as_of - keep_days``, plus rows with no
    creation time."""
    cut = _since(as_of, keep_days, zone)
    return forecasts.where(F.col("created_at").isNull() | (F.col("created_at") >= cut))


def purge_table(table: VersionedTable, as_of: str = PURGE_AS_OF, keep_days: int = KEEP_DAYS) -> DataFrame:
    """``purge`` for a table kept in versions, rewriting only days that hold expired rows;
    returns the table."""
    expired = table.read().where(F.col("created_at") < _since(as_of, keep_days))
    days = days_of(expired.select(local_date(F.col(table.time_col)).alias(DAY)), DAY)
    if days:
        table.replace(purge(table.read(days), as_of, keep_days), days)
    return table.read()


def retention_purge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hourly table rewritten without rows older than the retention window. The new
    table is written to a fresh folder, so no emptied partition keeps old files."""
    kept = purge(read_table(spark, tables_dir, "weather_forecast"))
    path = new_run_dir(spark, "weather_forecast")
    write_table(kept.withColumn("forecast_day", local_date(F.col("forecast_datetime"))), path,
                partition_by=["forecast_day"], cluster_by=["coordinate_id"])
    return read_back(spark, path, WEATHER_FORECAST)


RETENTION_PURGE_SQL = """
SELECT * FROM weather_forecast
WHERE created_at IS NULL OR created_at >= TIMESTAMPTZ '2026-02-13 00:00:00+07:00'
"""


def switch_locations(spark: SparkSession, coordinates: DataFrame, ids: DataFrame, value: bool,
                     run: RunClock) -> DataFrame:
    """Set ``is_active`` for listed ids, stamping ``updated_at`` on each touched row, and
    rewrite the location table. ``ids`` has one column ``id``."""
    state = merge.set_flag(coordinates, ids, "id", "is_active", F.lit(value), touch=("updated_at", run.instant_col()))
    path = new_run_dir(spark, "coordinates")
    write_table(state, path)
    return read_back(spark, path, COORDINATES)


def touch_upsert(spark: SparkSession, stored: DataFrame, batch: DataFrame, run: RunClock) -> DataFrame:
    """Upsert ``batch`` into the hourly table; every matched row gets ``updated_at`` =
    the run time even when no value changed."""
    return hourly_table(spark, stored).merge(batch, lambda old, new: merge.upsert(
        old, new, HOURLY_KEY, order=[F.lit(0)], touch=("updated_at", run.instant_col())))


def location_defaults(run: RunClock) -> dict[str, Column]:
    """Declared defaults of the location table: active, audit times = run time."""
    ts = run.instant_col()
    return {"is_active": F.lit(True), "created_at": ts, "updated_at": ts}


def with_location_defaults(batch: DataFrame, run: RunClock) -> DataFrame:
    return merge.fill_defaults(batch, COORDINATES, location_defaults(run))


def wind_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compass label of every stored forecast's 10 m wind direction."""
    from rainline.functions.angles import compass16

    f = read_table(spark, tables_dir, "weather_forecast")
    return f.select("coordinate_id", "forecast_datetime", "wd10m", compass16(F.col("wd10m")).alias("label"))
