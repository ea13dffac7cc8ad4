"""Forecast loads: landed API replies -> stored hourly, 10-day and stand-in current tables.

A load goes through these steps:

1. read the replies with a declared schema (the plan filter is pushed into the scan);
2. parse each reply once, complete its rows (wind label, key time, audit stamps) and store
   them, with a row for every reply that failed;
3. find failed fetches (any reply with a status other than 200 or an unreadable body)
   among the stored rows and drop every row of those fetches;
4. pick one winner per key with a partial ``max_by`` aggregation, ordered by
   (run_ts, landed_at, reply_id, block, pos), so a late-landing older run never beats a
   newer one and duplicate replies are harmless;
5. merge the winners with the stored rows of the days they touch and write those days as
   a new version of the table (``rainline.operators.versions``).
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rainline.config import new_run_dir
from rainline.functions.angles import compass_label
from rainline.functions.time import local_date, parse_instant
from rainline.operators import merge
from rainline.operators.constraints import key_violations
from rainline.operators.store import read_back, staged, write_report, write_table
from rainline.operators.versions import VersionedTable
from rainline.schemas import (CURRENT_KEY, DAILY_KEY, DOUBLE_MEASURES, FORECAST_AS_CURRENT,
                              HOURLY_KEY, MEASURES, WEATHER_FORECAST, WEATHER_FORECAST_10DAYS)
from rainline.sources import forecasts as replies_src
from rainline.sources.tables import read_table, spread

# Application order of forecast rows: a newer run wins, then the later landing, then the
# later reply and position.
log = logging.getLogger("rainline")

ROW_ORDER = ["run_ts", "landed_at", "reply_id", "block", "pos"]
MEASURE_COLS = DOUBLE_MEASURES + ["cond", "wdfn"]


def read_replies(spark: SparkSession, tables_dir: str, plan: str | None = None) -> DataFrame:
    replies = read_table(spark, tables_dir, "forecast_replies")
    if plan is not None:
        replies = replies.where(F.col("plan") == plan)
    return spread(replies)


def enrich(rows: DataFrame) -> DataFrame:
    """Complete flattened rows: keep a supplied wind label (even empty text) or derive it
    from ``wd10m``; stamp ``created_at = updated_at = run_ts`` to the second; read
    ``time`` as an instant (``forecast_datetime``; NULL when absent or unparsable)."""
    stamp = F.date_trunc("second", F.col("run_ts"))
    return rows.withColumns({
        "wdfn": F.coalesce(F.col("wdfn"), compass_label(F.col("wd10m"))),
        "forecast_datetime": parse_instant(F.col("time")),
        "created_at": stamp,
        "updated_at": stamp,
    })


def forecast_rows(replies: DataFrame) -> DataFrame:
    """Completed rows of successful fetches, with the ordering columns kept."""
    rows = replies_src.successful_fetch_rows(replies, keep=["plan", "run_ts", "landed_at"])
    return enrich(rows)


def _project(rows: DataFrame, key_cols: dict[str, Column], extra: list[str] = ()) -> DataFrame:
    cols = [v.alias(k) for k, v in key_cols.items()]
    cols += [F.col(m) for m in MEASURE_COLS] + [F.col("created_at"), F.col("updated_at")]
    cols += [F.col(c) for c in extra]
    return rows.select(*cols)


def hourly_rows(rows: DataFrame, drop_null_time: bool = True) -> DataFrame:
    """Completed rows ready to merge, keyed (coordinate_id, forecast_datetime), with the
    ordering columns. Rows without a readable time are dropped unless asked otherwise."""
    rows = _project(rows, {"coordinate_id": F.col("coordinate_id"), "forecast_datetime": F.col("forecast_datetime")},
                    ROW_ORDER)
    if drop_null_time:
        rows = rows.where(F.col("forecast_datetime").isNotNull())
    return rows


def hourly_batch(replies: DataFrame) -> DataFrame:
    """``hourly_rows`` of the successful fetches among landed replies."""
    return hourly_rows(forecast_rows(replies))


def daily_rows(rows: DataFrame) -> DataFrame:
    """10-day rows keyed (coordinate_id, forecast_date), the local calendar date."""
    rows = rows.withColumn("forecast_date", local_date(F.col("forecast_datetime")))
    return _project(rows, {"coordinate_id": F.col("coordinate_id"), "forecast_date": F.col("forecast_date")},
                    ROW_ORDER).where(F.col("forecast_date").isNotNull())


def latest_rows(batch: DataFrame, key: list[str], schema) -> DataFrame:
    """One row per key: the batch row last in ``ROW_ORDER``, in ``schema``'s columns."""
    cols = [f.name for f in schema.fields if f.name not in key]
    win = merge.winners_per_key(batch, key, ROW_ORDER, cols)
    return win.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def parse_replies(replies: DataFrame) -> DataFrame:
    """Completed forecast rows and failed replies (see ``reply_rows``) with their requests.
    Every reply is parsed a single time, for a table that all later steps read."""
    keep = ["plan", "run_ts", "landed_at", "req_date", "req_hour", "duration"]
    return staged(enrich(replies_src.reply_rows(replies, keep)), "parsed_replies")


def one_row_a_reply(parsed: DataFrame) -> DataFrame:
    """The first row of every stored reply; one without forecasts has a row too."""
    return parsed.where("coalesce(block, 0) = 0 and coalesce(pos, 0) = 0")


def whole_fetches(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows of fetches without a failed reply, and the other fetches."""
    failures = staged(replies_src.failed_fetches(one_row_a_reply(parsed)), "incomplete_fetches")
    return parsed.where("pos is not null").join(failures.select(*replies_src.FETCH_KEY), replies_src.FETCH_KEY, "left_anti"), failures


@dataclass
class Load:
    """Result of a load: the table after it, where its versions are, and the failed fetches."""

    table: DataFrame
    path: str | None
    failures: DataFrame
    loaded: bool


def hourly_table(spark: SparkSession, stored: DataFrame | None = None, path: str | None = None) -> VersionedTable:
    """The hourly table kept at ``path``, by default a fresh one that continues ``stored``."""
    return VersionedTable(spark, path or new_run_dir(spark, "weather_forecast"), WEATHER_FORECAST, "forecast_datetime", stored, ["coordinate_id"])


def upsert_winners(table: VersionedTable, winners: DataFrame, key: list[str]) -> DataFrame:
    """Replace or insert one row per key, rewriting the days they touch."""
    return table.merge(winners, lambda old, new: merge.upsert(old, new, key, ROW_ORDER, unique_batch=True))


def load_hourly(spark: SparkSession, replies: DataFrame, stored: DataFrame, path: str | None = None) -> Load:
    """Upsert every successful hourly fetch into the stored table; all columns of a
    stored key are replaced by the key's winning row. The failed fetches are written as a
    table of their own; the hourly table is not written when no fetch loads.

    ``path`` names a table that earlier loads have kept there; ``stored`` then counts for
    the days that none of them wrote."""
    return load_rows(spark, *whole_fetches(parse_replies(replies)), stored, path)


def load_rows(spark: SparkSession, rows: DataFrame, failures: DataFrame, stored: DataFrame, path: str | None = None) -> Load:
    """``load_hourly`` for parsed rows and what they lack."""
    failures = write_report(spark, failures, "failed_fetches")
    table = hourly_table(spark, stored, path)
    before = table.versions()
    after = upsert_winners(table, latest_rows(hourly_rows(rows), HOURLY_KEY, WEATHER_FORECAST), HOURLY_KEY)
    loaded = table.versions() != before
    return Load(after, table.root if loaded else None, failures, loaded)


def hourly_forecast_etl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored hourly forecasts after loading every landed hourly fetch."""
    replies = read_replies(spark, tables_dir, "hourly")
    stored = read_table(spark, tables_dir, "weather_forecast")
    return load_hourly(spark, replies, stored).table


def daily_forecast_etl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """10-day forecast table, initially empty, after loading every landed daily fetch."""
    rows, _ = whole_fetches(parse_replies(read_replies(spark, tables_dir, "daily")))
    winners = latest_rows(daily_rows(rows), DAILY_KEY, WEATHER_FORECAST_10DAYS)
    path = new_run_dir(spark, "weather_forecast_10days")
    write_table(winners, path, partition_by=["forecast_date"], cluster_by=["coordinate_id"])
    return read_back(spark, path, WEATHER_FORECAST_10DAYS)


def forecast_dual_write(spark: SparkSession, tables_dir: str, second_write: bool = True) -> DataFrame:
    """Hourly load plus the same loaded rows upserted into a second, initially empty table
    keyed (coordinate_id, observation_datetime), written in its own commit. Both writes
    share one parse of the replies."""
    rows, _ = whole_fetches(parse_replies(read_replies(spark, tables_dir, "hourly")))
    winners = staged(latest_rows(hourly_rows(rows), HOURLY_KEY, WEATHER_FORECAST), "latest_forecasts")
    upsert_winners(hourly_table(spark, read_table(spark, tables_dir, "weather_forecast")), winners, HOURLY_KEY)
    second = VersionedTable(spark, new_run_dir(spark, "forecast_as_current"), FORECAST_AS_CURRENT, "observation_datetime", None, ["coordinate_id"])
    if not second_write:
        return second.read()
    return upsert_winners(second, winners.withColumnRenamed("forecast_datetime", "observation_datetime"), CURRENT_KEY)


# Flattening, enrichment and failure reports ---------------------------------------------

FLAT_KEY = ["reply_id", "block", "pos"]


def forecast_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per forecast of every successful reply; a reply stored twice counts once."""
    rows = replies_src.flatten_replies(read_replies(spark, tables_dir))
    return rows.dropDuplicates(FLAT_KEY)


def forecast_enrich(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flattened rows completed with location id, wind label, key time and audit times."""
    rows = replies_src.flatten_replies(read_replies(spark, tables_dir), keep=["run_ts"])
    rows = enrich(rows.dropDuplicates(FLAT_KEY))
    return rows.select(*FLAT_KEY, "coordinate_id", "forecast_datetime", "wdfn", "created_at", "updated_at")


def drop_failed_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flattened rows of fetches in which every reply succeeded, with the run time."""
    rows = replies_src.successful_fetch_rows(read_replies(spark, tables_dir))
    flat_cols = ["reply_id", "block", "pos", "coordinate_id", "lat", "lon", "time", *MEASURE_COLS]
    return rows.dropDuplicates(FLAT_KEY).select(*flat_cols, "run_ts")


def fetch_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetches (both plans) dropped from a load because some reply failed."""
    return replies_src.fetch_failures(read_replies(spark, tables_dir))


# Mutation variants over the hourly table -------------------------------------------------

def without_copies(rows: DataFrame, parsed: DataFrame) -> DataFrame:
    """``rows`` of the ``parsed`` replies, those of a reply stored several times once. Only
    the rows of such replies are shuffled to find their copies."""
    again = one_row_a_reply(parsed).groupBy(F.col("reply_id").alias("again")).count().where("count > 1").select("again")
    again, copied = staged(again, "repeated_replies"), F.col("reply_id").eqNullSafe(F.col("again"))
    return rows.join(again, copied, "left_anti").union(rows.join(again, copied, "left_semi").dropDuplicates(FLAT_KEY))


def _ordered_batch(spark: SparkSession, tables_dir: str, drop_null_time: bool) -> DataFrame:
    """The hourly batch, each reply once, stored for the several steps that read it."""
    parsed = parse_replies(read_replies(spark, tables_dir, "hourly"))
    return staged(without_copies(hourly_rows(whole_fetches(parsed)[0], drop_null_time), parsed), "hourly_batch")


def _stored_hourly(spark: SparkSession, tables_dir: str) -> VersionedTable:
    return hourly_table(spark, read_table(spark, tables_dir, "weather_forecast"))


@dataclass
class Applied:
    table: DataFrame
    submitted: int


def upsert_supplied_columns(spark: SparkSession, tables_dir: str,
                            supplied: tuple[str, ...] = ("tc", "rh", "slp", "updated_at")) -> Applied:
    """Upsert a batch that supplies only the key and ``supplied`` columns: matched keys get
    those columns from their last batch row (NULLs overwrite), other columns keep their
    stored values; new keys are inserted with the rest NULL; NULL-key rows are appended."""
    batch = _ordered_batch(spark, tables_dir, drop_null_time=False).select(*HOURLY_KEY, *supplied, *ROW_ORDER)
    table = _stored_hourly(spark, tables_dir).merge(batch, lambda old, new: merge.upsert(old, new, HOURLY_KEY, ROW_ORDER))
    return Applied(table, batch.count())


def upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    return upsert_supplied_columns(spark, tables_dir).table


def upsert_update_list(spark: SparkSession, tables_dir: str,
                       update_cols: tuple[str, ...] = ("tc", "updated_at")) -> Applied:
    """Upsert where a match changes only ``update_cols``; a new key takes every other
    column from its first batch row and the listed ones from its last."""
    batch = _ordered_batch(spark, tables_dir, drop_null_time=True)
    table = _stored_hourly(spark, tables_dir).merge(batch, lambda old, new: merge.upsert(
        old, new, HOURLY_KEY, ROW_ORDER, update_cols=list(update_cols), insert_from_first=True))
    return Applied(table, batch.count())


def upsert_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return upsert_update_list(spark, tables_dir).table


def insert_ignore(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Insert only keys not stored yet, each from its first batch row; stored rows stay."""
    batch = _ordered_batch(spark, tables_dir, drop_null_time=True)
    return _stored_hourly(spark, tables_dir).merge(batch, lambda old, new: merge.insert_ignore(old, new, HOURLY_KEY, ROW_ORDER))


def batch_violations(batch: DataFrame, coordinates: DataFrame | None) -> DataFrame:
    """NULL keys, repeated keys and (with ``coordinates``) unknown locations in a batch."""
    return key_violations(batch, HOURLY_KEY, parent=coordinates, fk=("coordinate_id", "id") if coordinates is not None else None)


def constraint_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key and foreign-key violations of the hourly batch before it is written."""
    batch = _ordered_batch(spark, tables_dir, drop_null_time=False)
    coords = read_table(spark, tables_dir, "coordinates")
    v = batch_violations(batch, coords)
    return v.select("rule", F.col("coordinate_id").cast("long"), F.col("forecast_datetime"),
                    F.col("n").cast("long"))


@dataclass
class Appended:
    table: DataFrame
    ok: bool
    violations: DataFrame


def append_checked(spark: SparkSession, tables_dir: str) -> Appended:
    """Append the hourly batch with no conflict handling. A NULL key, a repeated key or a
    key already stored rejects the whole batch: the table is left as it was."""
    table = _stored_hourly(spark, tables_dir)
    stored = table.read()
    batch = _ordered_batch(spark, tables_dir, drop_null_time=False).select(*[f.name for f in WEATHER_FORECAST.fields])
    within = key_violations(batch, HOURLY_KEY)
    clash = (batch.join(stored.select(*HOURLY_KEY), on=HOURLY_KEY, how="left_semi")
             .groupBy(*HOURLY_KEY).agg(F.count(F.lit(1)).alias("n"))
             .select(F.lit("stored_key").alias("rule"), *HOURLY_KEY, "n"))
    violations = within.unionByName(clash)
    if not violations.isEmpty():
        return Appended(stored, False, violations)
    return Appended(table.merge(batch, merge.append_rows), True, violations)


def append_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hourly table after an all-or-nothing append of the batch; on rejection the
    violations are written as a table, whose path is logged, and the stored table is
    returned unchanged."""
    result = append_checked(spark, tables_dir)
    if not result.ok:
        write_report(spark, result.violations, "append_violations")
        log.warning("append_rows: batch rejected, table left unchanged")
    return result.table


def incremental_forecast_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly table kept current by streaming the landed replies into the stored table."""
    from rainline.config import table_path
    from rainline.streaming.forecasts import ForecastIngest

    ingest = ForecastIngest(spark, read_table(spark, tables_dir, "weather_forecast"), new_run_dir(spark, "forecast_ingest"))
    ingest.run(table_path(tables_dir, "forecast_replies"))
    return ingest.table()
