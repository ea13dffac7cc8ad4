"""Choosing forecast locations and planning their requests."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rainline.config import LOCAL_ZONE
from rainline.functions.time import local_time_parts
from rainline.sources.tables import read_table, sql_source

# Explicit location ids requested by the forecast job's configuration.
REQUESTED_IDS = (17, 18, 19, 20, 21, 10000017, 999999999)
# Explicit list of the location-choice rule; when none of them exists the rule falls back.
PRIORITY_IDS = (17, 18, 999999999)
# Fallback locations when neither the explicit list nor any active location exists.
DEFAULT_IDS = (1, 2, 3, 4, 5)

LOCATION_SQL = "SELECT id, latitude, longitude FROM coordinates WHERE latitude IS NOT NULL AND longitude IS NOT NULL"


def plain_decimal_text(x: Column) -> Column:
    """Shortest decimal text that reads back as the same double, never in exponent form."""
    s = x.cast("string")
    plain = F.regexp_replace(F.regexp_replace(s.cast("decimal(38,20)").cast("string"), "0+$", ""), r"\.$", ".0")
    return F.when(F.instr(s, "E") > 0, plain).otherwise(s)


def with_coordinates(spark: SparkSession, coordinates: DataFrame, ids: Sequence[int] | DataFrame | None = None) -> DataFrame:
    """Locations with both coordinates, optionally only listed ids, with the coordinates
    also as text for requests. A long id list is a DataFrame joined with ``left_semi``."""
    c = coordinates.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    if isinstance(ids, DataFrame):
        c = c.join(ids.select("id"), on="id", how="left_semi")
    elif ids is not None:
        c = c.where(F.col("id").isin(list(ids)))
    return c.select("id", "latitude", "longitude", plain_decimal_text(F.col("latitude")).alias("lat_text"),
                    plain_decimal_text(F.col("longitude")).alias("lon_text"))


def location_filter(spark: SparkSession, tables_dir: str, ids: Sequence[int] = REQUESTED_IDS) -> DataFrame:
    return with_coordinates(spark, read_table(spark, tables_dir, "coordinates"), ids)


def choose_locations(spark: SparkSession, coordinates: DataFrame, ids: Sequence[int] = PRIORITY_IDS,
                     defaults: Sequence[int] = DEFAULT_IDS) -> DataFrame:
    """Ids of the first non-empty candidate set, each once, with the set's name: the
    listed ids that exist, else all active locations, else the defaults.

    The winning set is found with a global ``min`` (a one-row aggregate), so no window
    collects all candidates into one task."""
    listed = coordinates.where(F.col("id").isin(list(ids))).select("id", F.lit(1).alias("rank"), F.lit("list").alias("source"))
    active = coordinates.where(F.col("is_active") == F.lit(True)).select("id", F.lit(2).alias("rank"), F.lit("active").alias("source"))
    fallback = (spark.range(1).select(F.explode(F.array(*[F.lit(int(i)) for i in defaults])).alias("id"))
                .select(F.col("id").cast("long"), F.lit(3).alias("rank"), F.lit("default").alias("source")))
    cand = listed.unionByName(active).unionByName(fallback)
    best = cand.agg(F.min("rank").alias("__best"))
    return (cand.join(F.broadcast(best), on=F.col("rank") == F.col("__best"), how="inner")
            .select(F.col("id").cast("long"), "source").distinct())


def location_priority(spark: SparkSession, tables_dir: str) -> DataFrame:
    return choose_locations(spark, read_table(spark, tables_dir, "coordinates"))


def default_location_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The forecast job's default location SQL run over the stored locations."""
    return sql_source(spark, LOCATION_SQL, {"coordinates": read_table(spark, tables_dir, "coordinates")})


def local_run_times(spark: SparkSession, tables_dir: str, zone: str = LOCAL_ZONE) -> DataFrame:
    """Each reply's run time as local wall clock, date and text."""
    r = read_table(spark, tables_dir, "forecast_replies").select("reply_id", "run_ts").dropDuplicates(["reply_id"])
    parts = local_time_parts(F.col("run_ts"), zone)
    return r.select("reply_id", *[v.alias(k) for k, v in parts.items()])
