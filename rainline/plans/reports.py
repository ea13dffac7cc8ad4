"""Reports over forecasts and observations: completeness, revisions, accuracy and
provincial summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rainline.functions.time import local_date
from rainline.operators.nearest import nearest_point
from rainline.plans.forecasts import hourly_batch, hourly_forecast_etl, hourly_rows, load_rows, parse_replies, read_replies, whole_fetches
from rainline.plans.geography import grid_points, hierarchy, nearest_station_points
from rainline.plans.maintenance import completeness
from rainline.plans.observations import current_observations_etl, station_names
from rainline.schemas import HOURLY_KEY
from rainline.sources.tables import read_table


def observation_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per local day, how many station observations arrived and how complete their
    temperature, humidity and pressure are; observations without a time form the last row."""
    observed = current_observations_etl(spark, tables_dir)
    return completeness(observed, local_date(F.col("observation_time")), "observation_date")


def forecasts_by_run(rows: DataFrame) -> DataFrame:
    """Temperature and rain of each run's forecast for a location and hour; of several in
    one run the last landed counts. One shuffle on location and hour serves later
    groupings by them too."""
    last = F.max_by(F.struct("tc", "rain"), F.struct("landed_at", "reply_id", "block", "pos")).alias("last")
    return rows.repartition(*HOURLY_KEY).groupBy(*HOURLY_KEY, "run_ts").agg(last).select(*HOURLY_KEY, "run_ts", "last.*")


def revisions(rows: DataFrame) -> DataFrame:
    """Per location and hour, how far runs moved temperature and rain: last run less first
    (``_change``) and greatest less least (``_range``), NULL with fewer than two values."""
    def moved(c: str) -> list[Column]:
        run = F.when(F.col(c).isNotNull(), F.col("run_ts"))
        several = F.count(c) > 1
        return [F.when(several, F.max_by(c, run) - F.min_by(c, run)).alias(f"{c}_change"),
                F.when(several, F.max(c) - F.min(c)).alias(f"{c}_range")]

    return forecasts_by_run(rows).groupBy(*HOURLY_KEY).agg(F.count(F.lit(1)).alias("n_runs"), *moved("tc"), *moved("rain"))


def forecast_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revisions(hourly_batch(read_replies(spark, tables_dir, "hourly")))


def observed_temperatures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observed temperatures with their station and its nearest forecast location:
    ``station_id``, ``coordinate_id``, ``forecast_datetime`` (the hour observed), ``observed``."""
    stations = station_names(read_table(spark, tables_dir, "stations"))
    return (current_observations_etl(spark, tables_dir).where("observation_time is not null and tc is not null")
            .join(stations, ["station_name_th", "province"]).join(nearest_station_points(spark, tables_dir), "station_id")
            .select("station_id", "coordinate_id", F.col("observation_time").alias("forecast_datetime"), F.col("tc").alias("observed")))


def forecast_pairs(rows: DataFrame, observed: DataFrame) -> DataFrame:
    """Every run's temperature forecast beside what was observed at that hour, with the
    seconds from the run's hour to it as ``ahead``."""
    ahead = F.unix_seconds("forecast_datetime") - F.floor(F.unix_seconds("run_ts") / 3600) * 3600
    return forecasts_by_run(rows).where("tc is not null").join(observed, HOURLY_KEY).withColumn("ahead", ahead).where("ahead >= 0")


def forecast_verification(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Temperature forecasts against what stations observed at that hour, per station and
    whole days between run and hour. A station is compared with its nearest location."""
    pairs = forecast_pairs(hourly_batch(read_replies(spark, tables_dir, "hourly")), observed_temperatures(spark, tables_dir))
    error = F.col("tc") - F.col("observed")
    return pairs.groupBy("station_id", F.floor(F.col("ahead") / 86400).cast("int").alias("lead_day")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("tc").alias("tc_forecast"), F.avg("observed").alias("tc_observed"),
        F.avg(F.abs(error)).alias("tc_mae"), F.sqrt(F.avg(error * error)).alias("tc_rmse"))


def corrected(forecasts: DataFrame, pairs: DataFrame, hours: int = 720) -> DataFrame:
    """Stored temperature forecasts less the mean error of earlier ones for their location.

    A pair counts for a forecast made (``created_at``) when both its run and its observation
    were past, and the observation at most ``hours`` old. A pair thus enters a location's
    running error when the later of the two happens and leaves it ``hours`` after the
    observation. Pairs are summed per location and moment first, so the running sums go over
    moments and not over pairs, however many stations a location has.
    """
    error = F.col("tc") - F.col("observed")
    leaves = F.col("forecast_datetime") + F.make_dt_interval(hours=F.lit(hours))
    # At one moment, pairs enter before forecasts are corrected, and leave after.
    steps = F.array(F.struct(F.greatest("forecast_datetime", "run_ts").alias("at"), F.lit(0).alias("turn"), F.lit(1).alias("n"), error.alias("error")),
                    F.struct(leaves.alias("at"), F.lit(2).alias("turn"), F.lit(-1).alias("n"), (-error).alias("error")))
    changes = (pairs.select("coordinate_id", F.explode(steps).alias("step")).select("coordinate_id", "step.*")
               .groupBy("coordinate_id", "at", "turn").agg(F.sum("n").alias("n"), F.sum("error").alias("error")))
    asked = (forecasts.where("created_at is not null").select("coordinate_id", F.col("created_at").alias("at")).distinct()
             .select("coordinate_id", "at", F.lit(1).alias("turn"), F.lit(0).cast("long").alias("n"), F.lit(0.0).alias("error")))
    so_far = Window.partitionBy("coordinate_id").orderBy("at", "turn").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = (changes.union(asked).select("coordinate_id", "at", "turn", F.sum("n").over(so_far).alias("n_pairs"), F.sum("error").over(so_far).alias("total"))
             .where("turn = 1 and n_pairs > 0").select("coordinate_id", F.col("at").alias("created_at"), "n_pairs", "total"))
    mean = F.coalesce(F.col("total") / F.col("n_pairs"), F.lit(0.0))
    return forecasts.join(known, ["coordinate_id", "created_at"], "left").select(
        *HOURLY_KEY, "tc", F.coalesce("n_pairs", F.lit(0)).cast("long").alias("n_pairs"), (F.col("tc") - mean).alias("tc_corrected"))


def forecast_correction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hourly forecasts after a load, corrected by the errors known when each was made.
    One parse of the replies serves the load and the errors."""
    rows, failures = whole_fetches(parse_replies(read_replies(spark, tables_dir, "hourly")))
    loaded = load_rows(spark, rows, failures, read_table(spark, tables_dir, "weather_forecast")).table
    return corrected(loaded, forecast_pairs(hourly_rows(rows), observed_temperatures(spark, tables_dir)))


def province_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored forecasts per province and local day, through the locations nearest to its
    subdistricts: temperature range and mean daily rain of a location. Forecasts are
    summed per location and day before they meet the provinces."""
    numbered = hierarchy(read_table(spark, tables_dir, "address_sheet"))
    near = nearest_point(numbered, "subdistrict_id", "latitude", "longitude", grid_points(read_table(spark, tables_dir, "coordinates")))
    served = near.where("coordinate_id is not null").select("province_id", "province", "coordinate_id").distinct()
    daily = (read_table(spark, tables_dir, "weather_forecast").groupBy("coordinate_id", local_date(F.col("forecast_datetime")).alias("date"))
             .agg(F.min("tc").alias("low"), F.max("tc").alias("high"), F.sum("rain").alias("fallen")))
    return served.join(daily, "coordinate_id").groupBy("province_id", "date").agg(
        F.first("province").alias("province"), F.count(F.lit(1)).alias("n_locations"), F.min("low").alias("tc_min"),
        F.max("high").alias("tc_max"), F.avg("fallen").alias("rain"))


# What makes a forecast hour an alert hour: kind, measure and the least value.
ALERTS = (("heat", "tc", 35.0), ("rain", "rain", 5.0), ("wind", "ws10m", 5.0))


def alert_spells(forecasts: DataFrame, coordinates: DataFrame, alerts: Sequence[tuple[str, str, float]] = ALERTS, most_hours_apart: int = 3) -> DataFrame:
    """Spells of alert hours, one row per location, kind and spell.

    A spell goes on as long as the next alert hour comes at most ``most_hours_apart`` hours
    after the last. ``peak`` is its greatest value and ``peak_at`` the first hour with it. Only
    alert hours are shuffled.
    """
    kinds = [F.when(F.col(measure) >= least, F.struct(F.lit(kind).alias("kind"), F.col(measure).alias("value"))) for kind, measure, least in alerts]
    hours = forecasts.select("coordinate_id", "forecast_datetime", F.explode(F.array_compact(F.array(*kinds))).alias("hit")).select("coordinate_id", "forecast_datetime", "hit.*")
    order = Window.partitionBy("coordinate_id", "kind").orderBy("forecast_datetime")
    before = F.lag("forecast_datetime").over(order)
    fresh = before.isNull() | (F.col("forecast_datetime") > before + F.make_dt_interval(hours=F.lit(most_hours_apart)))
    hours = hours.withColumn("fresh", fresh.cast("int")).withColumn("spell", F.sum("fresh").over(order))
    spells = hours.groupBy("coordinate_id", "kind", "spell").agg(
        F.min("forecast_datetime").alias("starts_at"), F.max("forecast_datetime").alias("ends_at"), F.count("*").alias("hours"), F.max("value").alias("peak"),
        F.min_by("forecast_datetime", F.struct(-F.col("value"), "forecast_datetime")).alias("peak_at")).drop("spell")
    names = coordinates.select(F.col("id").alias("coordinate_id"), "location_name")
    return spells.join(names, "coordinate_id", "left")


def weather_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spells of heat, heavy rain and strong wind in the hourly forecasts after a load."""
    return alert_spells(hourly_forecast_etl(spark, tables_dir), read_table(spark, tables_dir, "coordinates"))
