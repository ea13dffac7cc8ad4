"""Station observation load: parse feeds, read local times, insert unseen observations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainline.config import LOCAL_ZONE, new_run_dir
from rainline.functions.text import clean_text, strip_ws
from rainline.functions.time import parse_local_or_offset
from rainline.operators import merge
from rainline.operators.store import read_back, staged, write_report, write_table
from rainline.schemas import CURRENT_OBSERVATION_KEY, OBSERVATION_NUMBERS, WEATHER_CURRENT
from rainline.sources import observations as obs_src
from rainline.sources.tables import read_table, spread

# Application order of observation rows: first fetched wins.
OBSERVATION_ORDER = ["fetched_at", "reply_id", "station_pos", "obs_pos"]


def _replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(read_table(spark, tables_dir, "observation_replies"))


def observations_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    return obs_src.json_rows(_replies(spark, tables_dir)).where("obs_pos is not null").select(*obs_src.OBSERVATION_COLUMNS)


def observations_xml(spark: SparkSession, tables_dir: str) -> DataFrame:
    return obs_src.xml_rows(_replies(spark, tables_dir)).where("obs_pos is not null").select(*obs_src.OBSERVATION_COLUMNS)


def parse_once(replies: DataFrame) -> DataFrame:
    """The observations of all payloads. Each payload is parsed a single time, for a stored
    table; payloads that do not parse are written as a table of their own from there."""
    every = staged(obs_src.payload_rows(replies), "parsed_payloads")
    write_report(replies.sparkSession, obs_src.unparsable_payloads(every), "unparsable_payloads")
    return every.where("obs_pos is not null")


def observations_mixed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feed through the parser its content type selects."""
    return parse_once(_replies(spark, tables_dir)).select(*obs_src.OBSERVATION_COLUMNS)


def observation_batch(rows: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Parsed observations with ``observation_time`` (local unless the text carries an
    offset) and the ordering columns."""
    return rows.select(
        strip_ws(F.col("station_name_th")).alias("station_name_th"), "province",
        parse_local_or_offset(F.col("date"), zone).alias("observation_time"),
        *[c for _, c in OBSERVATION_NUMBERS], *OBSERVATION_ORDER)


def insert_unseen(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Insert observations whose (station, time) is not stored; rows without a time are
    all kept."""
    return merge.insert_ignore(target, batch, CURRENT_OBSERVATION_KEY, OBSERVATION_ORDER)


def station_names(stations: DataFrame) -> DataFrame:
    """The station that observations mean by a name and province: ``station_name_th``,
    ``province`` and ``station_id``, the lowest of several. Empty names mean none."""
    name, province = clean_text(F.col("StationNameThai")), clean_text(F.col("Province"))
    return (stations.where((name != "") & (province != "")).groupBy(name.alias("station_name_th"), province.alias("province"))
            .agg(F.min("StationID").alias("station_id")))


def current_observations_etl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observation table, initially empty, after loading every feed once. Payloads that do
    not parse are written as a table of their own."""
    target = spark.createDataFrame([], WEATHER_CURRENT)
    state = insert_unseen(target, observation_batch(parse_once(_replies(spark, tables_dir))))
    path = new_run_dir(spark, "weather_current")
    write_table(state, path)
    return read_back(spark, path, WEATHER_CURRENT)


def incremental_observations_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observation table kept current by streaming the landed feeds."""
    from rainline.config import table_path
    from rainline.streaming.observations import ObservationIngest

    ingest = ObservationIngest(spark, new_run_dir(spark, "observation_ingest"))
    ingest.run(table_path(tables_dir, "observation_replies"))
    return ingest.table()
