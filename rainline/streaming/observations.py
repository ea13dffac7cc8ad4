"""Incremental station observation load with Structured Streaming.

Each micro-batch parses its feeds once, lands the rows by observation day (a replay
overwrites what it wrote), and recomputes the days it touches from all their rows so far:
per (station, time) the first row in (fetched_at, reply_id, station position, observation
position) order, each observation of a feed counted once. Rows without a time belong to no
day and can never be repeated by key, so they are only appended. A row already stored is
never replaced by a later one, and repeated or restarted input changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainline.functions.time import local_date
from rainline.operators import merge
from rainline.operators.versions import DAY, VersionedTable, days_of, path_exists
from rainline.plans.observations import OBSERVATION_ORDER, observation_batch
from rainline.schemas import CURRENT_OBSERVATION_KEY, OBSERVATION_REPLIES, WEATHER_CURRENT
from rainline.sources.observations import parse_observations
from rainline.streaming.landing import DayLog, stream_path

ROW_ID = ["reply_id", "station_pos", "obs_pos"]


class ObservationIngest:
    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark = spark
        self.target = VersionedTable(spark, f"{state_dir}/target", WEATHER_CURRENT, "observation_time")
        self.landed = DayLog(spark, f"{state_dir}/landed", DAY)
        self.untimed = f"{state_dir}/untimed"
        self.parsed = f"{state_dir}/parsed"
        self.checkpoint = f"{state_dir}/checkpoint"

    def apply_batch(self, replies: DataFrame, batch_id: int) -> None:
        rows = observation_batch(parse_observations(replies)).withColumn(DAY, local_date(F.col("observation_time")))
        path = f"{self.parsed}/batch={batch_id}"
        rows.write.mode("overwrite").parquet(path)
        rows = self.spark.read.schema(rows.schema).parquet(path)
        rows.where(F.col(DAY).isNull()).drop(DAY).write.mode("overwrite").parquet(f"{self.untimed}/batch={batch_id}")
        dated = rows.where(F.col(DAY).isNotNull())
        self.landed.land(dated, batch_id)
        if days := days_of(dated, DAY):
            once = self.landed.read(days, rows.schema).dropDuplicates(ROW_ID)
            empty = self.spark.createDataFrame([], WEATHER_CURRENT)
            self.target.replace(merge.insert_ignore(empty, once, CURRENT_OBSERVATION_KEY, OBSERVATION_ORDER), days)

    def run(self, source_path: str, max_files_per_trigger: int | None = None) -> None:
        reader = self.spark.readStream.schema(OBSERVATION_REPLIES)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        q = (reader.parquet(stream_path(source_path)).writeStream.foreachBatch(self.apply_batch)
             .option("checkpointLocation", self.checkpoint).trigger(availableNow=True).start())
        q.awaitTermination()

    def table(self) -> DataFrame:
        rows = self.target.read()
        if not path_exists(self.spark, self.untimed):
            return rows
        untimed = self.spark.read.parquet(self.untimed).dropDuplicates(ROW_ID)
        return rows.union(untimed.select(*[F.col(f.name).cast(f.dataType) for f in WEATHER_CURRENT.fields]))
