"""Incremental hourly forecast load with Structured Streaming.

Landed replies are read as a file stream with a declared schema. Each micro-batch:

1. parses its replies once and lands the candidate rows by forecast day, the failed
   replies by the day of their run, and an index that tells which forecast days a fetch
   has rows for;
2. finds the forecast days it affects: days of its own rows and, from the index, days of
   any fetch that one of its replies failed;
3. recomputes those days from their starting rows and all their candidate rows so far,
   excluding failed fetches, with the same winner rule as the batch load;
4. writes them as a new version of the table, which leaves other days as they are.

A batch reads only the days it affects, however long the history. The final table equals
the batch load over all replies whatever the batch sizes, landing order, duplicates or
restarts: a late reply from an older run never wins, and a fetch whose failure lands after
its other replies loses its rows again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainline.functions.time import local_date
from rainline.operators import merge
from rainline.operators.versions import DAY, VersionedTable, days_of
from rainline.plans.forecasts import ROW_ORDER, enrich
from rainline.schemas import FORECAST_REPLIES, HOURLY_KEY, WEATHER_FORECAST
from rainline.sources import forecasts as replies_src
from rainline.streaming.landing import DayLog, stream_path

RUN_DAY = "run_day"


class ForecastIngest:
    """State folders of one incremental load, all under ``state_dir``: ``target`` (the
    hourly table), ``start`` (its rows before the load), ``candidates``, ``fetch_days`` and
    ``failures`` (landed per batch), ``parsed`` and ``checkpoint``."""

    def __init__(self, spark: SparkSession, base: DataFrame, state_dir: str, plan: str = "hourly"):
        self.spark = spark
        self.base = base
        self.plan = plan
        self.start = VersionedTable(spark, f"{state_dir}/start", WEATHER_FORECAST, "forecast_datetime", None, ["coordinate_id"])
        self.target = VersionedTable(spark, f"{state_dir}/target", WEATHER_FORECAST, "forecast_datetime", None, ["coordinate_id"])
        self.candidates = DayLog(spark, f"{state_dir}/candidates", DAY)
        self.fetch_days = DayLog(spark, f"{state_dir}/fetch_days", RUN_DAY)
        self.failures = DayLog(spark, f"{state_dir}/failures", RUN_DAY)
        self.parsed = f"{state_dir}/parsed"
        self.checkpoint = f"{state_dir}/checkpoint"

    def initialize(self) -> None:
        """Store the starting rows by day, once; a start that was cut short is made anew."""
        if not self.start.versions():
            days = days_of(self.base.select(local_date(F.col("forecast_datetime")).alias(DAY)), DAY)
            self.start.replace(self.base, days)

    def apply_batch(self, replies: DataFrame, batch_id: int) -> None:
        spark, key = self.spark, replies_src.FETCH_KEY
        every = enrich(replies_src.reply_rows(replies.where(F.col("plan") == self.plan), keep=["plan", "run_ts", "landed_at"]))
        every = every.withColumns({DAY: local_date(F.col("forecast_datetime")), RUN_DAY: local_date(F.col("run_ts"))})
        path = f"{self.parsed}/batch={batch_id}"
        every.write.mode("overwrite").parquet(path)
        every = spark.read.schema(every.schema).parquet(path)
        rows, failed = every.where(F.col(DAY).isNotNull()), every.where("failed").select(*key, RUN_DAY).distinct()
        fetches = rows.select(*key, RUN_DAY, DAY).distinct()
        self.candidates.land(rows, batch_id)
        self.fetch_days.land(fetches.withColumnRenamed(DAY, "day"), batch_id)
        self.failures.land(failed, batch_id)

        days = set(days_of(rows, DAY))
        if late := days_of(failed, RUN_DAY):
            known = self.fetch_days.read(late, fetches.withColumnRenamed(DAY, "day").schema)
            days |= set(days_of(known.join(failed, key, "left_semi"), "day"))
        if not days:
            return
        live = self.candidates.read(days, every.schema)
        gone = self.failures.read(days_of(live, RUN_DAY), failed.schema).distinct()
        state = merge.upsert(self.start.read(list(days)), live.join(gone, key, "left_anti"), HOURLY_KEY, ROW_ORDER)
        self.target.replace(state, list(days))

    def run(self, source_path: str, max_files_per_trigger: int | None = None) -> None:
        """Process everything landed so far (``availableNow``) and stop."""
        self.initialize()
        reader = self.spark.readStream.schema(FORECAST_REPLIES)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        stream = reader.parquet(stream_path(source_path))
        q = (stream.writeStream.foreachBatch(self.apply_batch).option("checkpointLocation", self.checkpoint)
             .trigger(availableNow=True).start())
        q.awaitTermination()

    def table(self) -> DataFrame:
        """Days that no batch has written yet hold their starting rows."""
        written = self.target.folders()
        return self.target.read().union(self.start.read([d for d in self.start.folders() if d not in written]))
