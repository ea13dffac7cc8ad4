"""Rows that a stream lands by day, so that a batch can read back a few days of its history."""

from __future__ import annotations

import datetime as _dt
import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainline.operators.store import layout
from rainline.operators.versions import path_exists


class DayLog:
    """Rows under ``<path>/<day>=.../batch=...``. A batch that is played again overwrites
    what it wrote before; reading some days lists and opens only their folders."""

    def __init__(self, spark: SparkSession, path: str, day: str):
        self.spark, self.path, self.day = spark, path, day

    def land(self, rows: DataFrame, batch_id: int) -> None:
        (layout(rows, [self.day]).withColumn("batch", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(self.day, "batch").parquet(self.path))

    def read(self, days: Iterable[_dt.date], schema) -> DataFrame:
        """The landed rows of ``days`` in ``schema``'s columns, the day itself left out."""
        folders = [f for d in sorted(days) if path_exists(self.spark, f := f"{self.path}/{self.day}={d.isoformat()}")]
        columns = [f for f in schema.fields if f.name != self.day]
        schema = type(schema)(columns)
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", self.path).parquet(*folders).select(*[f.name for f in columns])


def stream_path(path: str) -> str:
    """File-stream path for a landing folder, or for a single landed Parquet file (as a
    one-file glob, since a stream source needs a folder or a pattern)."""
    if os.path.isfile(path):
        folder, name = os.path.split(path)
        return f"{folder}/{name[:-1]}[{name[-1]}]"
    return path
