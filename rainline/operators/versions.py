"""Tables kept as a folder of files per day and a file list per version.

A load writes the days it changes to new folders and then a new list, which names each
day's current folder. Files of other days are neither read nor written. A version exists once
its list is complete, so readers see all of a load or none of it, a load that stops halfway
leaves the version before it in place, and older versions stay readable.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rainline.config import instant_lit, local_midnight
from rainline.functions.time import local_date
from rainline.operators.store import write_table

DAY = "table_day"
_NO_DAY = "__HIVE_DEFAULT_PARTITION__"  # how Spark names the folder of rows without a day
_LIST = T.StructType([T.StructField("day", T.DateType()), T.StructField("folder", T.StringType())])


def path_exists(spark: SparkSession, path: str) -> bool:
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)


def days_of(rows: DataFrame, day: str) -> list[_dt.date | None]:
    """The distinct values of a date column; a table has one row a day of them."""
    return [r[0] for r in rows.select(day).distinct().collect()]


class VersionedTable:
    """A table under ``root`` whose rows belong to the local day of ``time_col``; rows
    without a time form a day of their own.

    ``base`` may hold rows stored elsewhere. They count for every day that this table has
    not written yet, so a table of any layout can be continued without being copied.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, time_col: str,
                 base: DataFrame | None = None, cluster_by: Sequence[str] = ()):
        self.spark, self.root, self.schema, self.time_col = spark, root.rstrip("/"), schema, time_col
        self.base, self.cluster_by = base, cluster_by

    def versions(self, complete: bool = True) -> list[int]:
        """Complete versions, oldest first; or all, with those whose load stopped."""
        pattern = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/versions/*" + ("/_SUCCESS" if complete else ""))
        listed = pattern.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
        return sorted(int((s.getPath().getParent() if complete else s.getPath()).getName()) for s in listed)

    def folders(self, version: int | None = None) -> dict[_dt.date | None, str | None]:
        """The folder of every day written so far (None for a day without rows)."""
        known = self.versions()
        if not known:
            return {}
        rows = self.spark.read.schema(_LIST).parquet(f"{self.root}/versions/{version or known[-1]:08d}").collect()
        return {r["day"]: r["folder"] for r in rows}

    def _base_days(self, days: list[_dt.date | None], inside: bool) -> DataFrame:
        """Base rows of the listed days, or of all others. Bounds on the time itself reach
        the file scan, where they skip what lies outside."""
        dated = sorted(d for d in days if d is not None)
        own = local_date(F.col(self.time_col))
        hit = own.isin(dated) if dated else F.lit(False)
        if inside and dated:
            end = (dated[-1] + _dt.timedelta(days=1)).isoformat()
            hit = hit & F.col(self.time_col).between(instant_lit(local_midnight(dated[0].isoformat())), instant_lit(local_midnight(end)))
        hit = F.coalesce(hit, F.lit(False)) | (own.isNull() if None in days else F.lit(False))
        return self.base.where(hit if inside else ~hit)

    def read(self, days: Sequence[_dt.date | None] | None = None, version: int | None = None) -> DataFrame:
        """The whole table, or only the listed days of it."""
        held = self.folders(version)
        wanted = [f for d, f in held.items() if f and (days is None or d in days)]
        rows = self.spark.read.schema(self.schema).parquet(*wanted) if wanted else self.spark.createDataFrame([], self.schema)
        if self.base is not None:
            rest = self._base_days(list(held), False) if days is None else self._base_days([d for d in days if d not in held], True)
            rows = rows.union(rest.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields]))
        return rows

    def replace(self, rows: DataFrame, days: Sequence[_dt.date | None]) -> int:
        """Make ``rows`` the whole content of the listed days; returns the new version."""
        folders, version = self.folders(), max(self.versions(complete=False), default=0) + 1
        data = f"{self.root}/data/{uuid.uuid4().hex}"
        write_table(rows.withColumn(DAY, local_date(F.col(self.time_col))), data, [DAY], self.cluster_by)
        for day in days:
            folder = f"{data}/{DAY}={_NO_DAY if day is None else day.isoformat()}"
            folders[day] = folder if path_exists(self.spark, folder) else None
        (self.spark.createDataFrame(list(folders.items()), _LIST).coalesce(1)
         .write.mode("errorifexists").parquet(f"{self.root}/versions/{version:08d}"))
        return version

    def merge(self, batch: DataFrame, change: Callable[[DataFrame, DataFrame], DataFrame]) -> DataFrame:
        """Replace the days that ``batch`` touches by ``change(stored rows of those days,
        batch)``; returns the table. An empty batch changes nothing and writes nothing."""
        days = days_of(batch.select(local_date(F.col(self.time_col)).alias(DAY)), DAY)
        if days:
            self.replace(change(self.read(days), batch), days)
        return self.read()
