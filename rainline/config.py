"""Run settings shared by the jobs: the local zone, run clocks and storage roots."""

from __future__ import annotations

import datetime as _dt
import os
import tempfile
import uuid
from dataclasses import dataclass
from zoneinfo import ZoneInfo

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Forecast locations, observation stations and market prices are all reported in this zone.
LOCAL_ZONE = "Asia/Bangkok"


@dataclass(frozen=True)
class RunClock:
    """The wall-clock instant a job run stamps on its rows.

    ``instant`` is an aware datetime. The same moment is available as an instant column
    (``TimestampType``) and as a zone-less local wall clock (``TimestampNTZType``), both
    independent of the session time zone.
    """

    instant: _dt.datetime
    zone: str = LOCAL_ZONE

    @staticmethod
    def at_local(text: str, zone: str = LOCAL_ZONE) -> "RunClock":
        """``text`` is a local wall clock such as ``2026-04-01 08:00:00``."""
        naive = _dt.datetime.fromisoformat(text)
        return RunClock(naive.replace(tzinfo=ZoneInfo(zone)), zone)

    @staticmethod
    def at_utc(text: str, zone: str = LOCAL_ZONE) -> "RunClock":
        """``text`` is an ISO instant such as ``2026-04-01T01:00:00Z``."""
        aware = _dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
        return RunClock(aware, zone)

    @property
    def local_text(self) -> str:
        return self.instant.astimezone(ZoneInfo(self.zone)).strftime("%Y-%m-%d %H:%M:%S")

    def instant_col(self) -> Column:
        """The run time as a ``TimestampType`` literal, truncated to the second."""
        utc = self.instant.astimezone(_dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S")
        return F.make_timestamp(
            F.lit(int(utc[0:4])), F.lit(int(utc[5:7])), F.lit(int(utc[8:10])),
            F.lit(int(utc[11:13])), F.lit(int(utc[14:16])), F.lit(int(utc[17:19])), F.lit("UTC"),
        )

    def local_ntz_col(self) -> Column:
        """The run time as the local wall clock, zone-less, truncated to the second."""
        return F.to_timestamp_ntz(F.lit(self.local_text))


def local_midnight(date_text: str, zone: str = LOCAL_ZONE) -> _dt.datetime:
    """Aware datetime of local midnight starting ``date_text`` (``YYYY-MM-DD``)."""
    d = _dt.date.fromisoformat(date_text)
    return _dt.datetime(d.year, d.month, d.day, tzinfo=ZoneInfo(zone))


def instant_lit(moment: _dt.datetime) -> Column:
    """A ``TimestampType`` literal for an aware datetime, independent of the session zone."""
    utc = moment.astimezone(_dt.timezone.utc)
    return F.make_timestamp(
        F.lit(utc.year), F.lit(utc.month), F.lit(utc.day), F.lit(utc.hour), F.lit(utc.minute),
        F.lit(utc.second + utc.microsecond / 1e6).cast("decimal(16,6)"), F.lit("UTC"),
    )


def storage_root(spark: SparkSession) -> str:
    """Shared folder for tables and checkpoints a job writes.

    This is the cluster's ``spark.checkpoint.dir``. Only a local session without one
    gets a fresh temporary folder, which is then also set as its checkpoint folder.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        current = sc.getCheckpointDir()
        if current:
            root = os.path.dirname(current.rstrip("/"))
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="rainline-")
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A folder path no earlier run used, under the storage root."""
    return f"{storage_root(spark)}/rainline/{name}/{uuid.uuid4().hex}"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"
