"""Projections, renames, filters, stamps and small aggregations used by the jobs."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def project_rename(df: DataFrame, mapping: Sequence[tuple[str, str]], add_null: Sequence[tuple[str, str]] = ()) -> DataFrame:
    """Select and rename in one projection: ``mapping`` lists ``(source, target)`` pairs
    applied simultaneously (so a name can be both a source and a target), and
    ``add_null`` adds ``(name, type)`` columns of NULLs."""
    cols = [F.col(src).alias(dst) for src, dst in mapping]
    cols += [F.lit(None).cast(t).alias(n) for n, t in add_null]
    return df.select(*cols)


def normalized_name(name: str) -> str:
    """Trimmed, lower-cased, inner spaces to ``_``; parentheses stay."""
    return re.sub(" ", "_", name.strip().lower())


def normalize_headers(df: DataFrame) -> DataFrame:
    """Rename every column to its normalized name (the rule is idempotent)."""
    return df.toDF(*[normalized_name(c) for c in df.columns])


def audit_columns(df: DataFrame, stamp: Column, created: str = "created_at", updated: str = "updated_at") -> DataFrame:
    """Stamp created and updated columns with the same run time literal."""
    return df.withColumns({created: stamp, updated: stamp})


def between_dates(column: str, start: str | None, end: str | None, whole_end_day: bool = False) -> Column | None:
    """``column >= start 00:00 AND column <= end 00:00`` on a wall-clock column.

    A timestamp compared with a date bound counts the end day only at midnight;
    ``whole_end_day`` includes all of it. With either bound missing there is no filter.
    Bounds are literals, so the predicate is pushed into the Parquet scan.
    """
    if not start or not end:
        return None
    lo = F.expr(f"TIMESTAMP_NTZ '{start} 00:00:00'")
    if whole_end_day:
        return (F.col(column) >= lo) & (F.col(column) < F.expr(f"TIMESTAMP_NTZ '{end} 00:00:00' + INTERVAL 1 DAY"))
    return (F.col(column) >= lo) & (F.col(column) <= F.expr(f"TIMESTAMP_NTZ '{end} 00:00:00'"))


def date_range_filter(df: DataFrame, column: str, start: str | None, end: str | None,
                      whole_end_day: bool = False) -> DataFrame:
    cond = between_dates(column, start, end, whole_end_day)
    return df if cond is None else df.where(cond)


def first_per_key(df: DataFrame, key: Sequence[str], order_col: str) -> DataFrame:
    """The whole row with the smallest ``order_col`` per key (NULL forms one group)."""
    cols = [c for c in df.columns]
    g = df.groupBy(*key).agg(F.min_by(F.struct(*[F.col(c) for c in cols]), F.col(order_col)).alias("__r"))
    return g.select("__r.*")


def collect_in_order(df: DataFrame, key: Sequence[str], value: str, order_col: str, out: str) -> DataFrame:
    """Per non-NULL key, the list of ``value`` in ``order_col`` order (duplicates and NULLs kept)."""
    keyed = df
    for k in key:
        keyed = keyed.where(F.col(k).isNotNull())
    g = keyed.groupBy(*key).agg(F.array_sort(F.collect_list(F.struct(F.col(order_col).alias("o"), F.col(value).alias("v")))).alias("__l"))
    return g.select(*key, F.transform("__l", lambda x: x["v"]).alias(out))
