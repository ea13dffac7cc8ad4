"""Constraint checks: keys of a batch before it is written, and declared rules of stored tables.

``key_violations`` reports keys as ``(rule, <key columns>, n)``, computed with filters, a
grouped count and an anti-join, so checking costs one pass over the batch plus one shuffle
on the key. ``broken_rules`` sets apart the rows of a table that break its rules.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def key_violations(batch: DataFrame, key: Sequence[str], parent: DataFrame | None = None,
                   fk: tuple[str, str] | None = None) -> DataFrame:
    """Rows ``(rule, key..., n)``:

    * ``not_null``: keys with a NULL part (grouped by the key values as they are);
    * ``duplicate_key``: non-NULL keys carried by more than one batch row;
    * ``foreign_key``: keys whose ``fk[0]`` value is not a ``fk[1]`` of ``parent``.

    ``n`` is the number of batch rows carrying the key. A clean batch gives no rows.
    """
    key = list(key)
    any_null = F.lit(False)
    for k in key:
        any_null = any_null | F.col(k).isNull()
    counts = batch.groupBy(*key).agg(F.count(F.lit(1)).alias("n"), F.first(any_null).alias("__null"))
    not_null = counts.where("__null").select(F.lit("not_null").alias("rule"), *key, "n")
    dup = counts.where(~F.col("__null") & (F.col("n") > 1)).select(F.lit("duplicate_key").alias("rule"), *key, "n")
    out = not_null.unionByName(dup)
    if parent is not None and fk is not None:
        child_col, parent_col = fk
        parents = parent.select(F.col(parent_col).alias(child_col)).where(F.col(child_col).isNotNull())
        orphans = counts.join(parents, on=child_col, how="left_anti")
        out = out.unionByName(orphans.select(F.lit("foreign_key").alias("rule"), *key, "n"))
    return out


@dataclass(frozen=True)
class Rule:
    """A declared rule of a table: ``not_null``, ``unique``, ``reference``, ``range`` or
    ``length``. ``parent`` holds the values a reference may have in its first column; ``low``
    and ``high`` bound a range, ``high`` a length in code points. NULL breaks only
    ``not_null``, and a key with a NULL part is never repeated."""

    kind: str
    columns: tuple[str, ...]
    low: float | None = None
    high: float | None = None
    parent: DataFrame | None = None

    @property
    def column_name(self) -> str:
        return "+".join(self.columns)


def broken_rules(rows: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """The rows that break a rule, with ``broken``: the places in ``rules`` of those they break.

    All rules are tested in one projection. Keys that occur twice and known parent values
    are joined to the rows first, one join for each such rule.
    """
    tests, out = [], rows
    for at, rule in enumerate(rules):
        first, mark = F.col(rule.columns[0]), f"__rule_{at}"
        if rule.kind == "not_null":
            tests.append(first.isNull())
        elif rule.kind == "range":
            tests.append(~first.between(rule.low, rule.high))
        elif rule.kind == "length":
            tests.append(F.length(first) > rule.high)
        elif rule.kind == "unique":
            repeated = rows.groupBy(*rule.columns).agg(F.count("*").alias(mark)).where(F.col(mark) > 1)
            out = out.join(repeated, list(rule.columns), "left")
            tests.append(F.col(mark).isNotNull())
        elif rule.kind == "reference":
            known = rule.parent.select(F.col(rule.parent.columns[0]).alias(rule.columns[0])).distinct().withColumn(mark, F.lit(True))
            out = out.join(known, rule.columns[0], "left")
            tests.append(first.isNotNull() & F.col(mark).isNull())
        else:
            raise ValueError(f"unknown rule {rule.kind}")
    marked = out.withColumn("broken", F.array_compact(F.array(*[F.when(test, at) for at, test in enumerate(tests)])))
    return marked.where(F.size("broken") > 0).select(*rows.columns, "broken")


def rule_counts(broken: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """``rule``, ``column_name`` and ``n_bad``, the rows that break it, for every rule."""
    listed = broken.sparkSession.createDataFrame([(at, r.kind, r.column_name) for at, r in enumerate(rules)], "at int, rule string, column_name string")
    found = broken.select(F.explode("broken").alias("at")).groupBy("at").agg(F.count("*").alias("n_bad"))
    return listed.join(found, "at", "left").select("rule", "column_name", F.coalesce("n_bad", F.lit(0)).cast("long").alias("n_bad"))
