"""Keyed table mutation computed as pure DataFrame transformations.

Each function returns the target's new state; writers in ``rainline.operators.store``
persist it. Semantics follow a relational upsert issued row by row:

* batch rows apply in ``order``, so among batch rows sharing a key the last one wins an
  update and the first one wins an insert-if-absent;
* a key with any NULL part never matches anything (SQL equality), so such rows are
  appended as they are;
* an empty batch leaves the target unchanged.

The per-key winner is an aggregation with ``max_by`` / ``min_by`` over a struct, which
Spark evaluates partially before the shuffle, so each key contributes one row to the
exchange however many batch rows carry it. The target and the winners then meet in one
equi-join on the key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _key_present(key: Sequence[str], prefix: str = "") -> Column:
    cond = F.lit(True)
    for k in key:
        cond = cond & F.col(prefix + k).isNotNull()
    return cond


def _order_struct(order: Sequence[str | Column]) -> Column:
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    return F.struct(*cols)


def winners_per_key(batch: DataFrame, key: Sequence[str], order: Sequence[str | Column],
                    last_cols: Sequence[str], first_cols: Sequence[str] = ()) -> DataFrame:
    """One row per non-NULL key: ``last_cols`` from the key's last row in ``order`` and
    ``first_cols`` from its first row (prefixed ``first__``)."""
    o = _order_struct(order)
    aggs = []
    if last_cols:
        aggs.append(F.max_by(F.struct(*[F.col(c) for c in last_cols]), o).alias("__last"))
    if first_cols:
        aggs.append(F.min_by(F.struct(*[F.col(c).alias("first__" + c) for c in first_cols]), o).alias("__first"))
    if not aggs:
        return batch.where(_key_present(key)).select(*key).distinct()
    g = batch.where(_key_present(key)).groupBy(*key).agg(*aggs)
    out = [F.col(k) for k in key]
    if last_cols:
        out.append(F.col("__last.*"))
    if first_cols:
        out.append(F.col("__first.*"))
    return g.select(*out)


def _null_key_rows(batch: DataFrame, key: Sequence[str], schema: T.StructType) -> DataFrame:
    rows = batch.where(~_key_present(key))
    return rows.select(*[
        (F.col(f.name) if f.name in batch.columns else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in schema.fields
    ])


def upsert(target: DataFrame, batch: DataFrame, key: Sequence[str], order: Sequence[str | Column],
           update_cols: Sequence[str] | None = None, insert_from_first: bool = False,
           touch: tuple[str, Column] | None = None, unique_batch: bool = False) -> DataFrame:
    """Upsert ``batch`` into ``target`` on ``key``.

    * ``update_cols=None``: every column the batch supplies is overwritten on a match by
      the key's last batch row, NULLs included; columns the batch lacks keep their
      stored values. A new key is inserted from its last batch row, other columns NULL.
    * ``update_cols=[...]``: only those columns change on a match. A new key takes those
      columns from its last batch row and, with ``insert_from_first``, every other column
      from its first batch row.
    * ``touch=(column, value)``: a matched row also gets ``column = value`` (an
      ``updated_at`` stamp), whether or not any value changed.

    ``order`` lists the batch columns that fix the application order of batch rows.
    Batch rows with a NULL key part are appended unchanged. ``unique_batch=True`` says
    the batch already holds at most one row per key, which skips the winner aggregation.
    """
    schema = target.schema
    tcols = [f.name for f in schema.fields]
    supplied = [c for c in tcols if c in batch.columns and c not in key]
    updated = list(supplied if update_cols is None else [c for c in update_cols if c in batch.columns])
    first_cols = [c for c in supplied if c not in updated] if insert_from_first else []
    if unique_batch:
        win = batch.where(_key_present(key)).select(
            *key, *updated, *[F.col(c).alias("first__" + c) for c in first_cols])
    else:
        win = winners_per_key(batch, key, order, updated, first_cols)
    win = win.withColumn("__in_batch", F.lit(True))
    tgt = target.withColumn("__in_target", F.lit(True))
    joined = tgt.alias("t").join(win.alias("b"), on=list(key), how="full_outer")
    out = []
    for f in schema.fields:
        c = f.name
        if c in key:
            out.append(F.col(c).cast(f.dataType).alias(c))
            continue
        in_b = F.col("b.__in_batch").isNotNull()
        in_t = F.col("t.__in_target").isNotNull()
        if touch is not None and c == touch[0]:
            stored = F.col("t." + c)
            new_value = F.col("b." + c) if c in updated else F.lit(None)
            val = F.when(in_b & in_t, touch[1]).when(in_b, new_value).otherwise(stored)
        elif c in updated:
            val = F.when(in_b, F.col("b." + c)).otherwise(F.col("t." + c))
        elif c in first_cols:
            val = F.when(in_t, F.col("t." + c)).otherwise(F.col("b.first__" + c))
        else:
            val = F.col("t." + c)
        out.append(val.cast(f.dataType).alias(c))
    merged = joined.select(*out)
    return merged.unionByName(_null_key_rows(batch, key, schema))


def insert_ignore(target: DataFrame, batch: DataFrame, key: Sequence[str],
                  order: Sequence[str | Column]) -> DataFrame:
    """Insert keys absent from ``target``, each from its first batch row; stored rows win.

    Rows with a NULL key part never conflict and are all appended.
    """
    schema = target.schema
    cols = [f.name for f in schema.fields if f.name not in key]
    batch_cols = [c for c in cols if c in batch.columns]
    o = _order_struct(order)
    first = (batch.where(_key_present(key)).groupBy(*key)
             .agg(F.min_by(F.struct(*[F.col(c) for c in batch_cols]), o).alias("__first"))
             .select(*key, "__first.*"))
    new = first.join(target.where(_key_present(key)).select(*key), on=list(key), how="left_anti")
    new = new.select(*[
        (F.col(f.name) if f.name in new.columns else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in schema.fields
    ])
    return target.unionByName(new).unionByName(_null_key_rows(batch, key, schema))


def append_rows(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Plain insert of every batch row; callers check constraints first."""
    schema = target.schema
    rows = batch.select(*[
        (F.col(f.name) if f.name in batch.columns else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in schema.fields
    ])
    return target.unionByName(rows)


def fill_defaults(batch: DataFrame, schema: T.StructType, defaults: dict[str, Column]) -> DataFrame:
    """Give the batch every column of ``schema``: columns it omits take their declared
    default (or NULL); columns it supplies keep their values, explicit NULLs included."""
    out = []
    for f in schema.fields:
        if f.name in batch.columns:
            out.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            out.append(defaults.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name))
    return batch.select(*out)


def set_flag(target: DataFrame, ids: DataFrame, id_col: str, flag_col: str, value: Column,
             touch: tuple[str, Column] | None = None) -> DataFrame:
    """Set ``flag_col = value`` on rows whose id is listed in ``ids``; optionally stamp
    ``touch`` on those rows. Other rows are unchanged and listed ids that are not in the
    target add nothing."""
    listed = ids.select(F.col(id_col)).distinct().withColumn("__listed", F.lit(True))
    j = target.join(listed, on=id_col, how="left")
    hit = F.col("__listed").isNotNull()
    out = []
    for f in target.schema.fields:
        c = F.col(f.name)
        if f.name == flag_col:
            c = F.when(hit, value).otherwise(c)
        elif touch is not None and f.name == touch[0]:
            c = F.when(hit, touch[1]).otherwise(c)
        out.append(c.cast(f.dataType).alias(f.name))
    return j.select(*out)
