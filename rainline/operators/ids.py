"""Gapless ids in a given order, first-appearance numbering of keys, and id bases.

A global ``row_number()`` over an unpartitioned window would funnel every row through one
task. Instead rows are range-partitioned on the sort key (Spark samples the key to pick
balanced ranges) and sorted inside each partition. Within a partition,
``monotonically_increasing_id`` then counts rows in sort order, and a tiny table of
per-partition row counts (one row per partition) gives each partition its offset. The
tagged rows are stored first: range boundaries come from a sample, so a second run of the
same shuffle could deal rows differently, and offsets must fit the rows they number.

The sort key should be unique (a row number, a key's first position, or all columns of
distinct rows); rows with equal keys get distinct ids in an unspecified order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rainline.operators.store import staged

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in its lower 33 bits


def _sort_cols(order: Sequence[str | Column]) -> list[Column]:
    return [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order]


def _placed(df: DataFrame, order: Sequence[str | Column], partitions: int | None = None) -> DataFrame:
    """The rows stored in order, with ``__mid``: larger for later rows, its upper bits
    naming the partition and its lower bits counting from 0 within it."""
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    cols = _sort_cols(order)
    return staged(df.repartitionByRange(n, *cols).sortWithinPartitions(*cols).withColumn("__mid", F.monotonically_increasing_id()), "numbered_rows")


def _offsets(places: DataFrame) -> DataFrame:
    """For each partition, how many of the rows of ``places`` lie in those before it; one
    row per partition."""
    counts = places.groupBy(F.shiftright("__mid", _LOCAL_BITS).alias("__pid")).agg(F.count(F.lit(1)).alias("__n"))
    before = F.sum("__n").over(Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1))
    return F.broadcast(counts.select("__pid", F.coalesce(before, F.lit(0)).alias("__off")))


def _ranked(placed: DataFrame) -> DataFrame:
    """Add ``__rank``, the row's place from 0 on."""
    pid = F.shiftright("__mid", _LOCAL_BITS)
    rows = placed.withColumn("__pid", pid).join(_offsets(placed), on="__pid", how="inner")
    return rows.withColumn("__rank", F.col("__off") + F.col("__mid") - F.shiftleft("__pid", _LOCAL_BITS)).drop("__pid", "__off")


def gapless_ids(df: DataFrame, order: Sequence[str | Column], id_col: str = "rid",
                start: int | Column = 1, partitions: int | None = None) -> DataFrame:
    """Add ``id_col`` = start, start + 1, ... following ``order`` (ascending, NULLs first
    for column names), with no gaps."""
    base = start if isinstance(start, Column) else F.lit(start)
    return _ranked(_placed(df, order, partitions)).withColumn(id_col, (base.cast("long") + F.col("__rank")).cast("long")).drop("__mid", "__rank")


def appearance_ids(df: DataFrame, order_col: str, keys: dict[str, tuple[Sequence[str], str]], row_id: tuple[str, str] | None = None) -> DataFrame:
    """Number rows and several keys at once, all from one stored pass over the rows.

    ``keys`` maps an id column to its key columns and prefix: the distinct values of the key
    are numbered 1, 2, ... by their first ``order_col``, NULL being equal to NULL. ``row_id``
    names an id column and prefix for the rows' own numbers.
    """
    placed = _placed(df, [order_col])
    out = _ranked(placed)
    if row_id:
        out = out.withColumn(row_id[0], F.concat(F.lit(row_id[1]), (F.col("__rank") + 1).cast("string")))
    for id_col, (key, prefix) in keys.items():
        firsts = placed.groupBy(*key).agg(F.min("__mid").alias("__mid"))
        inside = F.row_number().over(Window.partitionBy("__pid").orderBy("__mid"))
        numbered = (firsts.withColumn("__pid", F.shiftright("__mid", _LOCAL_BITS)).withColumn("__in", inside).join(_offsets(firsts), on="__pid", how="inner")
                    .select(*[F.col(k).alias("__k_" + k) for k in key], F.concat(F.lit(prefix), (F.col("__off") + F.col("__in")).cast("string")).alias(id_col)))
        same = F.lit(True)
        for k in key:
            same = same & out[k].eqNullSafe(numbered["__k_" + k])
        out = out.join(numbered, on=same, how="left").drop(*["__k_" + k for k in key])
    return out.drop("__mid", "__rank")


def row_ids(df: DataFrame, order: Sequence[str | Column], prefix: str, id_col: str) -> DataFrame:
    """A gapless prefixed id per row: ``prefix`` + its rank in ``order`` (1 for the first)."""
    with_ids = gapless_ids(df, order, "__rid")
    return with_ids.withColumn(id_col, F.concat(F.lit(prefix), F.col("__rid").cast("string"))).drop("__rid")


def first_seen_ids(df: DataFrame, key: Sequence[str], order_col: str, prefix: str, id_col: str) -> DataFrame:
    """Number the distinct values of ``key`` 1, 2, ... by their first ``order_col`` and
    join ``prefix`` + number back to every row. NULL equals NULL in the key.

    Distinct keys are found with a partial aggregation; the numbered key table joins
    back with null-safe equality, which adaptive execution broadcasts when it is small
    and otherwise runs as a shuffle join with skewed keys split.
    """
    return appearance_ids(df, order_col, {id_col: (key, prefix)})


def max_id(df: DataFrame, id_col: str = "id") -> DataFrame:
    """One row ``max_id``: the highest id, 0 for an empty table."""
    return df.agg(F.coalesce(F.max(F.col(id_col)).cast("long"), F.lit(0).cast("long")).alias("max_id"))


def continue_ids(new_rows: DataFrame, stored: DataFrame, order: Sequence[str | Column],
                 id_col: str = "id", stored_id: str = "id") -> DataFrame:
    """Gapless ids for ``new_rows`` in ``order`` that continue after the stored maximum.

    The maximum is a one-row aggregate cross-joined as a scalar, so the stored table is
    scanned once for a single column and never shuffled.
    """
    base = max_id(stored, stored_id).select(F.col("max_id").alias("__base"))
    with_ids = gapless_ids(new_rows, order, "__rid")
    return (with_ids.join(F.broadcast(base), how="inner", on=F.lit(True))
            .withColumn(id_col, (F.col("__base") + F.col("__rid")).cast("long")).drop("__base", "__rid"))
