"""Reading document tables and storing intermediate results on shared storage."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rainline.config import new_run_dir, table_path

# Stands for a missing id while rows are ordered by id; it sorts before every real one.
NO_ID = -(1 << 63)


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared storage root and read it back.

    This cuts the lineage: a lost executor re-reads files instead of repeating the work.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def id_and_text(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", *others: Column) -> DataFrame:
    """The two columns an operator needs, as ``doc_id`` and ``text``, and ``others``; a NULL
    text is empty and a NULL id becomes ``NO_ID``. Further columns, whatever their names,
    stay out."""
    return df.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("doc_id"),
                     F.coalesce(F.col(text_col), F.lit("")).alias("text"), *others)


def restored_id(df: DataFrame, *cols: str) -> DataFrame:
    """Turn ``NO_ID`` back into NULL in ``doc_id`` and the named columns."""
    return df.withColumns({c: F.when(F.col(c) != NO_ID, F.col(c)) for c in ("doc_id", *cols)})


def slices(batch: pa.RecordBatch, column: str, most_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of whole rows holding about ``most_bytes`` of ``column``, so
    a task's memory follows the longest text and not the number of rows in a batch."""
    sizes = pa.compute.binary_length(batch.column(column)).to_pylist()
    first, held = 0, 0
    for row, size in enumerate(sizes):
        if row > first and held + (size or 0) > most_bytes:
            yield batch.slice(first, row - first)
            first, held = row, 0
        held += size or 0
    if first < len(sizes):
        yield batch.slice(first)


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a distinct number a row as ``__row``, stored so that it never changes."""
    return stored(docs.withColumn("__row", F.monotonically_increasing_id()), "numbered_documents")


def without(rows: DataFrame, rejected: DataFrame, row_col: str = "row") -> DataFrame:
    """The ``numbered`` rows whose number is not in ``rejected``, without their number."""
    return rows.join(rejected.select(F.col(row_col).alias("__row")), "__row", "left_anti").drop("__row")


def join_counted(rows: DataFrame, keyed: DataFrame, key: str, count: str) -> DataFrame:
    """Join ``rows`` to the one row of ``keyed`` with their ``key``, where ``count`` says how
    many rows have it. Keys of over a thousandth of all rows, fewer than a thousand keys, are
    joined by broadcast, so that no task receives all rows of one key."""
    most = keyed.agg(F.sum(count)).first()[0] or 0
    often = F.col(count) * 1000 > most
    heavy = F.broadcast(keyed.where(often))
    rest = rows.join(heavy.select(key), key, "left_anti").join(keyed.where(~often), key)
    return rows.join(heavy, key).unionByName(rest)


def as_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, type=f.type) for c, f in zip(columns, schema)], schema=schema)
