"""Writing tables: layout, whole-table replacement, stored intermediates, reports and CSV.

Tables that are changed in part are kept in versions (``rainline.operators.versions``).
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rainline.config import new_run_dir

log = logging.getLogger("rainline")


def layout(df: DataFrame, partition_by: Sequence[str], cluster_by: Sequence[str] = ()) -> DataFrame:
    """Range-partition rows on (partition columns, cluster columns) before a write.

    Each task then holds a contiguous slice of partition values, so the number of files
    stays near the number of tasks plus partitions instead of tasks x partitions, and
    rows inside a file are clustered for Parquet min/max pruning. Adaptive execution
    sizes the number of ranges.
    """
    cols = list(partition_by) + list(cluster_by)
    if not cols:
        return df
    return df.repartitionByRange(*[F.col(c) for c in cols])


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                cluster_by: Sequence[str] = (), mode: str = "overwrite") -> None:
    """Write ``df`` as a Parquet table at ``path`` (a folder this run owns)."""
    w = layout(df, partition_by, cluster_by).write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def read_back(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a written table with its declared schema, in the schema's column order. A
    partitioned table without rows has no file to infer from and reads as empty."""
    try:
        df = spark.read.parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return spark.createDataFrame([], schema)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def overwrite_table(spark: SparkSession, df: DataFrame, path: str, schema: T.StructType) -> DataFrame:
    """Replace the table at ``path`` with ``df``; returns the table read back."""
    write_table(df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]), path)
    return read_back(spark, path, schema)


def staged(rows: DataFrame, name: str) -> DataFrame:
    """Write rows to a fresh folder and read them back, so that several steps share one
    computation and a lost executor re-reads files instead of repeating it."""
    path = new_run_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_report(spark: SparkSession, rows: DataFrame, name: str) -> DataFrame:
    """Write what a load left out as a table of its own, log the folder, and read it back."""
    path = new_run_dir(spark, name)
    rows.write.parquet(path)
    log.info("%s: %s", name, path)
    return spark.read.schema(rows.schema).parquet(path)


def export_csv(df: DataFrame, path: str) -> None:
    """Headed CSV files without an index column: UTF-8, fields with commas, quotes or line
    breaks quoted with ``"`` and inner quotes doubled, NULL as an empty field, arrays as
    JSON text. An empty string is written as ``""`` so it reads back as empty text."""
    out = df.select(*[
        (F.to_json(F.col(f.name)) if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType))
         else F.col(f.name)).alias(f.name)
        for f in df.schema.fields
    ])
    (out.write.mode("overwrite").option("header", True).option("quote", '"').option("escape", '"')
     .option("encoding", "UTF-8").option("nullValue", None).option("emptyValue", '""')
     .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss").option("lineSep", "\n")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def read_csv(spark: SparkSession, path: str, schema: T.StructType, empty_as_null: bool = True) -> DataFrame:
    """Read headed CSV files with a declared schema (no inference). Quoted fields may
    span lines; ``""`` doubles a quote inside a field."""
    r = (spark.read.schema(schema).option("header", True).option("quote", '"').option("escape", '"')
         .option("multiLine", True).option("encoding", "UTF-8").option("mode", "FAILFAST")
         .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
    if not empty_as_null:
        r = r.option("emptyValue", "")
    return r.csv(path)


def jdbc_merge(spark: SparkSession, batch: DataFrame, url: str, table: str, key: Sequence[str],
               update_cols: Sequence[str] | None = None, ignore_existing: bool = False,
               properties: dict | None = None, page_size: int = 2000) -> int:
    """Apply an upsert (or insert-if-absent) of ``batch`` to a relational table.

    The batch must hold one row per key (see ``merge.winners_per_key``). Executors write
    it in parallel to a staging table with ``batchsize = page_size``; then one
    set-based ``INSERT ... ON CONFLICT`` statement moves it into ``table`` inside a
    single transaction opened on the driver, so the target sees all of the batch or
    none of it. Returns the number of rows submitted.
    """
    props = dict(properties or {})
    n = batch.count()
    if n == 0:
        return 0
    staging = f"{table}__staging"
    (batch.write.mode("overwrite").option("batchsize", page_size).option("truncate", True)
     .jdbc(url, staging, properties=props))
    cols = batch.columns
    updated = [c for c in (update_cols or cols) if c not in key]
    conflict = ", ".join(key)
    if ignore_existing or not updated:
        action = "DO NOTHING"
    else:
        action = "DO UPDATE SET " + ", ".join(f"{c} = EXCLUDED.{c}" for c in updated)
    sql = (f"INSERT INTO {table} ({', '.join(cols)}) SELECT {', '.join(cols)} FROM {staging} "
           f"ON CONFLICT ({conflict}) {action}")
    jvm = spark._jvm
    jprops = jvm.java.util.Properties()
    for k, v in props.items():
        jprops.setProperty(k, str(v))
    conn = jvm.java.sql.DriverManager.getConnection(url, jprops)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        stmt.executeUpdate(sql)
        stmt.executeUpdate(f"DROP TABLE {staging}")
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()
    return n
