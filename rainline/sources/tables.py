"""Reading stored tables with declared schemas, optional pushed-down predicates, and SQL."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T

from rainline.config import table_path
from rainline.schemas import INPUT_TABLES


def read_table(spark: SparkSession, tables_dir: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` with its declared schema (no inference)."""
    schema = schema or INPUT_TABLES.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def table_scan(spark: SparkSession, path: str, schema: T.StructType | None = None,
               condition: Column | str | None = None) -> DataFrame:
    """All columns of a stored Parquet table, with an optional row predicate.

    The predicate is applied directly on the scan, so Catalyst pushes it into the
    Parquet reader (row-group statistics and dictionary filtering), as a database
    would evaluate a ``WHERE`` clause at the source.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(path)
    if condition is not None:
        df = df.where(condition)
    return df


def sql_source(spark: SparkSession, sql: str, views: dict[str, DataFrame],
               args: dict | None = None) -> DataFrame:
    """The result of caller-supplied SQL over named DataFrames, as a DataFrame.

    Each DataFrame becomes a session temporary view under its name, so the SQL refers to
    tables by their plain names; ``args`` binds named parameters (``:name``).
    """
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql, args=args)


def jdbc_source(spark: SparkSession, url: str, query: str, properties: dict | None = None,
                partition_column: str | None = None, lower: int | None = None,
                upper: int | None = None, partitions: int | None = None) -> DataFrame:
    """Rows of a query against a relational database, read in parallel ranges if asked."""
    reader = spark.read.format("jdbc").option("url", url)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column:
        reader = (reader.option("dbtable", f"({query}) q").option("partitionColumn", partition_column)
                  .option("lowerBound", lower).option("upperBound", upper)
                  .option("numPartitions", partitions))
    else:
        reader = reader.option("query", query)
    return reader.load()


def spread(df: DataFrame) -> DataFrame:
    """Deal rows with large text payloads to ``spark.rainline.parseTasks`` tasks.

    A few megabytes of payloads can arrive as one split and keep one core busy while they
    are parsed. The setting belongs to runs over such small inputs; without it the scan's
    own splits are parsed where they are read and no payload is shuffled.
    """
    tasks = df.sparkSession.conf.get("spark.rainline.parseTasks", None)
    return df.repartition(int(tasks)) if tasks else df
