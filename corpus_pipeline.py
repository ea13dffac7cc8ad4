"""From raw documents to packed training sequences.

``STAGES`` names the stages in order. A stage is a function of (spark, docs, tables_dir)
that works on all documents its predecessor kept; every stage but the last returns the
columns it was given. Rows are told apart by a number and not by ``doc_id``, which may repeat
or be NULL; a NULL text is empty. An empty table stays empty. ``run`` applies the stages,
storing each result as Parquet so that a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainline.llm import decontaminate, packing, simhash, suffix_dedup, toxicity
from rainline.llm.jobs import tokenizer
from rainline.llm.tables import numbered, read, stored, without


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents scored below 0.5 for toxicity."""
    rows = numbered(docs)
    scores = toxicity.score_toxicity(rows, read(spark, tables_dir, "labels"), row_col="__row")
    return without(rows, scores.where("score >= 0.5")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates."""
    rows = numbered(docs)
    return without(rows, simhash.near_duplicates(rows, row_col="__row").where("not kept")).select(docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the strings of 100 bytes or more that occur earlier. A document
    of which nothing is left goes; characters stay whole."""
    rows = numbered(docs).withColumn("__no_text", F.col("text").isNull())
    left = suffix_dedup.remove_repeats(rows, whole_characters=True, row_col="__row", others=[c for c in rows.columns if c != "text"])
    left = left.where("n_removed = 0 or length(kept) > 0").select("n_removed", F.when(~F.col("others.__no_text"), F.decode("kept", "UTF-8")).alias("text"), "others.*")
    n_chars = F.when(F.col("n_removed") == 0, F.col("n_chars")).otherwise(F.length("text"))
    return left.withColumn("n_chars", n_chars.cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    rows = numbered(docs)
    leaks = decontaminate.find_leaks(rows, read(spark, tables_dir, "benchmark"), id_col="__row")
    return without(rows, leaks, "doc_id").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token pieces with their place in sequences of 4,096 tokens."""
    return packing.pack(docs, tokenizer("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_strings", cut_repeats),
    ("benchmark_leaks", drop_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; the last stage's result."""
    docs = read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name)
    return docs
