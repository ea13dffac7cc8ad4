"""The operators applied to a folder of tables, as functions of (spark, tables_dir).

Each job covers its whole table and returns digests of the operator's results: counts,
checksums and places that identify every text without carrying it.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rainline.llm import (chat, decontaminate, packing, prefix_trie, quality_model, quality_rules, resampling, sharding, shingle_dedup,
                          simhash, suffix_dedup, token_files, toxicity)
from rainline.llm.tables import read


def tokenizer(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(parts: int) -> Column:
    """A document's fold, fixed by its id alone."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove every 100-byte string that occurs earlier; digest of what is left."""
    return suffix_dedup.remove_repeats(read(spark, tables_dir, "documents")).drop("kept")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences of 4,096 tokens; the place of every piece."""
    return packing.pack(read(spark, tables_dir, "documents"), tokenizer("word_bpe_49k.json")).drop("ids")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents whose SimHash fingerprints are connected by steps of two bits."""
    return simhash.near_duplicates(read(spark, tables_dir, "documents"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return quality_rules.apply_rules(read(spark, tables_dir, "documents"))


def _classified(scores: DataFrame, held_out: Column, cut: float) -> DataFrame:
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= cut).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document's quality; a quarter of the labels stays out of the training."""
    held_out = fold(4) == 2
    labels = read(spark, tables_dir, "labels").where(~held_out)
    return _classified(quality_model.score_quality(read(spark, tables_dir, "documents"), labels), held_out, 0.7)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document's toxicity; a fifth of the labels stays out of the training."""
    held_out = fold(5) == 0
    labels = read(spark, tables_dir, "labels").where(~held_out)
    return _classified(toxicity.score_toxicity(read(spark, tables_dir, "documents"), labels), held_out, 0.5)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deal all documents to 40 shards whose row counts differ by at most one."""
    text = F.coalesce("text", F.lit(""))
    rows = read(spark, tables_dir, "documents").select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return sharding.assign_shards(rows, 40).select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                                                   F.lit(None).cast("int").alias("grown_shard"))


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Format conversations as training windows and read them back; digest of each."""
    return chat.conversation_digests(chat.format_windows(turns))


def token_file_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents' token ids to files and read them back; digest of each document."""
    return token_files.read_digests(*token_files.write(read(spark, tables_dir, "documents"), tokenizer("byte_bpe_50k.json")))


def leaked_test_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain a benchmark item."""
    return decontaminate.find_leaks(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))


def resampled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draw a quarter of the documents by their likeness to the benchmark items."""
    return resampling.resample(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))


def conversation_nodes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The prefix trie of all conversations, a row per node; digest of those that end there."""
    return prefix_trie.build_trie(turns, conversations)


def shingle_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents that share four fifths of their four-word shingles."""
    return shingle_dedup.near_duplicates(read(spark, tables_dir, "documents"), words=4)
