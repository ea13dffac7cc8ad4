"""Drawing documents that resemble a target collection, by importance resampling.

A document's features are its runs of one or two words, hashed to buckets by CRC-32. A
bucket's gain is the logarithm of how much more often the target uses it than all documents
do; a document's weight is its mean gain, and Gumbel noise fixed by its id turns the highest
scores into a draw without replacement.

CRCs are computed for many features at once: the distinct features of a batch are laid out
by length as rows of byte matrices, all checksums of a matrix advance one column at a time,
and the buckets are scattered back to every occurrence.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainline.llm.tables import as_batch, id_and_text, restored_id, slices, stored
from rainline.operators.ids import gapless_ids

# Letters A-Z become lower case, digits, a-z and all bytes beyond ASCII stay, the rest separates words.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def _crc_steps() -> np.ndarray:
    """What each value of the low byte adds to a reflected CRC-32."""
    steps = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        steps = np.where(steps & 1, np.uint32(0xEDB88320) ^ (steps >> 1), steps >> 1)
    return steps


_STEPS = _crc_steps()


def crc32_of(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """CRC-32 of the pieces of ``data`` (uint8) that begin at ``starts``."""
    found = np.empty(len(starts), np.uint32)
    order = np.argsort(lengths, kind="stable")
    cuts = np.flatnonzero(np.diff(lengths[order])) + 1
    for same in np.split(order, cuts) if len(order) else ():
        length = int(lengths[same[0]])
        if length > 8 * len(same):  # a few long pieces have more columns than a matrix is good for
            found[same] = [zlib.crc32(data[s:s + length]) for s in starts[same].tolist()]
            continue
        crc = np.full(len(same), 0xFFFFFFFF, np.uint32)
        for column in range(length):
            crc = _STEPS[(crc ^ data[starts[same] + column]) & 0xFF] ^ (crc >> np.uint32(8))
        found[same] = ~crc
    return found


def _distinct(codes: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each value's number, and where each number occurs first."""
    numbers = codes.dictionary_encode().indices.to_numpy()
    first = np.empty(int(numbers.max(initial=-1)) + 1, np.int64)
    first[numbers[::-1]] = np.arange(len(numbers))[::-1]
    return numbers, first


def feature_buckets(texts: list[str], buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every feature of the texts, text by text, and each text's number of words."""
    joined = [b" ".join(t.encode().translate(_WORD_BYTES).split()) for t in texts]
    n_words = np.array([t.count(b" ") + 1 if t else 0 for t in joined], np.int64)
    whole = b" ".join(t for t in joined if t) + b" "
    data = np.frombuffer(whole, np.uint8)
    ends = np.flatnonzero(data == 32) if n_words.any() else np.zeros(0, np.int64)
    starts = np.r_[0, ends + 1]
    words = pa.Array.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(starts), pa.py_buffer(whole)])
    starts = starts[:-1]
    numbers, first = _distinct(words)
    single = (crc32_of(data, starts[first], (ends - starts)[first]) % buckets)[numbers]
    follows = np.ones(len(ends), bool)
    follows[np.cumsum(n_words)[n_words > 0] - 1] = False  # the last word of a text starts no pair
    pairs = np.flatnonzero(follows)
    numbers, first = _distinct(pa.array(numbers[pairs].astype(np.int64) << 32 | numbers[pairs + 1]))
    at = pairs[first]
    double = (crc32_of(data, starts[at], ends[at + 1] - starts[at]) % buckets)[numbers]
    place = np.arange(len(ends)) + np.cumsum(follows) - follows
    out = np.empty(len(single) + len(double), np.int64)
    out[place], out[place[pairs] + 1] = single, double
    return out, n_words


def bucket_counts(docs: DataFrame, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                total += np.bincount(feature_buckets(part.column("text").to_pylist(), buckets)[0], minlength=buckets)
        used = np.flatnonzero(total)
        yield as_batch([used, total[used]], pa.schema([("bucket", pa.int64()), ("n", pa.int64())]))

    counts = np.zeros(buckets, np.int64)
    rows = docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    for row in rows.collect():  # at most ``buckets`` rows
        counts[row["bucket"]] = row["n"]
    return counts


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1,000 times the logarithm of target over source frequency per bucket, rounded down;
    every bucket counts once more than it was seen."""
    over, under = int(source.sum()) + len(source), int(target.sum()) + len(target)
    return np.array([math.floor(1000 * math.log((t + 1) * over / ((s + 1) * under))) for s, t in zip(source.tolist(), target.tolist())], np.int64)


def weigh(docs: DataFrame, gain: np.ndarray) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight``, the mean gain rounded down."""
    columns = pa.schema([(c, pa.int64()) for c in ("doc_id", "n_words", "n_features", "weight")])

    def mean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found, n_words = feature_buckets(part.column("text").to_pylist(), len(gain))
                n = np.maximum(2 * n_words - 1, 0)
                sums = np.diff(np.r_[0, np.cumsum(gain[found])][np.r_[0, np.cumsum(n)]])
                yield as_batch([part.column("doc_id"), n_words, n, sums // np.maximum(n, 1)], columns)

    return docs.mapInArrow(mean, "doc_id long, n_words long, n_features long, weight long")


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20, buckets: int = 10_000, seed: int = 7,
             id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Draw ``percent`` of the documents with ``min_words`` or more, likelier the more they
    resemble the texts of ``target``.

    One row per document: ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank``
    (1 for the highest score; NULL if not drawn). Ties go to the smaller id. NULL texts have
    no features and weight 0; rows with a NULL id share one noise value and rank first among
    equal scores; repeated rows are drawn each on their own. With an empty ``target`` all
    gains follow from the documents alone. An empty ``docs`` gives no rows.
    """
    docs = id_and_text(docs, id_col, text_col)
    gain = gains(bucket_counts(docs, buckets), bucket_counts(id_and_text(target, text_col=text_col, id_col=target.columns[0]), buckets))
    chance = (F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10).cast("double") + 0.5) / 2.0 ** 32
    scored = stored(weigh(docs, gain).withColumn("score", F.col("weight") + F.floor(-1000 * F.ln(-F.ln(chance)))), "scored_documents")
    able = F.col("n_words") >= min_words
    drawn = scored.where(able).count() * percent // 100
    ranked = gapless_ids(scored.where(able), [F.col("score").desc(), F.col("doc_id")], "rank")
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    whole = ranked.unionByName(scored.where(~able).withColumn("rank", F.lit(None).cast("long")))
    return restored_id(whole.select("doc_id", "n_features", "weight", "score", "rank"))
