"""Near-duplicate groups by the share of word shingles that two texts have in common.

Texts with equal sets of shingles collapse first. The rest is sketched by MinHash; sketches
are cut into bands, and texts that agree in a whole band are candidates. A candidate pair is
compared a batch of hashes at a time and dropped once it is all but certain, given the
agreements seen so far, that the texts share too little. What survives is compared on the
full sets.

A bucket of candidates is first compared with one text, its hub, which settles a group of
copies in linear work. Only buckets whose texts are still in different groups are then
compared throughout, in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from hashlib import blake2b
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainline.llm.simhash import components
from rainline.llm.tables import NO_ID, as_batch, id_and_text, join_counted, slices, stored

BANDS, ROWS, BATCH = 40, 5, 20  # a pair that shares 0.8 agrees in no band once in 7 million times
_RNG = np.random.default_rng(20)
_FACTORS = _RNG.integers(0, 1 << 31, BANDS * ROWS, np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _RNG.integers(0, 1 << 32, BANDS * ROWS, np.uint32)
_BAND_FACTORS = _RNG.integers(0, 1 << 63, (BANDS, ROWS), np.uint64) * np.uint64(2) + np.uint64(1)

BLOCK = 512  # texts on one side of a comparison task
LEFT, RIGHT, BOTH = 1, 2, 3


def shingles(text: str, words: int) -> np.ndarray:
    """64-bit hashes of the distinct runs of ``words`` words, ascending; a text with fewer
    words is one run."""
    from xxhash import xxh64_intdigest

    parts = text.encode().lower().split()  # bytes: only A-Z change, only ASCII white space splits
    if not parts:
        return np.zeros(0, np.uint64)
    joined, ends = b" ".join(parts), np.cumsum([len(p) + 1 for p in parts]) - 1
    starts, words = np.r_[0, ends[:-1] + 1], min(words, len(parts))
    return np.unique(np.fromiter((xxh64_intdigest(joined[a:b]) for a, b in zip(starts.tolist(), ends[words - 1:].tolist())), np.uint64, len(parts) - words + 1))


def sketch(hashes: np.ndarray) -> np.ndarray:
    """The least value of each of the hash functions over a set."""
    least, low = np.full(BANDS * ROWS, 0xFFFFFFFF, np.uint32), (hashes >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(low), 1024):
        least = np.minimum(least, (_FACTORS[:, None] * low[None, at:at + 1024] + _SHIFTS[:, None]).min(1))
    return least


def buckets(sketches: np.ndarray) -> np.ndarray:
    """A number for each band of each sketch."""
    return (sketches.reshape(-1, BANDS, ROWS) * _BAND_FACTORS).sum(2, dtype=np.uint64).view(np.int64)


@cache
def least_agreements(percent: int, miss: float) -> list[int]:
    """After each batch, the fewest agreements with which a pair goes on.

    With any share equally likely beforehand, the chance that a pair with m of n agreements
    shares at least t is that of at most m successes in n + 1 tries of chance t. Below ``miss``
    the pair is dropped.
    """
    t, need = percent / 100, []
    for n in range(BATCH, BANDS * ROWS + 1, BATCH):
        chance, m = 0.0, -1
        while chance < miss:
            m += 1
            chance += comb(n + 1, m) * t ** m * (1 - t) ** (n + 1 - m)
        need.append(m)
    return need


def _rows_of(column: pa.Array | pa.ChunkedArray, dtype: type, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype).reshape(-1, width)


def links_in_unit(unit: pa.Table, words: int, percent: int, miss: float) -> list[tuple[int, int]]:
    """Links that connect what is near between the left and right texts of a task and not in
    one group yet, as (larger, smaller) node."""
    node, side, group = (unit.column(c).to_numpy() for c in ("node", "side", "component"))
    bucket, group, size = unit.column("bucket")[0].as_py(), group.copy(), unit.column("n_shingles").to_numpy()
    marks, texts, sets = _rows_of(unit.column("signature"), np.uint32, BANDS * ROWS), unit.column("text"), {}
    keys = None if bucket is None else buckets(marks)
    need = least_agreements(percent, miss)

    def full(i: int) -> np.ndarray:
        if i not in sets:
            sets[i] = shingles(texts[i].as_py(), words)
        return sets[i]

    found = []
    for i in np.flatnonzero(side & LEFT).tolist():
        near = np.flatnonzero((side & RIGHT > 0) & (group != group[i]) & (100 * np.minimum(size, size[i]) >= percent * np.maximum(size, size[i])))
        if side[i] == BOTH:
            near = near[near > i]
        agreed = np.zeros(len(near), np.int64)
        for k, least in enumerate(need):
            if not len(near):
                break
            agreed += (marks[near, k * BATCH:(k + 1) * BATCH] == marks[i, k * BATCH:(k + 1) * BATCH]).sum(1)
            near, agreed = near[agreed >= least], agreed[agreed >= least]
        if keys is not None and len(near):  # a pair is compared only in the first bucket that it shares
            near_keys = keys[near] == keys[i]
            first = keys[i][near_keys.argmax(1)] == bucket
            near, agreed = near[first], agreed[first]
        for j in near[np.argsort(-agreed, kind="stable")].tolist():
            if group[j] == group[i]:
                continue
            a, b = full(i), full(j)
            both = int((a[np.minimum(np.searchsorted(a, b), len(a) - 1)] == b).sum())
            if 100 * both >= percent * (len(a) + len(b) - both):
                found.append((int(max(node[i], node[j])), int(min(node[i], node[j]))))
                group[group == group[j]] = group[i]
    return found


def _compare(members: DataFrame, sets: DataFrame, words: int, percent: int, miss: float) -> DataFrame:
    """Links ``a`` > ``b`` found in comparison tasks; ``members`` has ``unit``, ``bucket``,
    ``node``, ``side`` and ``component``."""
    pair = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            held = pa.Table.from_batches([*(held.to_batches() if held else ()), batch])
            units = held.column("unit").to_numpy()
            cuts = np.r_[0, np.flatnonzero(units[1:] != units[:-1]) + 1]
            found = [link for a, b in zip(cuts, cuts[1:]) for link in links_in_unit(held.slice(a, b - a), words, percent, miss)]
            yield as_batch(list(zip(*found)) or [[], []], pair)
            held = held.slice(cuts[-1])  # the last unit may go on
        if held:
            yield as_batch(list(zip(*links_in_unit(held, words, percent, miss))) or [[], []], pair)

    return members.join(sets, "node").repartition("unit").sortWithinPartitions("unit").mapInArrow(compare, "a long, b long")


def _hub_links(shared: DataFrame, sets: DataFrame, *rule) -> DataFrame:
    """Links of the texts of each bucket with its hub."""
    pairs = stored(shared.where("node <> hub").select("hub", "node").distinct(), "hub_pairs")
    hubs = pairs.groupBy("hub").agg(F.count("*").alias("n"))
    parts = F.floor(F.col("n") / BLOCK) + 1
    unit = F.xxhash64("hub", "part").alias("unit"), F.lit(None).cast("long").alias("bucket")
    right = join_counted(pairs, hubs, "hub", "n").withColumn("part", F.pmod(F.xxhash64("node"), parts)).select(*unit, "node", F.lit(RIGHT).alias("side"))
    left = hubs.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1))).select(*unit, F.col("hub").alias("node"), F.lit(LEFT).alias("side"))
    return _compare(right.union(left).withColumn("component", F.col("node")), sets, *rule)


def _cross_links(shared: DataFrame, grouped: DataFrame, sets: DataFrame, *rule) -> DataFrame:
    """Links between texts of one bucket that are in different groups so far."""
    placed = stored(shared.where("n > 2").join(grouped, "node", "left").select("bucket", "node", F.coalesce("component", "node").alias("component")), "placed_candidates")
    mixed = placed.groupBy("bucket").agg(F.count("*").alias("n"), F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    blocks = F.floor(F.col("n") / BLOCK) + 1
    members = join_counted(placed, mixed.select("bucket", "n"), "bucket", "n").withColumns({"own": F.pmod(F.xxhash64("node"), blocks), "other": F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1))})
    side = F.when(F.col("own") == F.col("other"), BOTH).when(F.col("own") < F.col("other"), LEFT).otherwise(RIGHT)
    unit = F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other"))
    return _compare(members.select(unit.alias("unit"), "bucket", "node", side.alias("side"), "component"), sets, *rule)


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, miss: float = 1e-6, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents connected by pairs that share at least ``percent`` of their distinct
    ``words``-word shingles (intersection over union).

    One row per row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id
    of its group) and ``kept`` (true for one row of each group, that of the smallest id).
    A text of fewer words is one shingle; texts without words, NULL included, are groups of
    their own with no shingles. Rows with a NULL id are told apart by their place and never
    give a group its id, unless it has no other. An empty table gives no rows.
    """
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("row", pa.int64()), ("doc_id", pa.int64()), ("text", pa.string()), ("n_shingles", pa.int64()), ("digest", pa.binary()), ("signature", pa.binary())])
        for batch in batches:
            for part in slices(batch, "text"):
                sets = [shingles(t, words) for t in part.column("text").to_pylist()]
                yield as_batch([part.column("row"), part.column("doc_id"), part.column("text"), [len(s) for s in sets],
                                [blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets], [sketch(s).tobytes() if len(s) else None for s in sets]], schema)

    def band(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("bucket", pa.int64()), ("node", pa.int64())])
        for batch in batches:
            for at in range(0, len(batch), 1000):
                rows = batch.slice(at, 1000)
                yield as_batch([buckets(_rows_of(rows.column("signature"), np.uint32, BANDS * ROWS)).ravel(), np.repeat(rows.column("node").to_numpy(), BANDS)], schema)

    numbered = id_and_text(docs, id_col, text_col, F.monotonically_increasing_id().alias("row"))
    marked = stored(numbered.mapInArrow(mark, "row long, doc_id long, text string, n_shingles long, digest binary, signature binary"), "sketches")
    place = F.struct((F.col("doc_id") == NO_ID).alias("no_id"), "doc_id", "row")
    distinct = stored(marked.where("digest is not null").groupBy("digest").agg(F.min("row").alias("node"), F.min(place).alias("first"), F.count("*").alias("n")), "distinct_sets")
    sets = marked.join(distinct.select(F.col("node").alias("row")), "row", "left_semi").select(F.col("row").alias("node"), "text", "n_shingles", "signature")
    banded = stored(sets.select("node", "signature").mapInArrow(band, "bucket long, node long"), "bands")
    several = stored(banded.groupBy("bucket").agg(F.min("node").alias("hub"), F.count("*").alias("n")).where("n > 1"), "shared_buckets")
    shared = stored(join_counted(banded, several, "bucket", "n"), "candidates")
    rule = words, percent, miss
    found = stored(_hub_links(shared, sets, *rule), "links")
    grouped = stored(components(found), "groups")
    found = found.union(stored(_cross_links(shared, grouped, sets, *rule), "links"))
    grouped = components(found)
    grouped = stored(distinct.join(grouped, "node", "left").withColumn("component", F.coalesce("component", "node")), "groups")
    lowest = grouped.groupBy("component").agg(F.min("first").alias("lowest"), F.count("*").alias("n_sets"))
    known = join_counted(grouped.select("digest", "n", "component"), lowest, "component", "n_sets").select("digest", "n", "lowest")
    rows = marked.select("row", "doc_id", "n_shingles", "digest")
    alone = rows.where("digest is null").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"), F.lit(True).alias("kept"))
    out = join_counted(rows.where("digest is not null"), stored(known, "known_sets"), "digest", "n").select(
        "doc_id", "n_shingles", F.col("lowest.doc_id").alias("component_id"), (F.col("row") == F.col("lowest.row")).alias("kept"))
    real = {c: F.when(F.col(c) != NO_ID, F.col(c)) for c in ("doc_id", "component_id")}
    return out.union(alone).withColumns(real)
