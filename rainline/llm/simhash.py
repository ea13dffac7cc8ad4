"""Near-duplicate groups by SimHash fingerprints a few bits apart.

Equal fingerprints collapse first, so copies cost one row. Candidates come from the
generalised pigeonhole principle: the 64 bits are split into parts, part i gets a threshold
t_i with sum(t_i + 1) = max_bits + 1, and two fingerprints within ``max_bits`` must then
differ by at most t_i bits in some part. Correlated bits share a part, and the thresholds
are those with the lowest estimated cost, found by dynamic programming over counts of all
fingerprints. A part with threshold t is probed with every value up to t bits away.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainline.llm.tables import NO_ID, as_batch, id_and_text, restored_id, slices, stored

_U = np.uint64
_BITS = np.arange(64, dtype=_U)


def fingerprint(text: str, words: int = 3, seed: int = 42) -> int:
    """Majority of the XXH64 bits of all word shingles, repeats included; 0 without words."""
    from xxhash import xxh64_intdigest

    parts = text.encode().lower().split()  # bytes: only A-Z change, only ASCII white space splits
    if not parts:
        return 0
    joined, ends = b" ".join(parts), np.cumsum([len(p) + 1 for p in parts]) - 1
    starts = np.r_[0, ends[:-1] + 1]
    words = min(words, len(parts))
    hashes = np.fromiter((xxh64_intdigest(joined[a:b], seed) for a, b in zip(starts.tolist(), ends[words - 1:].tolist())),
                         np.uint64, len(parts) - words + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[at:at + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(((2 * ones > len(hashes)).astype(_U) << _BITS).sum())


def fingerprints(docs: DataFrame, words: int = 3, seed: int = 42) -> DataFrame:
    """``doc_id``, ``row`` and the text's fingerprint as a signed 64-bit integer."""
    schema = pa.schema([("doc_id", pa.int64()), ("row", pa.int64()), ("fingerprint", pa.int64())])

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                marks = np.array([fingerprint(t, words, seed) for t in part.column("text").to_pylist()], _U)
                yield as_batch([part.column("doc_id"), part.column("row"), marks.view(np.int64)], schema)

    return docs.mapInArrow(mark, "doc_id long, row long, fingerprint long")


def _bit_counts(marks: DataFrame) -> np.ndarray:
    """How many fingerprints have both bit i and bit j, over all of them."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((64, 64), np.int64)
        for batch in batches:
            x = (batch.column("fingerprint").to_numpy().view(_U)[:, None] >> _BITS & _U(1)).astype(np.float32)
            total += (x.T @ x).astype(np.int64)
        yield as_batch([np.arange(4096), total.ravel()], pa.schema([("cell", pa.int32()), ("n", pa.int64())]))

    both = np.zeros(4096, np.int64)
    for row in marks.select("fingerprint").mapInArrow(count, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n")).collect():
        both[row["cell"]] = row["n"]  # 4,096 rows whatever the input
    return both.reshape(64, 64)


def plan_parts(both: np.ndarray, n: int, max_bits: int) -> list[tuple[list[int], int]]:
    """Parts as (bits, threshold) with the lowest estimated number of probes and candidates.

    ``both[i, j]`` counts fingerprints with bits i and j set, among ``n``. Within a part,
    whether two random fingerprints agree in a bit is taken to depend on the bit before.
    """
    n = max(n, 1)
    p11 = both / n
    one = np.diag(p11)
    p10, p01 = one[:, None] - p11, one[None, :] - p11
    p00 = 1 - p11 - p10 - p01
    differ = 2 * one * (1 - one)
    both_differ = np.clip(2 * (p00 * p11 + p01 * p10), 0, 1)
    spread = np.sqrt(np.maximum(differ * (1 - differ), 1e-12))
    alike = np.abs(both_differ - np.outer(differ, differ)) / np.outer(spread, spread)

    def within(bits: list[int]) -> np.ndarray:
        """Probability of at most t differing bits, for t up to ``max_bits``."""
        state = np.zeros((2, max_bits + 2))  # [last bit differs, differing bits so far]
        state[0, 0], state[1, 1] = 1 - differ[bits[0]], differ[bits[0]]
        for a, b in zip(bits, bits[1:]):
            after = np.array([differ[b] - both_differ[a, b], both_differ[a, b]]) / np.maximum([1 - differ[a], differ[a]], 1e-12)
            after = np.clip(after, 0, 1)
            turned = (after[:, None] * state).sum(0)
            state = np.stack([((1 - after)[:, None] * state).sum(0), np.r_[0, turned[:-1]]])
        return np.cumsum(state.sum(0))[:max_bits + 1]

    best, found = np.inf, []
    for parts in range(1, max_bits + 2):
        left, groups = set(range(64)), []
        for k in range(parts):
            group = [min(left, key=lambda b: (-alike[b, list(left)].sum(), b))]
            left -= set(group)
            while left and len(group) < (64 - sum(map(len, groups))) // (parts - k):
                group.append(max(left, key=lambda b: (alike[b, group].mean(), -b)))
                left.remove(group[-1])
            groups.append(group)
        # cost[u]: the least for the parts so far when u of the max_bits + 1 units are given
        cost, choice = np.r_[0.0, np.full(max_bits + 1, np.inf)], [[] for _ in range(max_bits + 2)]
        for group in groups:
            near = within(group)
            own = [0.0] + [n * sum(comb(len(group), d) for d in range(t + 1)) + 0.02 * n * n * near[t] for t in range(max_bits + 1)]
            options = [min((cost[u - v] + own[v], choice[u - v] + [v - 1]) for v in range(u + 1)) for u in range(max_bits + 2)]
            cost, choice = np.array([c for c, _ in options]), [t for _, t in options]
        if cost[-1] < best:
            best, found = cost[-1], [(g, t) for g, t in zip(groups, choice[-1]) if t >= 0]
    return found


def _forest(pairs: np.ndarray) -> np.ndarray:
    """The fewest of the links that keep their ends connected, as (larger, smaller)."""
    root: dict[int, int] = {}

    def top(x: int) -> int:
        while (up := root.get(x, x)) != x:
            root[x] = x = root.get(up, up)
        return x

    kept = []
    for a, b in pairs.tolist():
        a, b = top(a), top(b)
        if a != b:
            kept.append((max(a, b), min(a, b)))
            root[max(a, b)] = min(a, b)
    return np.array(kept, np.int64).reshape(-1, 2)


def links_in_group(marks: np.ndarray, max_bits: int, most: int = 2048) -> np.ndarray:
    """Index pairs that connect all fingerprints within ``max_bits``, for ``max_bits`` up to 2.

    A small group is compared pair by pair. In a large one, two fingerprints are within two
    bits exactly if some value is within one bit of both, so each lists its 65 neighbours
    and equal neighbours are linked in a row; the work stays linear in the group.
    """
    if len(marks) <= most or max_bits != 2:
        found = []
        for at in range(0, len(marks), 256):
            near = np.bitwise_count(marks[at:at + 256, None] ^ marks[None, at:]) <= max_bits
            a, b = np.nonzero(near)
            found.append(np.stack([a, b])[:, a < b] + at)
        return np.concatenate(found, axis=1).T
    found, passes = [], 1 + len(marks) // 100_000
    steps = np.r_[_U(0), _U(1) << _BITS]
    for k in range(passes):
        values, who = [], []
        for step in steps:
            near = marks ^ step
            own = np.flatnonzero((near * _U(0x9E3779B97F4A7C15) >> _U(40)) % _U(passes) == k)
            values.append(near[own])
            who.append(own)
        values, who = np.concatenate(values), np.concatenate(who)
        order = np.argsort(values, kind="stable")
        same = np.flatnonzero(values[order][1:] == values[order][:-1])
        found.append(np.stack([who[order][same], who[order][same + 1]], 1))
    return np.unique(np.concatenate(found), axis=0)


def links(marks: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a`` > ``b`` between distinct fingerprints within ``max_bits``; enough of
    them to connect every group."""
    parts = plan_parts(_bit_counts(marks), marks.count(), max_bits)
    schema = pa.schema([("part", pa.int32()), ("value", pa.int64()), ("fingerprint", pa.int64())])

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 4096):
                rows = batch.slice(at, 4096)
                values = rows.column("fingerprint").to_numpy().view(_U)
                for part, (bits, threshold) in enumerate(parts):
                    own = values & _U(sum(1 << b for b in bits))
                    for flips in range(threshold + 1):
                        for changed in combinations(bits, flips):
                            yield as_batch([np.full(len(own), part), (own ^ _U(sum(1 << b for b in changed))).view(np.int64),
                                            rows.column("fingerprint")], schema)

    pair = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def verify(rows: pa.Table) -> pa.RecordBatch:
        part, value, marks = (rows.column(c).to_numpy() for c in schema.names)
        cuts = np.flatnonzero(np.r_[True, (part[1:] != part[:-1]) | (value[1:] != value[:-1]), True])
        found = [np.zeros((0, 2), np.int64)]
        for a, b in zip(cuts[:-1][np.diff(cuts) > 1].tolist(), cuts[1:][np.diff(cuts) > 1].tolist()):
            found.append(marks[a:b][links_in_group(marks[a:b].view(_U), max_bits)])
        return as_batch(_forest(np.concatenate(found)).T, pair)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            held = pa.Table.from_batches([*(held.to_batches() if held else ()), batch])
            part, value = held.column("part").to_numpy(), held.column("value").to_numpy()
            keep = int(np.flatnonzero((part == part[-1]) & (value == value[-1]))[0])  # the last group may go on
            if keep:
                yield verify(held.slice(0, keep))
                held = held.slice(keep)
        if held:
            yield verify(held)

    return (marks.mapInArrow(probe, "part int, value long, fingerprint long")
            .repartition("part", "value").sortWithinPartitions("part", "value").mapInArrow(compare, "a long, b long"))


def components(found: DataFrame) -> DataFrame:
    """The smallest node each linked node reaches, as ``node`` and ``component``.

    Links ``a`` > ``b`` are rewired towards smaller nodes, first from a node's larger
    neighbours and then from its smaller ones, until they no longer change; each round
    about halves the distance to the smallest node.
    """
    edges, before = stored(found.distinct(), "links"), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
        both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        out = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        lower = out.groupBy("a").agg(F.min("b").alias("low"))
        rest = out.join(lower, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = stored(rest.union(lower.select("a", F.col("low").alias("b"))).distinct(), "links")


def near_duplicates(docs: DataFrame, words: int = 3, max_bits: int = 2, seed: int = 42,
                    id_col: str = "doc_id", text_col: str = "text", row_col: str | None = None) -> DataFrame:
    """Group documents connected by fingerprints at most ``max_bits`` (0 to 2) bits apart.

    One row per document: ``doc_id``, ``fingerprint`` (16 hex digits), ``component_id``, the
    smallest ``doc_id`` of its group (its own if alone), and ``kept``, true for one row of
    each group, the first with that id. Texts without words, NULL included, have fingerprint
    0 and are linked like any other. Ids may repeat or be NULL: rows are told apart by a
    number, and ``component_id`` is NULL only where a whole group has no id. ``row_col``
    names a column that holds such a number already, stored and distinct, and is returned as
    ``row``. An empty table gives no rows.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError("max_bits must be 0, 1 or 2")
    row = F.col(row_col) if row_col else F.monotonically_increasing_id()
    marked = stored(fingerprints(id_and_text(docs, id_col, text_col, row.alias("row")), words, seed), "fingerprints")
    first = F.min(F.struct((F.col("doc_id") == NO_ID).alias("no_id"), "doc_id", "row"))
    distinct = stored(marked.groupBy("fingerprint").agg(first.alias("first")), "distinct_fingerprints")
    grouped = components(links(distinct, max_bits))
    named = (distinct.join(grouped, distinct["fingerprint"] == grouped["node"], "left")
             .select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")))
    low = (named.join(named.groupBy("component").agg(F.min("first").alias("lowest")), "component")
           .select(F.col("fingerprint").alias("mark"), "lowest"))
    out = (marked.join(low, marked["fingerprint"] == low["mark"])
           .select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                   F.col("lowest.doc_id").alias("component_id"), (F.col("row") == F.col("lowest.row")).alias("kept"), "row"))
    return restored_id(out if row_col else out.drop("row"), "component_id")
