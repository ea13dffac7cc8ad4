"""Resampling, the conversation trie and shingle near-duplicates against brute-force versions,
on small rows made up here, odd ones included."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from rainline.llm import prefix_trie, resampling, shingle_dedup

SCHEMA = "doc_id long, text string, row int, n long, digest string"
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def _words(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abdeilMnorstuéß界", k=rng.randint(2, 6))) for _ in range(n))


def _table(spark, texts):
    return spark.createDataFrame([(i, t, 1, 1, "x") for i, t in texts], SCHEMA)


# Resampling -----------------------------------------------------------------------------

def _features(text):
    words = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    return [f.encode() for f in words + [f"{a} {b}" for a, b in zip(words, words[1:])]], len(words)


def test_drawn_documents_match_brute_force(spark):
    rng = random.Random(1)
    texts = [None, "", "!?", "one", "tie " * 30, "tie " * 30, "界" * 5000 + " x", _words(rng, 4000)] + [_words(rng, rng.randint(5, 60)) for _ in range(60)]
    items = [None, "", texts[20], "TIE tie", _words(rng, 30)]
    count = [[0] * 500, [0] * 500]
    for own, side in zip((texts, items), count):
        for text in own:
            for f in _features(text)[0]:
                side[zlib.crc32(f) % 500] += 1
    over, under = (sum(c) + 500 for c in count)
    gain = [math.floor(1000 * math.log((t + 1) * over / ((s + 1) * under))) for s, t in zip(*count)]
    want, able = {}, []
    for i, text in enumerate(texts):
        found, n_words = _features(text)
        weight = sum(gain[zlib.crc32(f) % 500] for f in found) // max(len(found), 1)
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        want[i] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32))), None]
        able += [i] if n_words >= 20 else []
    for rank, i in enumerate(sorted(able, key=lambda i: (-want[i][2], i))[:len(able) * 40 // 100]):
        want[i][3] = rank + 1
    target = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = resampling.resample(_table(spark, enumerate(texts)), target, percent=40, buckets=500)
    assert {r.doc_id: list(r)[1:] for r in got.collect()} == want


def test_resampling_takes_missing_ids_and_empty_tables(spark):
    target = spark.createDataFrame([], "item_id long, text string")
    rows = _table(spark, [(None, "a b " * 20), (None, "a b " * 20), (3, "a b " * 20)])
    got = resampling.resample(rows, target, percent=100).collect()
    assert sorted(r.rank for r in got) == [1, 2, 3] and sorted(r.doc_id or 0 for r in got) == [0, 0, 3]
    assert resampling.resample(rows.limit(0), target).count() == 0


def test_matrix_checksums_equal_the_library_function():
    data = np.random.default_rng(2).integers(0, 256, 5000, np.uint8)
    starts = np.arange(0, 4000, 7)
    lengths = np.r_[starts[:-1] % 9 + 1, 900]
    assert resampling.crc32_of(data, starts, lengths).tolist() == [zlib.crc32(data[a:a + n]) for a, n in zip(starts.tolist(), lengths.tolist())]


# Trie -----------------------------------------------------------------------------------

@pytest.fixture(scope="module")
def talks():
    """Made-up conversations that share turns: copies, a long one, repeated turn numbers."""
    rng = random.Random(3)
    turns = [(c, t, rng.choice(["user", None]), rng.choice(["yes", "no", "", None])) for c in range(60) for t in range(c % 6)]
    turns += [(c, t, "user", "same") for c in range(100, 140) for t in range(3)] + [(200, t % 50, "user", f"step {t}") for t in range(400)]
    return turns + [(201, t % 50, "user", f"step {t}") for t in range(400) if t % 50 < 30] + [(202, None, None, None), (None, None, "user", "yes")]


@pytest.mark.parametrize("in_task", [20_000, 12])
def test_trie_matches_brute_force(spark, talks, in_task, monkeypatch):
    monkeypatch.setattr(prefix_trie.subtree_totals, "__defaults__", (in_task,))
    own = {c: [] for c in [*range(60), *(t[0] for t in talks)]}
    for c, t, role, text in talks:
        own[c].append((t is not None, t or 0, role or "", text or ""))
    own = {c: tuple(v[2:] for v in sorted(turns)) for c, turns in own.items()}
    name = {c: -2 ** 63 if c is None else c for c in own}
    passed, ended = {}, {}
    for c, turns in own.items():
        for d in range(len(turns) + 1):
            passed.setdefault(turns[:d], []).append(name[c])
        ended.setdefault(turns, []).append(name[c])
    children = {n: 0 for n in passed}
    leaves, saved = {}, {n: (len(c) - 1) * (len(n[-1][1]) if n else 0) for n, c in passed.items()}
    for n in passed:
        if n:
            children[n[:-1]] += 1
    for n in sorted(passed, key=len, reverse=True):
        leaves[n] = leaves.get(n, 0) or 1
        if n:
            leaves[n[:-1]] = leaves.get(n[:-1], 0) + leaves[n]
            saved[n[:-1]] += saved[n]
    want = {(min(c), len(n), min(passed[n[:-1]]) if n else None, len(c), children[n], leaves[n], saved[n],
             hashlib.sha256(",".join(map(str, sorted(ended.get(n, [])))).encode()).hexdigest()) for n, c in passed.items()}
    table = spark.createDataFrame(talks, "conv_id long, turn int, role string, text string").withColumn("depth", F.lit("x"))
    got = prefix_trie.build_trie(table, spark.range(60).withColumnRenamed("id", "conv_id")).collect()
    assert len(got) == len(want)
    assert {tuple(-2 ** 63 if v is None and (k != 2 or r.depth) else v for k, v in enumerate(r)) for r in got} == want


def test_trie_of_nothing_has_no_nodes(spark, talks):
    assert prefix_trie.build_trie(spark.createDataFrame(talks, "conv_id long, turn int, role string, text string").limit(0)).count() == 0


# Shingles -------------------------------------------------------------------------------

def _groups(texts, words, percent):
    sets = []
    for text in texts:
        parts = re.findall("[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        sets.append({" ".join(parts[i:i + words]) for i in range(max(1, len(parts) - words + 1))} if parts else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= percent * len(a | b) and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return [len(s) for s in sets], group


@pytest.mark.parametrize("block", [512, 9])
def test_shingle_groups_match_brute_force(spark, block, monkeypatch):
    rng = random.Random(6)
    base = _words(rng, 150).split()
    texts = [None, "", " \n", "a b", "A  b", _words(rng, 5000), *[_words(rng, 60) for _ in range(20)]]
    for k in range(90):  # near copies around the threshold, some of them linked only through others
        own = list(base)
        for at in rng.sample(range(150), k % 9):
            own[at] = "changed" + str(rng.randint(0, 3))
        texts.append(" ".join(own))
    monkeypatch.setattr(shingle_dedup, "BLOCK", block)
    sizes, group = _groups(texts, 4, 80)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in shingle_dedup.near_duplicates(_table(spark, enumerate(texts)), words=4).collect()}
    assert got == {i: (sizes[i], group[i], group[i] == i) for i in range(len(texts))}
    assert 1 < len({g for g in group[26:]}) < 90


def test_shingle_groups_tell_rows_without_id_apart(spark):
    one, two = _words(random.Random(7), 40), _words(random.Random(8), 40)
    rows = _table(spark, [(None, one), (None, one), (None, two), (5, two), (5, two + " end"), (None, None)])
    got = sorted(((r.doc_id or 0, r.component_id or 0, r.kept) for r in shingle_dedup.near_duplicates(rows).collect()))
    assert got == [(0, 0, False), (0, 0, True), (0, 0, True), (0, 5, False), (5, 5, False), (5, 5, True)]
    assert shingle_dedup.near_duplicates(rows.limit(0)).count() == 0
