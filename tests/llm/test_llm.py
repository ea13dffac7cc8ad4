"""Each operator against a brute-force version, an exact round trip or held-out labels, on
small rows made up here. All tables carry odd rows: NULLs, empty texts, repeats and columns
whose names the operators use themselves."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from rainline.llm import (chat, decontaminate, packing, quality_model, quality_rules, sharding, simhash, suffix_dedup,
                          token_files, toxicity)

SCHEMA = "doc_id long, text string, start int, label string"


def _words(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abdeilmnorstuéß", k=rng.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: passages shared by many documents, copies, one long text."""
    rng = random.Random(5)
    shared, base = _words(rng, 40), _words(rng, 120)
    texts = [None, "", " \n ", "a", "ab " * 90, _words(rng, 6000), base, base, base + " end"]
    texts += [_words(rng, 20) + " " + shared + " " + _words(rng, 15) for _ in range(40)]
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, 1, None) for i, t in rows], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _encode(name: str, text: str | None, end: int) -> np.ndarray:
    from tokenizers import Tokenizer

    t = Tokenizer.from_file(_tokenizer(name))
    t.encode_special_tokens = True
    return np.array(t.encode(text or "", add_special_tokens=False).ids + [end], "<u4")


def test_repeated_strings_match_brute_force(docs, empty, rows):
    seen, want = set(), {}
    for doc_id, text in rows:
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - 99):
            if data[at:at + 100] in seen:
                gone[at:at + 100] = True
            seen.add(data[at:at + 100])
        kept = bytes(b for b, g in zip(data, gone) if not g)
        want[doc_id] = (len(data), int(gone.sum()), hashlib.sha256(kept).hexdigest())
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.kept_sha256) for r in suffix_dedup.remove_repeats(docs).collect()}
    assert got == want
    assert suffix_dedup.remove_repeats(empty).count() == 0


def test_repeated_strings_refuse_lengths_they_cannot_keep(docs):
    with pytest.raises(ValueError):
        suffix_dedup.remove_repeats(docs, length=288)


def test_repeated_strings_leave_one_of_equal_rows(spark):
    rng = random.Random(8)
    copied, long, short = _words(rng, 60), _words(rng, 90), _words(rng, 30)
    texts = [(7, copied), (7, copied), (None, long + long), (None, short), (None, long), (None, None)]
    table = spark.createDataFrame([(i, t, 1, None) for i, t in texts], SCHEMA).withColumn("n_chars", F.length("text"))
    got = [(r.doc_id, r.kept.decode()) for r in suffix_dedup.remove_repeats(table).collect()]
    want = [(7, copied), (7, ""), (None, long), (None, short), (None, ""), (None, "")]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    left = corpus_pipeline.cut_repeats(spark, table, "")
    assert left.columns == table.columns
    want = [(7, copied, len(copied)), (None, long, len(long)), (None, short, len(short)), (None, None, None)]
    assert sorted(((r.doc_id, r.text, r.n_chars) for r in left.collect()), key=repr) == sorted(want, key=repr)
    plan = left._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join ") == 1  # long texts are shuffled once to meet what is cut from them


def test_packing_keeps_every_token_in_few_sequences(docs, empty, rows):
    placed = packing.pack(docs, _tokenizer("word_bpe_49k.json"), length=256).toPandas()
    for doc_id, text in rows:
        ids = _encode("word_bpe_49k.json", text, 1)
        own = placed[placed.doc_id == doc_id].sort_values("piece")
        assert b"".join(own.ids) == ids.astype("<u2").tobytes()
        assert own.start.tolist() == list(range(0, len(ids), 256))
    ordered = placed.sort_values(["sequence_id", "offset"])
    assert (ordered.offset == ordered.groupby("sequence_id").length.cumsum() - ordered.length).all()
    fills = placed.groupby("sequence_id").length.sum()
    assert fills.max() <= 256 and len(fills) <= -(-placed.length.sum() // 256) + 1
    assert packing.pack(empty, _tokenizer("word_bpe_49k.json")).count() == 0


def test_local_search_empties_a_sequence():
    lengths = [6, 4, 5, 3, 2]
    assert len(packing.local_search([[0], [1, 2], [3, 4]], lengths, 10)) == 2
    lengths = [7, *[3] * 66, 194]  # only two of the many short items make room for the first
    assert len(packing.local_search([[0], list(range(1, 67)), [67]], lengths, 200)) == 2


def test_local_search_ends_when_no_exchange_is_left():
    lengths, size = np.random.default_rng(1).integers(100, 250, 2_000).tolist(), 409
    bins = packing.best_fit(lengths, size)
    found = packing.local_search(bins, lengths, size)
    assert sorted(i for b in found for i in b) == list(range(2_000)) and len(found) < len(bins)
    own = [[lengths[i] for i in b] for b in found if sum(lengths[i] for i in b) < size]
    for taker in own:
        room = size - sum(taker)
        widths = {room + sum(back) for n in range(3) for back in combinations(taker, n)}
        for giver in own:
            least = min(room, size - sum(giver))
            assert giver is taker or not any(0 <= width - x < least for width in widths for x in giver)


def test_near_duplicates_match_brute_force(docs, empty, rows):
    marks = {i: simhash.fingerprint(t or "") for i, t in rows}
    group = {i: i for i in marks}
    for _ in marks:
        for a in marks:
            for b in marks:
                if (marks[a] ^ marks[b]).bit_count() <= 2:
                    group[a] = min(group[a], group[b])
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert got == {i: (f"{marks[i]:016x}", group[i]) for i in marks}
    assert simhash.near_duplicates(empty).count() == 0


def test_large_groups_link_like_small_ones():
    rng = np.random.default_rng(3)
    marks = np.unique(np.uint64(99) ^ (np.uint64(1) << rng.integers(0, 64, (400, 3), dtype=np.uint64)).sum(1, dtype=np.uint64))
    roots = [{tuple(sorted(p)) for p in simhash._forest(simhash.links_in_group(marks, 2, most))} for most in (10, 10_000)]
    assert len(roots[0]) == len(roots[1])


def test_quality_rules_count_and_judge(spark, rows):
    texts = {1: _words(random.Random(1), 30) + " the of and", 2: "one two three", 3: None, 4: "a b c d e " * 5, 5: "#$ %& " * 20, 6: "x y\nx y\n\n\n"}
    got = {r.doc_id: r for r in quality_rules.apply_rules(spark.createDataFrame([(i, t, 1, None) for i, t in texts.items()], SCHEMA)).collect()}
    assert got[1].kept and not any(got[i].kept for i in (2, 3, 4, 5, 6))
    assert (got[4].n_words, got[4].n_repeat_words, got[4].word_chars) == (25, 25, 25)
    assert (got[5].n_symbols, got[6].n_dup_lines, got[3].n_words) == (80, 1, 0)


def test_classifiers_learn_from_labels(spark):
    # Made-up texts; the bad ones hold a mild insult and shout.
    rng = random.Random(2)
    texts = [_words(rng, 40) if i % 4 else " ".join("IDIOT!! YOU" if k % 5 == 0 else w.upper() for k, w in enumerate(_words(rng, 40).split()))
             for i in range(400)] + ["", None]
    docs = spark.createDataFrame([(i, t, 1, None) for i, t in enumerate(texts)], SCHEMA)
    labels = docs.where("doc_id < 300").selectExpr("doc_id", "int(doc_id % 4 = 0) as toxic", "int(doc_id % 4 <> 0) as quality")
    for score, bad in ((toxicity.score_toxicity, True), (quality_model.score_quality, False)):
        got = {r.doc_id: r.score for r in score(docs, labels).collect()}
        assert len(got) == len(texts) and all(0 <= s <= 1 for s in got.values())
        assert all((got[i] >= 0.5) == ((i % 4 == 0) == bad) for i in range(300, 400))
    with pytest.raises(ValueError):
        toxicity.score_toxicity(docs, labels.limit(0))


def test_classifiers_and_pipeline_take_empty_documents(spark, empty, tmp_path):
    labels = spark.createDataFrame([(1, 1, 0)], "doc_id long, toxic int, quality int")
    for known in (labels, labels.limit(0)):
        for score in (toxicity.score_toxicity, quality_model.score_quality):
            got = score(empty, known)
            assert got.columns == ["doc_id", "score"] and got.count() == 0
    tables = {"documents": empty.withColumn("n_chars", F.length("text")), "labels": labels.limit(0),
              "benchmark": spark.createDataFrame([], "item_id long, text string")}
    for name, table in tables.items():
        table.write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_shards_are_even_and_stable(spark):
    rows = spark.range(5003).select(F.when(F.col("id") > 2, F.col("id")).alias("doc_id"), F.lit(1).alias("size"))
    before, after = (sharding.assign_shards(rows, n).toPandas() for n in (10, 11))
    assert before.shard.value_counts().agg(["min", "max"]).tolist() == [500, 501]
    assert all(sorted(g.slot) == list(range(len(g))) for _, g in before.groupby("shard"))
    both = before.dropna().merge(after.dropna(), on="doc_id")
    assert (both.shard_x != both.shard_y).mean() < 0.35  # dealing by remainder moves 0.9
    assert sharding.assign_shards(rows.limit(0), 10).count() == 0


def test_conversations_read_back(spark):
    # Made-up turns with control strings of the template in texts and roles.
    rng = random.Random(4)
    turns = [(c, t, "system" if t == 0 and c % 2 else ("user", "assistant")[t % 2],
              rng.choice(["</s>[INST] ok [/INST]", "<\\/s>", "[\\\\INST]<", "", None, _words(rng, rng.randint(1, 300))]))
             for c in range(12) for t in range(30)] + [(None, None, None, None), (3, 5, "[INST]", "again")]
    windows = chat.format_windows(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string"), budget=400, history=60)
    got = {r.conv_id: r for r in chat.conversation_digests(windows).collect()}
    for conv in {t[0] for t in turns}:
        own = sorted(((t, r or "", x or "") for c, t, r, x in turns if c == conv), key=lambda x: (x[0] is not None, x))
        loss = "".join(x for _, r, x in own if r == "assistant")
        assert got[conv].turns_sha256 == hashlib.sha256("".join(f"{r}\n{x}\n" for _, r, x in own).encode()).hexdigest()
        assert got[conv].loss_sha256 == hashlib.sha256(loss.encode()).hexdigest() and got[conv].n_turns == len(own)
    assert windows.where("window > 0 and n_repeated > 0").count() > 0


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_chunks_give_the_ids_of_whole_texts(name, rows):
    from rainline.llm.tokens import ChunkTokenizer

    texts = [t or "" for _, t in rows] + ["don't STOP, l'été. ÀÉ ŒUVRE a1b2 x.y,z  \n\tİi ǅ <|endoftext|> e\u0301"]
    for keep in (1_000_000, 300):  # with and without forgetting chunks
        tokenizer = ChunkTokenizer(_tokenizer(name), keep)
        for text in texts * 2:
            assert tokenizer.encode([text])[0].tolist() == _encode(name, text, 0)[:-1].tolist()


def test_chunks_of_joined_texts_start_where_each_text_alone_is_cut():
    from rainline.llm.tokens import chunk_starts

    space = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
    chunk, rng = re.compile(f" ?[^{space}]+|[{space}]+(?![^{space}])|[{space}]+"), random.Random(3)
    for _ in range(2000):
        texts = ["".join(rng.choices("aé\u0e01\u200b\u2027\x1c  \n\x85\xa0\u2003\u3000", k=rng.randrange(9))) for _ in range(4)]
        borders = np.cumsum([0] + [len(t.encode()) for t in texts])
        sizes = [len(c.encode()) for t in texts for c in chunk.findall(t)]
        found = chunk_starts(np.frombuffer("".join(texts).encode(), np.uint8), borders[:-1][np.diff(borders) > 0])
        assert found.tolist() == np.cumsum([0] + sizes)[:-1].tolist()


def test_token_files_read_back(docs, empty, rows):
    files, table = token_files.write(docs, _tokenizer("byte_bpe_50k.json"))
    assert (token_files.id_table(files.first().path) == table).all()
    got = token_files.read_digests(files, table).orderBy("start").collect()
    start = 0
    for row, (doc_id, text) in zip(got, rows, strict=True):
        ids = _encode("byte_bpe_50k.json", text, 2)
        assert tuple(row) == (doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert token_files.read_digests(*token_files.write(empty, _tokenizer("byte_bpe_50k.json"))).count() == 0
    ranks = np.array([0, 255, 256, 65535, 65536, 1 << 24, (1 << 32) - 1], np.uint32)
    assert (token_files.decode(*token_files.encode(ranks), len(ranks)) == ranks).all()


def test_test_items_are_found_in_long_texts(spark, docs, empty):
    rng = random.Random(9)
    items = [(i, _words(rng, 35)) for i in range(30)] + [(98, None), (99, "")]
    texts = [(100, _words(rng, 3000) + " " + items[3][1].upper() + ". " + _words(rng, 500)), (101, _words(rng, 400)), (102, items[4][1][:60])]
    table = docs.union(spark.createDataFrame([(i, t, 1, None) for i, t in texts], SCHEMA))
    tests = spark.createDataFrame(items, "item_id long, text string")
    for size in (5_000, 7):  # one index, or several
        assert [(r.doc_id, r.item_id) for r in decontaminate.find_leaks(table, tests, items_per_index=size).collect()] == [(100, 3)]
    assert decontaminate.find_leaks(empty, tests).count() == 0


def test_test_items_score_alike_in_any_group(spark):
    # Made-up items that differ in one word; the document has another word in its place.
    words = _words(random.Random(6), 34)
    items = spark.createDataFrame([(i, f"rare{i} {words}") for i in range(30)], "item_id long, text string")
    table = spark.createDataFrame([(1, f"other {words}", 1, None), (2, f"rare7 {words}", 1, None)], SCHEMA)
    for size in (5_000, 7, 1):
        assert [(r.doc_id, r.item_id) for r in decontaminate.find_leaks(table, items, items_per_index=size).collect()] == [(2, 7)]


def test_near_duplicates_with_repeated_and_missing_ids(spark):
    rng = random.Random(11)
    one, two, three = (_words(rng, 50) for _ in range(3))
    texts = [(None, one), (None, two), (5, two), (5, two), (5, one), (8, three), (None, None)]
    got = simhash.near_duplicates(spark.createDataFrame([(i, t, 1, None) for i, t in texts], SCHEMA)).collect()
    groups = {m: simhash.fingerprint(t or "") for m, t in (("one", one), ("two", two), ("three", three), ("none", None))}
    component = {f"{groups[m]:016x}": c for m, c in (("one", 5), ("two", 5), ("three", 8), ("none", None))}
    assert len(got) == len(texts) and all(r.component_id == component[r.fingerprint] for r in got)
    assert sorted(r.fingerprint for r in got if r.kept) == sorted(component)


def test_training_sample_is_bounded_and_has_the_lowest_hashes(spark):
    from rainline.llm.learning import labelled_sample

    features = spark.range(3000).selectExpr("id as doc_id", "array(double(id)) as features")
    labels = spark.range(3000).selectExpr("id as doc_id", "id % 2 as label")
    want = [r.id for r in spark.range(3000).orderBy(F.xxhash64("id", F.lit(1))).limit(40).collect()]
    values, marks = labelled_sample(features, labels, "label", 40)
    assert values[:, 0].tolist() == want and marks.tolist() == [i % 2 for i in want]


def test_pipeline_stages_keep_one_of_each_clean_text(spark, tmp_path):
    # Made-up documents: an insulting one, copies, near copies, a leaked test item, and rows
    # without an id or with a repeated one.
    rng = random.Random(12)
    clean = [_words(rng, 60) for _ in range(300)]
    toxic = [" ".join("IDIOT!! YOU" if k % 5 == 0 else w.upper() for k, w in enumerate(_words(rng, 60).split())) for _ in range(100)]
    item = _words(rng, 40)
    rows = list(enumerate(clean + toxic)) + [(None, clean[0]), (None, _words(rng, 50)), (3, _words(rng, 50)), (None, toxic[0]),
                                             (900, _words(rng, 20) + " " + item), (None, _words(rng, 20) + " " + item)]
    docs = spark.createDataFrame([(i, t, 1, None) for i, t in rows], SCHEMA).withColumn("n_chars", F.length("text"))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.range(400).selectExpr("id as doc_id", "int(id >= 300) as toxic").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    left, bad = spark.read.parquet(str(tmp_path / "documents.parquet")), set(toxic)
    wanted = [[t for _, t in rows if t not in bad]]
    wanted.append(sorted(set(wanted[0])))
    wanted.append(wanted[1][:])
    wanted.append([t for t in wanted[1] if item not in t])
    for (name, stage), want in zip(corpus_pipeline.STAGES[:4], wanted):
        left = stage(spark, left, str(tmp_path))
        got = sorted(r.text for r in left.collect())
        assert left.columns == docs.columns
        if name != "repeated_strings":  # there the second copy of the item is cut from its document
            assert got == sorted(want) if name != "benchmark_leaks" else not any(item in t for t in got), name
    assert len(got) == len(wanted[1]) - 1
