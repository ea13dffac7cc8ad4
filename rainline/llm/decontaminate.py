"""Finding documents that contain test items.

The test items are the searched collection and every passage of every document is a query.
The items' inverted index holds BM25 impacts in blocks of items with the highest impact of
each term in each block. The sum of these impacts over a passage's terms bounds the score of
every item in the block; only blocks whose bound reaches the threshold are scored, so all
items above it are found. Runs of passages are bounded together first. A hit counts once the passage's words overlap both the item's
question and its answer.

Indexes are built from bounded groups of items and the documents are read once for each
group, so no broadcast grows with the number of test items. Term weights and the length of a
passage come from all items, so a score does not depend on the group.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainline.llm.tables import NO_ID, as_batch, id_and_text, restored_id, slices, stored

BLOCK = 8  # items in a block
_WORD = re.compile(r"\w+")


def _shingles(words: Sequence[str], n: int) -> set[tuple[str, ...]]:
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def _words(text: str) -> list[str]:
    return _WORD.findall(text.casefold())


class ItemStatistics:
    """What the search needs to know of all items: their number, their mean and greatest
    length in words and how many hold each term."""

    def __init__(self, items: DataFrame):
        schema = pa.schema([("words", pa.int64()), ("terms", pa.list_(pa.string()))])

        def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in slices(batch, "text"):
                    words = [_words(text) for text in part.column("text").to_pylist()]
                    yield as_batch([[len(w) for w in words], [list(set(w)) for w in words]], schema)

        terms = items.select(F.coalesce("text", F.lit("")).alias("text")).mapInArrow(split, "words long, terms array<string>")
        self.items, self.mean, self.longest = terms.agg(F.count("*"), F.avg("words"), F.max("words")).first()
        self._held = stored(terms.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("held")), "item_terms")

    def held(self, terms: Sequence[str]) -> dict[str, int]:
        """How many items hold each of ``terms``."""
        wanted = self._held.sparkSession.createDataFrame(pa.table({"term": pa.array(terms, pa.string())}))
        return dict(map(tuple, self._held.join(F.broadcast(wanted), "term").select("term", "held").collect()))


class ItemIndex:
    """BM25 impacts of test items, by term and block. ``n_items``, ``mean`` (words in an item)
    and ``held`` (items with a term) are those of the whole collection."""

    def __init__(self, ids: Sequence[int], words: Sequence[list[str]], n_items: int, mean: float, held: Mapping[str, int],
                 k1: float = 1.2, b: float = 0.75):
        self.ids, self.words = ids, words
        counts = [Counter(w) for w in words]
        self.terms = {w: k for k, w in enumerate(held)}
        n_blocks = -(-len(ids) // BLOCK)
        postings: list[list[tuple[int, float]]] = [[] for _ in held]
        for item, c in enumerate(counts):
            for w, n in c.items():
                weight = math.log(1 + (n_items - held[w] + 0.5) / (held[w] + 0.5))
                postings[self.terms[w]].append((item, weight * n * (k1 + 1) / (n + k1 * (1 - b + b * len(self.words[item]) / mean))))
        self.block_best = np.zeros((len(held) + 1, n_blocks), np.float32)  # the last row: no term of any item
        self.ends = np.r_[0, np.cumsum([len(rows) for rows in postings], dtype=np.int64)]  # each term's postings
        self.items = np.array([item for rows in postings for item, _ in rows], np.int64)
        self.impacts = np.array([impact for rows in postings for _, impact in rows])
        np.maximum.at(self.block_best, (np.repeat(np.arange(len(held)), np.diff(self.ends)), self.items // BLOCK), self.impacts)
        self.own = np.bincount(self.items, self.impacts, len(ids))  # what each item's own text scores
        self.least = np.array([self.own[at:at + BLOCK].min() for at in range(0, len(ids), BLOCK)])

    def search(self, terms: np.ndarray, share: float) -> np.ndarray:
        """Items that score at least ``share`` of what their own text scores."""
        terms = np.unique(terms[terms < len(self.terms)])
        alive = self.block_best[terms].sum(0) >= share * self.least * 0.999
        if not alive.any():
            return np.zeros(0, np.int64)
        sizes = self.ends[terms + 1] - self.ends[terms]
        at = np.repeat(self.ends[terms] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        at = at[alive[self.items[at] // BLOCK]]
        scores = np.bincount(self.items[at], self.impacts[at], len(self.ids))
        return np.flatnonzero((scores >= share * self.own - 1e-9) & (self.own > 0))


def _parts(words: list[str], answer_words: int) -> tuple[list[str], list[str]]:
    """An item's question and its answer, the last words, at most a third of it."""
    cut = len(words) - max(1, min(answer_words, len(words) // 3))
    return words[:cut], words[cut:]


def find_leaks(docs: DataFrame, items: DataFrame, passage_words: int = 128, share: float = 0.6,
               overlap: float = 0.8, answer_overlap: float = 0.6, answer_words: int = 12, shingle: int = 5,
               items_per_index: int = 5_000, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents that contain a test item: ``doc_id``, ``item_id`` and ``overlap``.

    ``items`` has ``item_id`` and ``text`` with the answer at the end. A document is read in
    passages of ``passage_words`` words, each starting half a passage after the last (items
    longer than half a passage get longer ones), so every item lies whole in one. ``share``
    is the part of an item's own BM25 score a passage must reach; ``overlap`` the part of
    the ``shingle``-word shingles of the item, and ``answer_overlap`` the part of its
    answer's words, that the passage must hold. Case and punctuation do not matter. Items
    and documents without words match nothing; an item repeated in a document counts once.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("overlap", pa.float64())])

    def search(index: ItemIndex, half: int):
        whole = [_shingles(w, shingle) for w in index.words]
        answers = [set(_parts(w, answer_words)[1]) if w else set() for w in index.words]
        questions = [set(_parts(w, answer_words)[0]) if w else set() for w in index.words]

        def hits(terms: np.ndarray, first: int, last: int) -> Iterator[tuple[int, np.ndarray]]:
            """Passages from ``first`` to before ``last`` with the items they reach. No passage
            scores more than all of them together, so runs that reach nothing end there."""
            items = index.search(terms[first * half:(last + 1) * half], share)
            if len(items) and last - first == 1:
                yield first * half, items
            elif len(items):
                middle = (first + last) // 2
                yield from hits(terms, first, middle)
                yield from hits(terms, middle, last)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            none = len(index.terms)
            for batch in batches:
                for part in slices(batch, "text"):
                    out = []
                    for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()):
                        words = _words(text)
                        terms = np.fromiter((index.terms.get(w, none) for w in words), np.int64, len(words))
                        found: dict[int, float] = {}
                        for start, items in hits(terms, 0, max(1, -(-len(words) // half) - 1)):
                            own = words[start:start + 2 * half]
                            held = set(own)
                            for item in items.tolist():
                                n = min(shingle, len(index.words[item]))
                                common = len(whole[item] & _shingles(own, n)) / len(whole[item])
                                if (common >= overlap and len(answers[item] & held) >= answer_overlap * len(answers[item])
                                        and len(questions[item] & held) >= answer_overlap * len(questions[item])):
                                    found[item] = max(common, found.get(item, 0))
                        out += [(doc_id, index.ids[item], common) for item, common in found.items()]
                    if out:
                        yield as_batch(list(zip(*out)), schema)

        return run

    docs = id_and_text(docs, id_col, text_col)
    known = ItemStatistics(items)
    wanted = items.select(F.coalesce(F.col("item_id").cast("long"), F.lit(NO_ID)), F.coalesce("text", F.lit(""))).toLocalIterator()
    found = docs.limit(0).selectExpr("doc_id", "doc_id as item_id", "cast(0 as double) as overlap")
    for _, rows in groupby(enumerate(wanted), lambda x: x[0] // items_per_index):
        ids, texts = zip(*(row for _, row in rows))
        words = [_words(text) for text in texts]
        held = known.held(list({w for own in words for w in own}))
        index = ItemIndex(ids, words, known.items, known.mean, held)
        found = found.union(docs.mapInArrow(search(index, max(passage_words // 2, known.longest)), "doc_id long, item_id long, overlap double"))
    return restored_id(found, "item_id")
