"""Text quality from a generalised additive model with pairwise interactions.

Boosting goes round the features; each step fits a shallow tree on one feature and adds it
to that feature's lookup table. Pairs whose joint tree wins most on what is left get tables
of their own. A score is a sum of table entries, so every part of it can be read off.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainline.llm.learning import BINS, Tree, bin_edges, binned, labelled_sample, measured, probability, scored, unscored
from rainline.llm.tables import id_and_text, restored_id, stored

FEATURES = ("log_words", "word_length", "distinct_words", "same_as_previous", "most_common_word", "capital_words",
            "symbols", "exclamations", "digits", "commas_and_stops", "repeated_lines")
_SYMBOL = re.compile(r"[#*$%&|<>{}\\^~=_]+")
_DIGIT = re.compile(r"\d")


def text_features(text: str) -> list[float]:
    """The ``FEATURES`` of a whole text; all 0 for one without words."""
    words = text.split()
    n = len(words)
    if not n:
        return [0.0] * len(FEATURES)
    counts = Counter(words)
    lines = [x for x in text.split("\n") if x.strip()]
    return [math.log1p(n), sum(map(len, words)) / n, len(counts) / n, sum(map(str.__eq__, words, words[1:])) / n,
            max(counts.values()) / n, sum(map(str.isupper, words)) / n, len(_SYMBOL.findall(text)) / n, text.count("!") / n,
            len(_DIGIT.findall(text)) / n, (text.count(",") + text.count(".")) / n, 1 - len(set(lines)) / len(lines)]


class AdditiveModel:
    """Lookup tables for features and pairs, fitted to 0/1 labels."""

    def __init__(self, values: np.ndarray, labels: np.ndarray, rounds: int = 60, pairs: int = 4, rate: float = 0.2):
        self.edges = bin_edges(values)
        bins = binned(values, self.edges)
        share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
        self.base = float(np.log(share / (1 - share)))
        self.single = np.zeros((values.shape[1], BINS))
        self.double: dict[tuple[int, int], np.ndarray] = {}
        every = np.arange(BINS)
        margin = np.full(len(labels), self.base)

        def step(features: tuple[int, ...]) -> Tree:
            p = probability(margin)
            return Tree(bins, labels - p, p * (1 - p), features, len(features) + 1)

        for _ in range(rounds):
            for f in range(values.shape[1]):
                grid = np.zeros((BINS, values.shape[1]), np.int64)
                grid[:, f] = every
                added = rate * step((f,))(grid)
                self.single[f] += added
                margin += added[bins[:, f]]
        ranked = sorted(combinations(range(values.shape[1]), 2), key=lambda pair: -step(pair).gain)
        for _ in range(rounds // 2):
            for a, b in ranked[:pairs]:
                grid = np.zeros((BINS * BINS, values.shape[1]), np.int64)
                grid[:, a], grid[:, b] = np.repeat(every, BINS), np.tile(every, BINS)
                added = rate * step((a, b))(grid).reshape(BINS, BINS)
                self.double[a, b] = self.double.get((a, b), 0) + added
                margin += added[bins[:, a], bins[:, b]]

    def __call__(self, values: np.ndarray) -> np.ndarray:
        bins = binned(values, self.edges)
        margin = self.base + self.single[np.arange(values.shape[1]), bins].sum(1)
        for (a, b), table in self.double.items():
            margin += table[bins[:, a], bins[:, b]]
        return probability(margin)


def score_quality(docs: DataFrame, labels: DataFrame, most_training_rows: int = 20_000, label_col: str = "quality",
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: better) for every document.

    The model learns from ``labels`` (``doc_id``, ``label_col``), from at most
    ``most_training_rows`` of them; the scores depend on the texts alone. NULL and empty
    texts are scored like any other. An empty table gives no rows; documents without a
    labelled one among them raise ValueError.
    """
    docs = id_and_text(docs, id_col, text_col, F.lit(None).cast("long").alias("row"))
    features = stored(measured(docs, lambda: text_features), "quality_features")
    if features.isEmpty():
        return restored_id(unscored(features).drop("row"))
    model = AdditiveModel(*labelled_sample(features, labels, label_col, most_training_rows))
    return restored_id(scored(features, model).drop("row"))
