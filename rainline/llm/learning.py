"""Boosted shallow trees over binned features, for models fitted on a bounded sample.

Scores of a corpus are numpy lookups inside Spark tasks; only the sample of labelled rows
comes to one place.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainline.llm.tables import as_batch, slices

BINS = 32


def bin_edges(values: np.ndarray) -> list[np.ndarray]:
    """For each column its distinct inner quantiles, at most ``BINS`` - 1."""
    return [np.unique(np.quantile(v, np.linspace(0, 1, BINS + 1)[1:-1])) for v in values.T]


def binned(values: np.ndarray, edges: Sequence[np.ndarray]) -> np.ndarray:
    return np.stack([np.searchsorted(e, v, "right") for e, v in zip(edges, values.T)], 1)


class Tree:
    """A tree of fixed depth on bin numbers that takes one Newton step of the log loss.

    ``slope`` is label minus probability, ``weight`` its variance. ``gain`` is what the
    splits win.
    """

    def __init__(self, bins: np.ndarray, slope: np.ndarray, weight: np.ndarray, features: Sequence[int], depth: int,
                 least: int = 5, ridge: float = 1.0):
        self.splits, self.gain = [], 0.0
        node = np.zeros(len(bins), np.int64)
        for level in range(depth):
            nodes = 1 << level
            best, feature, cut = np.full(nodes, 1e-9), np.full(nodes, features[0]), np.full(nodes, BINS)
            for f in features:
                cell = node * BINS + bins[:, f]
                g, h, n = (np.bincount(cell, x, nodes * BINS).reshape(nodes, BINS).cumsum(1) for x in (slope, weight, None))
                won = (g ** 2 / (h + ridge) + (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + ridge) - g[:, -1:] ** 2 / (h[:, -1:] + ridge))
                won[(n < least) | (n[:, -1:] - n < least)] = 0
                at = won.argmax(1)
                better = won[np.arange(nodes), at] > best
                best[better], feature[better], cut[better] = won[np.arange(nodes), at][better], f, at[better]
            self.splits.append((feature, cut))
            self.gain += float(best.sum())
            node = self._down(bins, node, feature, cut)
        self.values = np.bincount(node, slope, 1 << depth) / (np.bincount(node, weight, 1 << depth) + ridge)

    @staticmethod
    def _down(bins: np.ndarray, node: np.ndarray, feature: np.ndarray, cut: np.ndarray) -> np.ndarray:
        return 2 * node + (bins[np.arange(len(bins)), feature[node]] > cut[node])

    def __call__(self, bins: np.ndarray) -> np.ndarray:
        node = np.zeros(len(bins), np.int64)
        for feature, cut in self.splits:
            node = self._down(bins, node, feature, cut)
        return self.values[node]


def probability(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def rising_steps(scores: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Isotonic regression by pooling adjacent violators: where each pool of equal values
    begins and ends, and its value at both."""
    order = np.argsort(scores, kind="stable")
    at, first, inverse = np.unique(scores[order], return_index=True, return_inverse=True)
    pools: list[list[float]] = []  # sum, count, first and last position
    for position, total, count in zip(at, np.bincount(inverse, labels[order]), np.bincount(inverse)):
        pools.append([total, count, position, position])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            total, count, _, last = pools.pop()
            pools[-1][0] += total
            pools[-1][1] += count
            pools[-1][3] = last
    return np.array([x for p in pools for x in p[2:]]), np.repeat([p[0] / p[1] for p in pools], 2)


def measured(docs: DataFrame, start: Callable[[], Callable[[str], Sequence[float]]]) -> DataFrame:
    """``doc_id``, ``row`` and the ``features`` of each whole text; a task calls ``start`` for
    its measuring function."""
    schema = pa.schema([("doc_id", pa.int64()), ("row", pa.int64()), ("features", pa.list_(pa.float64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        measure = start()
        for batch in batches:
            for part in slices(batch, "text"):
                yield as_batch([part.column("doc_id"), part.column("row"), [measure(t) for t in part.column("text").to_pylist()]], schema)

    return docs.mapInArrow(run, "doc_id long, row long, features array<double>")


def labelled_sample(features: DataFrame, labels: DataFrame, label_col: str, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Features and labels of at most ``most`` labelled documents, those with the lowest hash
    of their id. NULL labels are left out.

    Only hashes that can be among the lowest leave their tasks, so about twice ``most`` rows
    reach the driver however many tasks there are.
    """
    known = labels.select(F.col("doc_id").alias("known_id"), F.col(label_col).cast("int").alias("label")).dropna()
    hashed = F.xxhash64("doc_id", F.lit(1))
    labelled = features.join(known, features["doc_id"] == known["known_id"])
    share = (2 * most + 100) / max(labelled.count(), 1)
    if share < 1:
        labelled = labelled.where(hashed < int((2 * share - 1) * (1 << 63)))
    rows = labelled.orderBy(hashed, "doc_id").limit(most).select("features", "label").collect()
    if not rows:
        raise ValueError("no labelled document to learn from")
    return np.array([r["features"] for r in rows]), np.array([r["label"] for r in rows], float)


def unscored(features: DataFrame) -> DataFrame:
    """The result of ``scored`` for an empty table, which needs no model."""
    return features.select("doc_id", "row", F.lit(None).cast("double").alias("score"))


def scored(features: DataFrame, score: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """``doc_id``, ``row`` and ``score`` of each row of ``features``."""
    schema = pa.schema([("doc_id", pa.int64()), ("row", pa.int64()), ("score", pa.float64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                values = batch.column("features").flatten().to_numpy().reshape(len(batch), -1)
                yield as_batch([batch.column("doc_id"), batch.column("row"), score(values)], schema)

    return features.select("doc_id", "row", "features").mapInArrow(run, "doc_id long, row long, score double")
