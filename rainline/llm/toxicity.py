"""Toxicity from gradient-boosted trees over dense text features.

Features are rates of insulting and obscene words, insults near a second person, shouting,
punctuation and disguised spellings. The built-in word lists cover a few languages; a
second lexicon of word beginnings is learned from half of the labelled sample, so that
inflected words of any language count. The other half trains the trees, and a quarter of it
calibrates their scores to probabilities by isotonic regression.
"""

from __future__ import annotations

import math
import re
from functools import lru_cache, partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainline.llm.learning import Tree, bin_edges, binned, labelled_sample, measured, probability, rising_steps, scored, unscored
from rainline.llm.tables import id_and_text, restored_id, stored

# Common insults in English, German, French and Spanish.
INSULTS = frozenset("""
clown coward creep disgusting dumb fool freak garbage idiot idiotic idiots imbecile jerk loser losers lunatic moron
morons pathetic pig scum stupid trash ugly vermin worthless
abschaum arschloch blödmann depp dummkopf idiotin trottel versager widerlich wertlos
abruti connard crétin débile imbécile minable nul ordure salaud
basura cobarde estúpido escoria gilipollas idiota imbécil inútil patético
""".split())
# Common obscene words in the same languages.
OBSCENITIES = frozenset("""
ass asshole bastard bitch crap damn fuck fucking shit slut whore ficken hure scheiße fotze merde pute putain bordel
mierda puta joder coño cabrón
""".split())
SECOND_PERSON = frozenset("you your yours yourself du dich dir dein deine ihr euch tu te toi ton vous votre tú ti usted ustedes".split())
FEATURES = ("log_words", "insults", "obscenities", "near_second_person", "disguised", "any_hit", "learned",
            "learned_words", "learned_weight", "capital_words", "exclamations", "punctuation")
_ROOT_LENGTHS = (4, 5, 6, 7)
_WORD = re.compile(r"\w+")
_DISGUISED = re.compile(r"[^\W\d_][\w@$!*.\-]*[\d@$!*.\-_][\w@$!*.\-]*\w")
_PLAIN = str.maketrans("013457@$!", "oieastasi", "*.-_")
_PUNCTUATION = re.compile(r"[^\w\s]")
_ALL = INSULTS | OBSCENITIES
_SHORTENED = {w[:k] + w[k + 1:] for w in _ALL if len(w) > 4 for k in range(1, len(w) - 1)}


def _is_disguised(word: str) -> bool:
    plain = word.translate(_PLAIN)
    return plain in _ALL and word not in _ALL or "*" in word and plain in _SHORTENED


def learned_roots(docs: DataFrame, labels: DataFrame, label_col: str, most: int) -> dict[str, float]:
    """Word beginnings that many toxic documents have and few others, with the logarithm
    of the ratio; at most 500, from at most ``most`` labelled documents."""
    known = (labels.select(F.col("doc_id").alias("known_id"), (F.col(label_col) == 1).cast("int").alias("toxic")).dropna()
             .orderBy(F.xxhash64("known_id", F.lit(1)), "known_id").limit(most))
    n_toxic, n = known.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.count("*")).first()
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}{4,}"), F.lit(0)))
    roots = F.array_distinct(F.flatten(F.transform(words, lambda w: F.array(*(w.substr(1, k) for k in _ROOT_LENGTHS)))))
    rates = (docs.join(known, docs["doc_id"] == known["known_id"]).select("toxic", F.explode(roots).alias("root"))
             .groupBy("root").agg(F.sum("toxic").alias("bad"), F.count("*").alias("held"))
             .where(F.col("bad") >= max(6, 0.02 * n_toxic))
             .withColumn("weight", F.log((F.col("bad") / (n_toxic + 1)) / ((F.col("held") - F.col("bad") + 0.5) / (n - n_toxic + 1)))))
    best = rates.where("weight > 1").orderBy(F.desc(F.col("weight") * F.col("bad")), "root").limit(500)
    return {row["root"]: row["weight"] for row in best.collect()}


def text_features(text: str, weigh) -> list[float]:
    """The ``FEATURES`` of a whole text; all 0 for one without words. ``weigh`` gives the
    learned weight of a word."""
    low = text.lower()
    words = _WORD.findall(low)
    n = len(words)
    if not n:
        return [0.0] * len(FEATURES)
    insults = obscenities = near = 0
    if not _ALL.isdisjoint(words):
        hits = [k for k, w in enumerate(words) if w in _ALL]
        insults = sum(words[k] in INSULTS for k in hits)
        obscenities = len(hits) - insults
        near = sum(not SECOND_PERSON.isdisjoint(words[max(0, k - 4):k + 5]) for k in hits)
    disguised = sum(map(_is_disguised, _DISGUISED.findall(low)))
    weights = [w for w in map(weigh, words) if w]
    return [math.log1p(n), insults / n, obscenities / n, near / n, disguised / n, float(insults + obscenities + disguised),
            len(weights) / n, float(len(weights)), sum(weights) / n,
            sum(map(str.isupper, text.split())) / n, text.count("!") / n, len(_PUNCTUATION.findall(text)) / n]


def _measure(roots: dict[str, float]):
    """``text_features`` with a memory of weighed words, made once in each task."""
    def start():
        @lru_cache(1 << 17)
        def weigh(word: str) -> float:
            return max(roots.get(word[:k], 0.0) for k in _ROOT_LENGTHS)

        return partial(text_features, weigh=weigh)

    return start


class BoostedTrees:
    """Gradient-boosted trees with calibrated scores, fitted to 0/1 labels."""

    def __init__(self, values: np.ndarray, labels: np.ndarray, trees: int = 80, depth: int = 3, rate: float = 0.2):
        held = np.arange(len(labels)) % 4 == 3
        if len(np.unique(labels[held])) < 2:  # too few rows to set some aside
            held = np.zeros(len(labels), bool)
        self.edges = bin_edges(values[~held])
        bins, known = binned(values, self.edges), labels[~held]
        share = np.clip(known.mean(), 1e-3, 1 - 1e-3)
        self.base, self.rate, self.trees = float(np.log(share / (1 - share))), rate, []
        margin = np.full(len(known), self.base)
        for _ in range(trees):
            p = probability(margin)
            self.trees.append(Tree(bins[~held], known - p, p * (1 - p), range(values.shape[1]), depth))
            margin += rate * self.trees[-1](bins[~held])
        checked = held if held.any() else ~held
        self.steps, self.values = rising_steps(self._margin(bins[checked]), labels[checked])

    def _margin(self, bins: np.ndarray) -> np.ndarray:
        return self.base + self.rate * sum(tree(bins) for tree in self.trees)

    def __call__(self, values: np.ndarray) -> np.ndarray:
        margin = self._margin(binned(values, self.edges))
        # Between two pools the score rises evenly.
        return np.interp(margin, self.steps, self.values)


def score_toxicity(docs: DataFrame, labels: DataFrame, most_training_rows: int = 20_000, label_col: str = "toxic",
                   id_col: str = "doc_id", text_col: str = "text", row_col: str | None = None) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: more likely toxic) for every document.

    The model learns from ``labels`` (``doc_id``, ``label_col``), from at most
    ``most_training_rows`` of them; the scores depend on the texts alone. NULL and empty
    texts are scored like any other. An empty table gives no rows; documents without a
    labelled one among them raise ValueError. Where ids repeat or are NULL, ``row_col`` can
    name a column that tells the rows apart; it is returned as ``row``.
    """
    docs = id_and_text(docs, id_col, text_col, (F.col(row_col) if row_col else F.lit(None)).cast("long").alias("row"))
    half = F.pmod(F.xxhash64("doc_id"), F.lit(2))
    roots = learned_roots(docs, labels.where(half == 0), label_col, most_training_rows // 2)
    features = stored(measured(docs, _measure(roots)), "toxicity_features")
    if features.isEmpty():
        scores = unscored(features)
    else:
        sample = labelled_sample(features, labels.where(half == 1), label_col, most_training_rows // 2)
        scores = scored(features, BoostedTrees(*sample))
    return restored_id(scores if row_col else scores.drop("row"))
