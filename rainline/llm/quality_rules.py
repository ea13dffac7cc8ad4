"""Quality rules for texts as one projection of built-in expressions.

``RULES`` is the whole policy: each row names a measure over the counts of a text and the
range it must lie in. ``apply_rules`` compiles the table into columns.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainline.llm.tables import id_and_text, restored_id

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = """the of and to in is for that with on as by it this are der die das und von in zu den mit für auf im
le la les de des et du un une en pour que dans par el los las y del una por con se para""".split()


class Rule(NamedTuple):
    name: str
    measure: str  # SQL over n_words, word_chars, n_symbols, n_loud, n_stop_words, n_lines and n_dup_lines
    least: float
    most: float


RULES = (
    Rule("length", "n_words", 10, 10_000_000),
    Rule("word_length", "word_chars / n_words", 2, 20),
    Rule("symbols", "n_symbols / n_words", 0, 0.3),
    Rule("loud", "n_loud / n_words", 0, 0.3),
    Rule("stop_words", "n_stop_words / least(n_words, 100)", 0.01, 1),
    Rule("repeated_lines", "n_dup_lines / n_lines", 0, 0.3),
)


def apply_rules(docs: DataFrame, rules: Sequence[Rule] = RULES, least_words: int = 10, most_repeated: float = 20,
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts and verdict for every whole text.

    ``n_words`` (runs without ASCII white space), ``word_chars``, ``n_symbols`` (of
    ``#*$%&|<>``), ``n_dup_lines`` (lines with a word that equal an earlier one),
    ``n_repeat_words`` (words inside five-word windows that occur twice or more),
    ``base_failed`` (fewer than ``least_words`` words, or more than ``most_repeated``
    percent of them repeated), ``failed_rules`` and ``kept``. A NULL or empty text has no
    words and fails.
    """
    word = r"[^ \t-\r]"
    texts = id_and_text(docs, id_col, text_col)
    counted = (texts
               .withColumn("words", F.array_remove(F.split("text", r"[ \t-\r]+"), ""))
               .withColumns({
                   "lines": F.filter(F.split("text", "\n"), lambda line: line.rlike(word)),
                   "n_words": F.size("words").cast("long"),
                   "word_chars": F.length(F.array_join("words", "")).cast("long"),
                   "n_symbols": F.length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")).cast("long"),
                   "n_loud": F.regexp_count("text", F.lit("!!+")).cast("long"),
                   "n_stop_words": F.size(F.array_intersect("words", F.array(*map(F.lit, STOP_WORDS)))),
                   # A hash and position for each five-word window, equal windows side by side.
                   "windows": F.sort_array(F.transform(
                       F.slice("words", 1, F.greatest(F.size("words") - 4, F.lit(0))),
                       lambda w, i: F.struct(F.xxhash64(w, *(F.get("words", i + k) for k in range(1, 5))).alias("mark"), i.alias("at")))),
               }))
    twice = F.filter("windows", lambda w, i: (w["mark"] == F.get("windows", i - 1)["mark"]) | (w["mark"] == F.get("windows", i + 1)["mark"]))
    counted = counted.withColumns({
        "n_lines": F.size("lines").cast("long"),
        "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
        "places": F.sort_array(F.transform(twice, lambda w: w["at"]))})
    # Each repeated window adds the words that the one before it does not cover.
    covered = F.aggregate("places", F.struct(F.lit(0).cast("long").alias("n"), F.lit(-5).alias("last")),
                          lambda a, at: F.struct((a["n"] + F.least(at - a["last"], F.lit(5))).alias("n"), at.alias("last")), lambda a: a["n"])
    counted = counted.withColumn("n_repeat_words", covered)
    failed = F.array_compact(F.array(*(
        F.when(~F.coalesce(F.expr(r.measure).between(r.least, r.most), F.lit(False)), r.name)
        for r in rules)))
    base = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    out = counted.withColumns({"base_failed": base, "failed_rules": F.when(F.col("n_words") > 0, failed).otherwise(F.array(F.lit("length")))})
    return restored_id(out.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                                  "failed_rules", (~F.col("base_failed") & (F.size("failed_rules") == 0)).alias("kept")))
