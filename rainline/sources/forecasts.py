"""Landed forecast API replies: validity, fetch failures and flattening.

A reply body looks like
``{"WeatherForecasts": [{"location": {"lat", "lon"}, "forecasts": [{"time", "data": {...}}]}]}``.
Bodies are parsed once into Spark's VARIANT type with ``try_parse_json``: a body that is
not valid JSON (a truncated reply, say) becomes NULL, and every field is then read with
``try_variant_get``, which tolerates numbers sent as text, missing keys and arrays that
are not arrays. Everything stays in the JVM; there is no Python in the per-row path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainline.functions.text import lenient_number
from rainline.schemas import DOUBLE_MEASURES

FETCH_KEY = ["coordinate_id", "plan", "run_ts"]
# Fields of a forecast's data. Those whose mere presence counts stay variants.
_DATA_FIELDS = ("struct<lat: variant, lon: variant, time: variant, "
                + ", ".join(f"{name}: string" for name in (*DOUBLE_MEASURES, "cond", "wdfn")) + ">")


def _vget(v: Column, path: str, typ: str = "string") -> Column:
    return F.try_variant_get(v, path, typ)


def _has(v: Column, path: str) -> Column:
    """True when the key exists, even with a JSON null value."""
    return F.try_variant_get(v, path, "variant").isNotNull()


def parsed_body(replies: DataFrame) -> Column:
    return F.try_parse_json(F.col("body"))


def reply_ok(status: Column, parsed: Column) -> Column:
    """A reply succeeded when its status is 200 and its body is valid JSON."""
    return F.coalesce(status == 200, F.lit(False)) & parsed.isNotNull()


def failed_fetches(replies: DataFrame) -> DataFrame:
    """One row per fetch ``(coordinate_id, plan, run_ts)`` with at least one failed reply:
    ``n_replies`` distinct replies, ``n_failed`` distinct failed replies.

    ``replies`` has the fetch key, ``reply_id`` and ``failed``, in one or more rows a
    reply; neither a reply stored twice nor its many forecasts count twice.
    """
    return (replies.groupBy(*FETCH_KEY)
            .agg(F.count_distinct("reply_id").alias("n_replies"),
                 F.count_distinct(F.when(F.col("failed"), F.col("reply_id"))).alias("n_failed"))
            .where(F.col("n_failed") > 0)
            .select(*FETCH_KEY, F.col("n_replies").cast("long"), F.col("n_failed").cast("long")))


def fetch_failures(replies: DataFrame) -> DataFrame:
    """``failed_fetches`` of landed replies. Only key columns and a flag are shuffled, no bodies."""
    return failed_fetches(replies.select(*FETCH_KEY, "reply_id", (~reply_ok(F.col("status"), parsed_body(replies))).alias("failed")))


def flatten_replies(replies: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per forecast of every successful reply (see ``reply_rows``)."""
    return reply_rows(replies, keep).where("pos is not null").drop("failed")


def reply_rows(replies: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per forecast of every successful reply, and one row without a forecast
    (``pos`` NULL) for every other reply, ``failed`` telling whether it failed. One parse
    of the replies thus serves both the forecasts and the report of failures.

    Columns: ``reply_id, block, pos, coordinate_id, lat, lon, time``, the 19 double
    measures, ``cond``, ``wdfn``, plus any reply columns named in ``keep``.

    * ``block`` / ``pos`` are the 0-based positions in ``WeatherForecasts`` and in that
      block's ``forecasts``; missing or non-list arrays hold no forecasts.
    * ``lat`` is ``data.lat`` if that key exists, else ``location.lat`` if that key
      exists, else the requested latitude; ``lon`` likewise.
    * ``time`` is ``data.time`` if present, else the forecast's own ``time``.
    * measures accept JSON numbers or text holding a decimal number; anything else is NULL.

    A reply failed if its status is not 200 or its body is not valid JSON.
    """
    keep = [c for c in (keep or []) if c not in ("reply_id", "coordinate_id")]
    base = replies.select("reply_id", "coordinate_id", "req_lat", "req_lon", *keep,
                          parsed_body(replies).alias("v"), F.col("status"))
    ok = reply_ok(F.col("status"), F.col("v"))
    base = base.withColumns({"failed": ~ok, "v": F.when(ok, F.col("v"))})
    carried = ["reply_id", "coordinate_id", *keep, "failed"]
    blocks = base.select(*carried, "req_lat", "req_lon", F.posexplode_outer(_vget(F.col("v"), "$.WeatherForecasts", "array<variant>"))
                         .alias("block", "b"))

    def place(name: str) -> Column:
        """A block's own latitude or longitude, or the requested one if the block has none."""
        own = f"$.location.{name}"
        return lenient_number(F.when(_has(F.col("b"), own), _vget(F.col("b"), own)).otherwise(F.col(f"req_{name}")))

    # A block's place is read before its forecasts become rows, not again for each of them.
    placed = blocks.select(*carried, "block", place("lat").alias("__lat"), place("lon").alias("__lon"), "b")
    listed = placed.select(*carried, "block", "__lat", "__lon", F.posexplode_outer(_vget(F.col("b"), "$.forecasts", "array<variant>")).alias("pos", "f"))
    # One cast reads all fields of a forecast in a single pass over its object.
    rows = listed.withColumns({"__time": _vget(F.col("f"), "$.time"), "d": _vget(F.col("f"), "$.data", _DATA_FIELDS)}).drop("f")

    def coord(name: str) -> Column:
        """A forecast's own coordinate counts when its key exists, even with a JSON null value."""
        return F.when(F.col(f"d.{name}").isNotNull(), lenient_number(_vget(F.col(f"d.{name}"), "$"))).otherwise(F.col(f"__{name}"))

    # All numbers go through one small function: spelt out for each measure, the generated
    # code outgrows what the JVM compiles and runs many times slower.
    numbers = [*DOUBLE_MEASURES, "cond"]
    rows = rows.withColumn("__n", F.transform(F.array(*[F.col(f"d.{m}") for m in numbers]), lenient_number))
    cond = F.col("__n")[len(DOUBLE_MEASURES)]
    cols = [
        F.col("reply_id"), F.col("block").cast("int").alias("block"), F.col("pos").cast("int").alias("pos"),
        F.col("coordinate_id"), coord("lat").alias("lat"), coord("lon").alias("lon"),
        F.when(F.col("d.time").isNotNull(), _vget(F.col("d.time"), "$")).otherwise(F.col("__time")).alias("time"),
    ]
    cols += [F.col("__n")[k].alias(m) for k, m in enumerate(DOUBLE_MEASURES)]
    cols += [F.when(cond == F.floor(cond), cond.try_cast("int")).alias("cond"),
             F.col("d.wdfn").alias("wdfn")]
    cols += [F.col(c) for c in keep] + [F.col("failed")]
    return rows.select(*cols)


def successful_fetch_rows(replies: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Flattened rows of fetches in which every reply succeeded.

    A fetch with any failed reply loses all its rows; other fetches of the same location
    and other locations are unaffected. The failed fetches are a small table (a few per
    cent of fetches); joining them with ``left_anti`` on the fetch key lets adaptive
    execution broadcast them when small and fall back to a shuffle join otherwise.
    """
    keep = list(dict.fromkeys((keep or []) + ["plan", "run_ts"]))
    failed = fetch_failures(replies).select(*FETCH_KEY)
    rows = flatten_replies(replies, keep=keep)
    return rows.join(failed, on=FETCH_KEY, how="left_anti")
