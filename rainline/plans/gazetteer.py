"""Filling the gazetteer through a geocoding service, asking for each name once."""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainline.operators.ids import continue_ids
from rainline.operators.store import staged, write_report
from rainline.plans.geography import COUNTRY_EN
from rainline.sources.fetch import RetryPolicy, fetch_requests


@dataclass
class Filled:
    """``gazetteer`` with the new answers, ``asked`` (``name``, ``attempts``, ``answered``) for
    every name that was sent, and ``silent``, the stored list of names without an answer."""

    gazetteer: DataFrame
    asked: DataFrame
    silent: DataFrame


def place_names(sheet: DataFrame) -> DataFrame:
    """The distinct province and district names of an address sheet, as ``name``."""
    return sheet.select(F.explode(F.array("province", "district")).alias("name")).where("name is not null").distinct()


def fill_gazetteer(names: DataFrame, gazetteer: DataFrame, transport: Callable[[], Callable[[dict], tuple]],
                   policy: RetryPolicy = RetryPolicy(attempts=5), suffix: str = ", " + COUNTRY_EN, partitions: int | None = None,
                   sleep: Callable[[float], None] = time.sleep) -> Filled:
    """Ask a service for every name whose query (the name and ``suffix``) is not stored yet.

    ``transport`` makes a function that gets ``{"query": ...}`` and returns a status, a
    content type and a JSON object with ``latitude`` and ``longitude``, or without them if
    there is no such place. That is an answer too and is stored without a point. A time-out
    or an error is none, so a later call asks again. Answers are stored before they are
    used and continue the gazetteer's ids; with them, another call sends only what is open.
    """
    queries = names.select("name", F.concat("name", F.lit(suffix)).alias("query"))
    missing = queries.join(gazetteer.select("query").distinct(), "query", "left_anti")
    replies = staged(fetch_requests(missing, transport, ["query"], policy, partitions, sleep), "place_replies")
    body = F.try_parse_json("body")
    answered = F.coalesce((F.col("status") == 200) & body.isNotNull(), F.lit(False))
    points = [F.try_variant_get(body, f"$.{c}", "double").alias(c) for c in ("latitude", "longitude")]
    new = continue_ids(replies.where(answered).select("query", *points), gazetteer, ["query"], "place_id", "place_id")
    whole = gazetteer.unionByName(staged(new, "place_answers"), allowMissingColumns=True)
    asked = replies.select("name", F.col("attempts").cast("long").alias("attempts"), answered.alias("answered"))
    return Filled(whole, asked, write_report(names.sparkSession, asked.where("not answered"), "unanswered_places"))
