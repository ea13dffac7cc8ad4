"""Observation runs from end to end: fetch the station list and the observation feeds, land
every reply, store the stations and insert the observations not seen before."""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainline.operators.store import staged, write_report
from rainline.plans.geography import stations_rows
from rainline.plans.observations import insert_unseen, observation_batch, parse_once, station_names
from rainline.schemas import STATIONS
from rainline.sources.fetch import RetryPolicy, fetch_requests


@dataclass
class ObservationRun:
    """``observations`` after the run and the ``stations`` stored by it; ``found`` are the
    observations with their ``station_id`` and ``province_id``, NULL without a station;
    ``failures`` the requests without a usable answer."""

    observations: DataFrame
    stations: DataFrame
    found: DataFrame
    failures: DataFrame


def land_feeds(requests: DataFrame, transport: Callable[[], Callable[[dict], tuple]], params: Sequence[str],
               policy: RetryPolicy = RetryPolicy(), partitions: int | None = None, sleep: Callable[[float], None] = time.sleep) -> DataFrame:
    """Send requests (``reply_id``, ``feed`` and the ``params``) and store every raw reply
    beside its request. A reply counts as fetched when it landed, or at ``due_at``, the time
    a request was scheduled for, if the requests have that column."""
    due = F.col("due_at") if "due_at" in requests.columns else F.lit(None).cast("timestamp")
    replies = fetch_requests(requests, transport, list(params), policy, partitions, sleep)
    return staged(replies.select("reply_id", "feed", F.coalesce(due, "landed_at").alias("fetched_at"),
                                 "status", "content_type", "attempts", "error", "body"), "feed_replies")


def station_list(replies: DataFrame) -> DataFrame:
    """Stations in answers of the station feed, a JSON object with the list ``Station``."""
    listed = F.explode(F.try_variant_get(F.try_parse_json("body"), "$.Station", "array<variant>")).alias("station")
    return (replies.where("status = 200").select(listed)
            .select(*[F.try_variant_get("station", f"$.{f.name}", "string").alias(f.name) for f in STATIONS.fields]))


def run_observations(spark: SparkSession, station_requests: DataFrame, requests: DataFrame, stored: DataFrame, hierarchy: DataFrame,
                     transport: Callable[[], Callable[[dict], tuple]], params: Sequence[str], policy: RetryPolicy = RetryPolicy(),
                     partitions: int | None = None, sleep: Callable[[float], None] = time.sleep) -> ObservationRun:
    """Fetch the station list and the observation feeds and insert what ``stored`` lacks.

    ``hierarchy`` is the numbered address sheet, which gives stations their province. A
    failed request loads nothing and is reported; so is a payload that does not parse.
    """
    listing = land_feeds(station_requests, transport, params, policy, partitions, sleep)
    listed = staged(station_list(listing), "station_list")
    stations = staged(stations_rows(listed, hierarchy), "stations")
    replies = land_feeds(requests, transport, params, policy, partitions, sleep)
    answered = F.coalesce(F.col("status") == 200, F.lit(False))
    failures = write_report(spark, listing.union(replies).where(~answered).drop("body"), "failed_feeds")
    observations = staged(insert_unseen(stored, observation_batch(parse_once(replies.where(answered)))), "weather_current")
    places = station_names(listed).join(stations.select(F.col("id").alias("station_id"), "province_id"), "station_id", "left")
    found = observations.join(places, ["station_name_th", "province"], "left").select("station_id", "province_id", *observations.columns)
    return ObservationRun(observations, stations, found, failures)
