"""Station observation feeds in JSON or XML, parsed to one row per station observation.

Both parsers give the same columns: ``reply_id, station_pos, obs_pos, station_name_th,
province, date`` and eight numbers. Text fields are cleaned (NULL to ``''``, Unicode
white space stripped); numbers accept JSON numbers or text holding a decimal number.

``payload_rows`` parses each payload once. It also gives ``fetched_at``, ``format`` and
``parsed``, and a row without an observation (``obs_pos`` NULL) for a payload that does not
parse, so that the observations and the report of failures come from one parse.
"""

from __future__ import annotations

from collections.abc import Iterator
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainline.functions.text import clean_text, lenient_number
from rainline.schemas import OBSERVATION_NUMBERS

TEXT_FIELDS = [("StationNameThai", "station_name_th"), ("Province", "province")]
OBSERVATION_COLUMNS = ["reply_id", "station_pos", "obs_pos", "station_name_th", "province", "date", *[dst for _, dst in OBSERVATION_NUMBERS]]
OBS_FIELDS = ["DateTime"] + [src for src, _ in OBSERVATION_NUMBERS]
PAYLOADS_HELD = 100  # XML payloads whose observations a task holds at once


def is_json(content_type: Column) -> Column:
    """Routing rule: JSON when the lower-cased content type contains ``json``; anything
    else, NULL included, is XML."""
    return F.coalesce(F.lower(content_type).contains("json"), F.lit(False))


def _vget(v: Column, path: str, typ: str = "string") -> Column:
    return F.try_variant_get(v, path, typ)


def _is_object(v: Column) -> Column:
    return _vget(v, "$", "map<string,variant>").isNotNull()


def _nonempty(v: Column) -> Column:
    """Non-empty JSON object or array (empty containers, null or absent fall through)."""
    as_map = _vget(v, "$", "map<string,variant>")
    as_arr = _vget(v, "$", "array<variant>")
    return (F.size(as_map) > 0) | (F.size(as_arr) > 0)


def _observation_row(format_name: str, name: Column, province: Column, fields: dict[str, Column]) -> list[Column]:
    cols = [F.col("reply_id"), F.col("fetched_at"), F.lit(format_name).alias("format"), F.col("parsed"),
            F.col("station_pos").cast("int").alias("station_pos"), F.col("obs_pos").cast("int").alias("obs_pos"),
            clean_text(name).alias("station_name_th"), clean_text(province).alias("province"),
            clean_text(fields["DateTime"]).alias("date")]
    cols += [lenient_number(fields[src]).alias(dst) for src, dst in OBSERVATION_NUMBERS]
    return cols


def json_rows(replies: DataFrame) -> DataFrame:
    """JSON payloads: stations from the first of ``Stations``, ``stations``, ``data`` that
    is a list (non-object entries skipped, positions are list indices); observations from
    the first non-empty of ``Observation`` and ``Observations``, an object counting as a
    one-element list."""
    v = F.try_parse_json(F.col("body"))
    keep = ["reply_id", "fetched_at", "parsed"]
    base = replies.where(is_json(F.col("content_type"))).select("reply_id", "fetched_at", v.alias("v")).withColumn("parsed", F.col("v").isNotNull())
    stations = F.coalesce(*[_vget(F.col("v"), f"$.{k}", "array<variant>") for k in ("Stations", "stations", "data")])
    st = base.select(*keep, F.posexplode_outer(stations).alias("station_pos", "s")).where(~F.col("parsed") | _is_object(F.col("s")))
    s = F.col("s")
    obs_v = F.when(_nonempty(_vget(s, "$.Observation", "variant")), _vget(s, "$.Observation", "variant")) \
        .when(_nonempty(_vget(s, "$.Observations", "variant")), _vget(s, "$.Observations", "variant"))
    obs_list = F.coalesce(_vget(obs_v, "$", "array<variant>"),
                          F.when(_is_object(obs_v), F.array(obs_v)))
    st = st.select(*keep, "station_pos", _vget(s, "$.StationNameThai").alias("__name"),
                   _vget(s, "$.Province").alias("__prov"), obs_list.alias("__obs"))
    ob = st.select("*", F.posexplode_outer("__obs").alias("obs_pos", "o")).where(~F.col("parsed") | _is_object(F.col("o")))
    fields = {f: _vget(F.col("o"), f"$.{f}") for f in OBS_FIELDS}
    return ob.select(*_observation_row("json", F.col("__name"), F.col("__prov"), fields))


def _xml_observations(body: str | None) -> list[tuple]:
    """``(parsed, station_pos, obs_pos, name, province, *OBS_FIELDS)`` in document order; one
    row of NULLs if the document is not well-formed XML."""
    try:
        root = ElementTree.fromstring(body or "")
    except ElementTree.ParseError:
        return [(False, *[None] * (4 + len(OBS_FIELDS)))]
    listed = {station for parent in root.iter("Stations") for station in parent.findall("Station")}
    stations = [station for station in root.iter("Station") if station in listed]
    return [(True, k, n, station.findtext("StationNameThai"), station.findtext("Province"), *map(observation.findtext, OBS_FIELDS))
            for k, station in enumerate(stations) for n, observation in enumerate(station.findall("Observation"))]


def xml_rows(replies: DataFrame) -> DataFrame:
    """XML payloads: every ``Station`` child of a ``Stations`` element at any depth, in
    document order, and each of its ``Observation`` children. Element text is used and
    attributes are ignored. Payloads are parsed a few at a time, so a task never holds the
    observations of a whole batch."""
    found = pa.schema([("parsed", pa.bool_()), ("station_pos", pa.int32()), ("obs_pos", pa.int32()),
                       *[(c, pa.string()) for c in ("name", "province", *OBS_FIELDS)]])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(k, PAYLOADS_HELD) for whole in batches for k in range(0, whole.num_rows, PAYLOADS_HELD)):
            each = [_xml_observations(body) for body in batch.column("body").to_pylist()]
            of = pa.array([i for i, rows in enumerate(each) for _ in rows], pa.int64())
            rows = [row for rows in each for row in rows]
            columns = [pa.array([row[k] for row in rows], field.type) for k, field in enumerate(found)]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(of), batch.column(1).take(of), *columns], names=["reply_id", "fetched_at", *found.names])

    schema = "reply_id long, fetched_at timestamp, parsed boolean, station_pos int, obs_pos int, name string, province string, " + ", ".join(f"{f} string" for f in OBS_FIELDS)
    ob = replies.where(~is_json(F.col("content_type"))).select("reply_id", "fetched_at", "body").mapInArrow(parse, schema)
    return ob.select(*_observation_row("xml", F.col("name"), F.col("province"), {f: F.col(f) for f in OBS_FIELDS}))


def payload_rows(replies: DataFrame) -> DataFrame:
    """Each payload through the parser its content type selects; one schema for both."""
    return json_rows(replies).unionByName(xml_rows(replies))


def parse_observations(replies: DataFrame) -> DataFrame:
    """The observations of ``payload_rows``, with ``fetched_at``."""
    return payload_rows(replies).where("obs_pos is not null").select(*OBSERVATION_COLUMNS, "fetched_at")


def unparsable_payloads(rows: DataFrame) -> DataFrame:
    """Payloads that failed to parse, from ``payload_rows``: ``reply_id, fetched_at, format``."""
    return rows.where("not parsed").select("reply_id", "fetched_at", "format")
