"""Removing long byte strings that occur earlier in the corpus.

A byte goes if it lies in a string of ``length`` bytes that also starts earlier: in a
document with a smaller id, or before it in the same document. Rows with the same id or none
count in the order of their stored row numbers. Sorting a suffix for every
byte of the corpus would move each byte a hundred times, so only suffixes that may repeat
are sorted:

1. Every string of ``length`` bytes has an anchor, the 32-byte gram with the smallest hash
   in it. Equal strings have equal anchors, so consecutive strings that share an anchor
   form one segment, about one for each 35 bytes. Segments meet by anchor. A segment that
   occurs earlier in full is removed at once. Segments that share an anchor but differ are
   passed on, one for each distinct content. Tasks first drop copies among their own
   documents, so a passage that a third of the corpus holds reaches a group once a task.
2. Spark samples splitters and range-partitions those segments by the leading bytes of the
   suffix at their anchor; equal leading bytes stay in one bucket, so no repeated string
   crosses a boundary. A bucket sorts the suffixes in it by multikey sort, eight bytes a
   character, and removes each string that equals one with an earlier start.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rainline.llm.tables import as_batch, id_and_text, restored_id, slices, stored

GRAM = 32
_U = np.uint64
_BASE = 0x9E3779B97F4A7C15
_BYTE = np.random.default_rng(7).integers(0, 1 << 63, 256, dtype=np.uint64) * _U(2) + _U(1)
_RECORD = np.dtype([("anchor", "<u8"), ("content", "<u8"), ("doc", "<i8"), ("row", "<i8"), ("start", "<u4"), ("more", "u1"), ("copy", "u1")])


class _Powers:
    """Powers of the base and of its inverse modulo 2**64, extended as needed."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, _U)

    def grow(self, n: int) -> None:
        if len(self.up) < n:
            n = max(n, 1 << 20)
            self.up = np.cumprod(np.r_[_U(1), np.full(n, _BASE, _U)])
            self.down = np.cumprod(np.r_[_U(1), np.full(n, pow(_BASE, -1, 1 << 64), _U)])


def _lowest(x: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each run of ``width`` values."""
    span = 1
    while 2 * span <= width:
        x = np.minimum(x[:-span], x[span:])
        span *= 2
    return np.minimum(x[:len(x) - (width - span)], x[width - span:]) if width > span else x


def segments(text: np.ndarray, doc_ends: np.ndarray, doc_ids: np.ndarray, row_numbers: np.ndarray, length: int,
             powers: _Powers) -> np.ndarray:
    """The segments of documents laid one after another in ``text``."""
    if len(text) < length:
        return np.zeros(0, _RECORD)
    powers.grow(len(text) + 1)
    sums = np.zeros(len(text) + 1, _U)
    np.cumsum(_BYTE[text] * powers.up[:len(text)], out=sums[1:])
    grams = (sums[GRAM:] - sums[:-GRAM]) * powers.down[:len(text) - GRAM + 1]
    order = (grams ^ (grams >> _U(29))) * _U(0xBF58476D1CE4E5B9)
    lowest = _lowest((order >> _U(32) << _U(32)) | np.arange(len(order), dtype=_U), length - GRAM + 1)
    anchors = (lowest & _U(0xFFFFFFFF)).astype(np.int64)
    begins = np.r_[0, doc_ends[:-1]]
    inside = np.zeros(len(anchors) + 1, np.int8)
    whole = doc_ends - begins >= length
    np.add.at(inside, begins[whole], 1)
    np.add.at(inside, doc_ends[whole] - length + 1, -1)
    inside = np.cumsum(inside[:-1]).astype(bool)
    fresh = np.r_[True, (anchors[1:] != anchors[:-1]) | ~inside[:-1]] & inside
    starts = np.flatnonzero(fresh)
    last = np.flatnonzero(inside & np.r_[fresh[1:] | ~inside[1:], True])
    out = np.zeros(len(starts), _RECORD)
    doc = np.searchsorted(doc_ends, starts, side="right")
    out["anchor"] = order[anchors[starts]] * _U(0x94D049BB133111EB)  # the smallest hashes, spread over all values again
    out["content"] = (sums[last + length] - sums[starts]) * powers.down[starts] ^ (last - starts).astype(_U)
    out["doc"], out["row"], out["start"], out["more"] = doc_ids[doc], row_numbers[doc], starts - begins[doc], last - starts
    return out


def _first_copies(rows: np.ndarray) -> np.ndarray:
    """Order segments by anchor, content and place, and mark those with an earlier copy."""
    rows = rows[np.lexsort((rows["start"], rows["row"], rows["doc"], rows["content"], rows["anchor"]))]
    same = (rows["anchor"][1:] == rows["anchor"][:-1]) & (rows["content"][1:] == rows["content"][:-1])
    rows["copy"][1:] |= same
    return rows


def _find_segments(length: int, buckets: int):
    schema = pa.schema([("bucket", pa.int32()), ("segments", pa.binary())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = _Powers()
        for batch in batches:
            for part in slices(batch, "text", 1 << 19):
                texts = [x.encode() for x in part.column("text").to_pylist()]
                ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)))
                rows = _first_copies(segments(np.frombuffer(b"".join(texts), np.uint8), ends,
                                              part.column("doc_id").to_numpy(), part.column("row").to_numpy(), length, powers))
                bucket = ((rows["anchor"] >> _U(32)) * _U(buckets) >> _U(32)).astype(np.int64)
                cuts = np.searchsorted(bucket, np.arange(buckets + 1))  # anchors are in order
                full = np.flatnonzero(np.diff(cuts))
                yield as_batch([full, [_packed(rows[cuts[b]:cuts[b + 1]]) for b in full]], schema)

    return find


def _packed(rows: np.ndarray) -> bytes:
    """Column after column, which compresses better than row after row; a copy found
    already needs no hashes."""
    rows = rows[np.argsort(rows["copy"], kind="stable")]
    new = int((rows["copy"] == 0).sum())
    head = np.array([len(rows), new], "<i8").tobytes()
    return head + b"".join(np.ascontiguousarray(rows[c][:new] if c in ("anchor", "content") else rows[c]).tobytes()
                           for c in _RECORD.names[:-1])


def _unpacked(data: bytes) -> np.ndarray:
    total, new = np.frombuffer(data, "<i8", 2).tolist()
    rows, at = np.zeros(total, _RECORD), 16
    for c in _RECORD.names[:-1]:
        n = new if c in ("anchor", "content") else total
        rows[c][:n] = np.frombuffer(data, _RECORD[c], n, at)
        at += n * _RECORD[c].itemsize
    rows["copy"][new:] = 1
    return rows


def _compare_segments(group: pa.Table) -> pa.Table:
    """Copies to remove, and segments that share their anchor with a different content."""
    rows = np.concatenate([_unpacked(x.as_py()) for x in group.column("segments")])
    done = rows[rows["copy"] == 1]
    rows = _first_copies(rows[rows["copy"] == 0])
    done, rows = np.concatenate([done, rows[rows["copy"] == 1]]), rows[rows["copy"] == 0]
    near = rows["anchor"][1:] == rows["anchor"][:-1]
    rows = rows[np.r_[near, False] | np.r_[False, near]] if len(rows) else rows
    both = np.concatenate([done, rows])
    return pa.table({"doc": both["doc"], "row": both["row"], "start": both["start"].astype(np.int32),
                     "more": both["more"].astype(np.int32), "copy": both["copy"] == 1})


def repeated_suffixes(text: np.ndarray, places: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Which of the strings text[start:start + length] equal one with an earlier place.

    Multikey sort with eight bytes as a character: rows that still tie are ordered by the
    next character within their group, rows alone in their group are settled.
    """
    repeated = np.zeros(len(starts), bool)
    tied, group = np.arange(len(starts)), np.zeros(len(starts), np.int64)
    for at in range(0, length, 8):
        at = min(at, length - 8)
        character = np.zeros(len(tied), _U)
        for k in range(8):
            character = character << _U(8) | text[starts[tied] + (at + k)]
        order = np.lexsort((character, group))
        tied, group, character = tied[order], group[order], character[order]
        fresh = np.r_[True, (group[1:] != group[:-1]) | (character[1:] != character[:-1])]
        group = np.cumsum(fresh)
        several = np.bincount(group)[group] > 1
        tied, group = tied[several], group[several]
        if not len(tied):
            return repeated
    order = np.lexsort((places["start"][tied], places["row"][tied], places["doc"][tied], group))
    tied, group = tied[order], group[order]
    repeated[tied[1:][group[1:] == group[:-1]]] = True
    return repeated


_PLACE = np.dtype([("doc", "<i8"), ("row", "<i8"), ("start", "<i8")])


def _sort_suffixes(length: int, most: int = 20_000):
    schema = pa.schema([("row", pa.int64()), ("start", pa.int32()), ("more", pa.int32())])

    def settle(rows: pa.Table) -> pa.RecordBatch:
        texts = rows.column("bytes").to_pylist()
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        each = sizes - length + 1
        inner = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each)
        places = np.zeros(len(inner), _PLACE)
        places["doc"] = np.repeat(rows.column("doc").to_numpy(), each)
        places["row"] = np.repeat(rows.column("row").to_numpy(), each)
        places["start"] = np.repeat(rows.column("start").to_numpy(), each) + inner
        gone = places[repeated_suffixes(np.frombuffer(b"".join(texts), np.uint8), places,
                                        np.repeat(np.cumsum(sizes) - sizes, each) + inner, length)]
        gone.sort(order=("row", "start"))
        fresh = np.flatnonzero(np.r_[True, (gone["row"][1:] != gone["row"][:-1]) | (gone["start"][1:] != gone["start"][:-1] + 1)][:len(gone)])
        return as_batch([gone["row"][fresh], gone["start"][fresh], np.diff(np.r_[fresh, len(gone)]) - 1], schema)

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            rows = pa.Table.from_batches(held)
            if len(rows) >= most:  # settle all but the last, perhaps unfinished, run of leading bytes
                lead = rows.column("lead")
                keep = pa.compute.index(lead, lead[-1]).as_py()
                if keep:
                    yield settle(rows.slice(0, keep))
                    held = rows.slice(keep).to_batches()
        if held:
            yield settle(pa.Table.from_batches(held))

    return sort


def repeated_spans(docs: DataFrame, length: int = 100) -> DataFrame:
    """Runs of string starts to remove: ``row``, ``start`` and ``more`` further starts.
    ``docs`` has ``doc_id``, ``text`` and a stored, distinct ``row`` without NULLs."""
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = stored(docs.mapInArrow(_find_segments(length, buckets), "bucket int, segments binary")
                   .groupBy("bucket").applyInArrow(_compare_segments, "doc long, row long, start int, more int, copy boolean"),
                   "repeated_segments")
    schema = pa.schema([("doc", pa.int64()), ("row", pa.int64()), ("start", pa.int32()), ("lead", pa.binary()), ("bytes", pa.binary())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                out = []
                for doc, row, text, places in zip(*(part.column(c).to_pylist() for c in ("doc_id", "row", "text", "places"))):
                    text = text.encode()
                    for place in places:
                        piece = text[place["start"]:place["start"] + place["more"] + length]
                        out.append((doc, row, place["start"], _anchor(piece, length), piece))
                yield as_batch(list(zip(*out)) or [[]] * 5, schema)

    unsettled = found.where(~F.col("copy")).groupBy("row").agg(F.collect_list(F.struct("start", "more")).alias("places"))
    texts = stored(docs.join(unsettled, "row").select("doc_id", "row", "text", "places")
                   .mapInArrow(cut, "doc long, row long, start int, lead binary, bytes binary"), "repeated_texts")
    settled = (texts.repartitionByRange("lead").sortWithinPartitions("lead")
               .mapInArrow(_sort_suffixes(length), "row long, start int, more int"))
    return found.where("copy").select("row", "start", "more").union(settled)


def _anchor(piece: bytes, length: int) -> bytes:
    """Leading bytes of the suffix at a segment's anchor, which all its strings contain."""
    powers = _anchor.powers = getattr(_anchor, "powers", None) or _Powers()
    powers.grow(len(piece) + 1)
    text = np.frombuffer(piece, np.uint8)
    sums = np.zeros(len(text) + 1, _U)
    np.cumsum(_BYTE[text] * powers.up[:len(text)], out=sums[1:])
    grams = (sums[GRAM:] - sums[:-GRAM]) * powers.down[:len(text) - GRAM + 1]
    order = ((grams ^ (grams >> _U(29))) * _U(0xBF58476D1CE4E5B9))[:length - GRAM + 1] >> _U(32)
    at = int(order.argmin())
    return piece[at:at + GRAM]


def remove_repeats(docs: DataFrame, length: int = 100, id_col: str = "doc_id", text_col: str = "text",
                   whole_characters: bool = False, row_col: str | None = None, others: Sequence[str] = ()) -> DataFrame:
    """Cut every repeated string out of the documents.

    One row per document: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal
    removed runs), ``kept_sha256`` and ``kept`` (the remaining bytes). With
    ``whole_characters`` a character that a span cuts in part stays. A NULL or empty text
    has no bytes; texts shorter than ``length`` stay whole; an empty table gives no rows.
    Ids may repeat or be NULL: rows are told apart by a number. ``row_col`` names a column
    that holds one already, stored and distinct, and is returned as ``row``. ``length`` may
    be at most ``GRAM + 255``. The columns named in ``others`` are returned unchanged as the
    struct ``others``, so that a caller need not join the long texts to their rows again.
    """
    if length > GRAM + 255:  # a place keeps in one byte how far its run goes beyond the gram
        raise ValueError(f"length must be at most {GRAM + 255}")
    along = [F.struct(*others).alias("others")] if others else []
    if row_col:
        docs = id_and_text(docs, id_col, text_col, F.col(row_col).alias("row"), *along)
    else:
        docs = stored(id_and_text(docs, id_col, text_col, F.monotonically_increasing_id().alias("row"), *along), "numbered_texts")
    spans = (repeated_spans(docs.drop("others"), length).groupBy("row")
             .agg(F.collect_list(F.struct("start", "more")).alias("spans")))
    schema = pa.schema([("row", pa.int64()), ("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()),
                        ("n_spans", pa.int64()), ("kept_sha256", pa.string()), ("kept", pa.binary())])

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                lists, out = part.column("spans"), []
                for at, (row, doc, text) in enumerate(zip(*(part.column(c).to_pylist() for c in ("row", "doc_id", "text")))):
                    data, n_removed, n_spans = text.encode(), 0, 0
                    size = len(data)
                    if lists[at].is_valid:
                        held = lists[at].values
                        start, more = held.field("start").to_numpy(), held.field("more").to_numpy()
                        depth = np.zeros(size + 1, np.int32)
                        np.add.at(depth, start, 1)
                        np.add.at(depth, start + more + length, -1)
                        gone, raw = np.cumsum(depth[:-1]) > 0, np.frombuffer(data, np.uint8)
                        if whole_characters:
                            heads = np.flatnonzero((raw & 0xC0) != 0x80)
                            gone = np.repeat(np.logical_and.reduceat(gone, heads), np.diff(np.r_[heads, size]))
                        n_removed = int(gone.sum())
                        n_spans = int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum())
                        data = raw[~gone].tobytes()
                    out.append((row, doc, size, n_removed, n_spans, hashlib.sha256(data).hexdigest(), data))
                done = as_batch(list(zip(*out)), schema)
                yield done.append_column("others", part.column("others")) if others else done

    result = StructType.fromDDL("row long, doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
    if others:
        result = result.add(docs.schema["others"])
    left = restored_id(docs.join(spans, "row", "left").mapInArrow(remove, result))
    return left if row_col else left.drop("row")
