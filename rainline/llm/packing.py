"""Packing tokenized documents into as few fixed-length sequences as possible.

Documents are tokenized once and stored as pieces of at most one sequence. Only the
pieces' lengths are then dealt at random into groups of bounded size; each group is packed
in one task: best fit by falling length, then a local search over the underfull sequences.
The search exchanges one document for one, two for one, or moves one, as long as that raises
the sum of squared fills and fewer sequences could do. Grouping costs at most about one
sequence in each group; how near a group comes to its bound depends on its lengths.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from heapq import heappop, heappush
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainline.llm.tables import as_batch, id_and_text, restored_id, slices, stored
from rainline.llm.tokens import chunk_tokenizer, id_type, with_end

GROUP = 40_000  # pieces packed together


def pieces(docs: DataFrame, tokenizer_file: str, end_id: int = 1, length: int = 4096) -> DataFrame:
    """Tokens of every document plus ``end_id``, cut into pieces of at most ``length``."""
    schema = pa.schema([("row", pa.int64()), ("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()),
                        ("length", pa.int64()), ("ids_crc32", pa.int64()), ("ids", pa.binary())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = chunk_tokenizer(tokenizer_file)
        kind, row = id_type(max(tokenizer.vocabulary, end_id + 1)), TaskContext.get().partitionId() << 40
        for batch in batches:
            for part in slices(batch, "text"):
                ids, ends = with_end(*tokenizer.encode(part.column("text")), end_id)
                out, begin = [], 0
                for doc_id, end in zip(part.column("doc_id").to_pylist(), ends.tolist()):
                    for k, at in enumerate(range(begin, end, length)):
                        piece = ids[at:min(at + length, end)]
                        crc = zlib.crc32(piece.astype("<u4").tobytes())
                        out.append((row, doc_id, k, at - begin, len(piece), crc, piece.astype(kind).tobytes()))
                        row += 1
                    begin = end
                yield as_batch(list(zip(*out)), schema)

    return docs.mapInArrow(cut, "row long, doc_id long, piece int, start long, length long, ids_crc32 long, ids binary")


def best_fit(lengths: list[int], size: int) -> list[list[int]]:
    """Sequences as lists of item numbers: longest first, each into the fullest that holds it."""
    bins: list[list[int]] = []
    with_room: list[list[int]] = [[] for _ in range(size + 1)]
    rooms = 0  # bit r: some sequence has exactly r tokens of room
    for item in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        need = lengths[item]
        fitting = rooms >> need
        if fitting:
            room = need + (fitting & -fitting).bit_length() - 1
            at = with_room[room].pop()
            if not with_room[room]:
                rooms &= ~(1 << room)
        else:
            room, at = size, len(bins)
            bins.append([])
        bins[at].append(item)
        if room > need:
            with_room[room - need].append(at)
            rooms |= 1 << (room - need)
    return bins


class _Openings:
    """Underfull sequences by the length of the item that would fill them.

    A sequence can give back no item, one or two for another one. What it gives back and its
    room make an opening; the sequences with openings of one width lie in a heap, the one
    with the most room first.
    """

    def __init__(self, size: int):
        self.heaps: list[list[tuple[int, int, int, tuple[int, ...]]]] = [[] for _ in range(size + 1)]
        self.most_room = np.zeros(size + 1, np.int64)  # of the first entry of each heap
        self.versions: dict[int, int] = {}  # entries of earlier versions no longer hold
        self.rests = np.arange(size + 1)

    def put(self, at: int, items: list[int], lengths: list[int], room: int) -> None:
        """Replace the openings of sequence ``at``."""
        version = self.versions[at] = self.versions.get(at, 0) + 1
        if not items or not room:
            return
        alike: dict[int, list[int]] = {}
        for item in items:
            alike.setdefault(lengths[item], []).append(item)
        some = [item for same in alike.values() for item in same[:2]]  # a third of one length opens nothing new
        backs: dict[int, tuple[int, ...]] = {room + lengths[x] + lengths[y]: (x, y) for x, y in combinations(some, 2)}
        backs |= {room + lengths[x]: (x,) for x in some}
        backs[room] = ()
        for width, back in backs.items():
            heappush(self.heaps[width], (-room, at, version, back))
            self.most_room[width] = max(self.most_room[width], room)

    def _first(self, width: int, giver: int) -> tuple[int, int, int, tuple[int, ...]] | None:
        """The first entry that holds and is not the giver's."""
        heap, own = self.heaps[width], None
        while heap and (heap[0][1] == giver or heap[0][2] != self.versions[heap[0][1]]):
            entry = heappop(heap)
            if entry[2] == self.versions[entry[1]]:
                own = entry
        first = heap[0] if heap else None
        if own:
            heappush(heap, own)
        self.most_room[width] = -heap[0][0] if heap else 0
        return first

    def exchange(self, giver: int, items: list[int], lengths: list[int], room: int) -> tuple[int, int, tuple[int, ...]] | None:
        """The giver's item, the taker and the items it gives back that leave the taker the
        least room. The squared fills rise if that is less than the room of either before."""
        best = None
        for length, item in {lengths[i]: i for i in items}.items():
            rooms = self.most_room[length:length + room]
            for rest in np.flatnonzero(rooms > self.rests[:len(rooms)]).tolist():
                first = self._first(length + rest, giver)
                if first and -first[0] > rest:
                    found = (rest, first[0], item, first[1], first[3])
                    best = min(best, found) if best else found
                    break
        return best and best[2:]


def local_search(bins: list[list[int]], lengths: list[int], size: int) -> list[list[int]]:
    """Empty sequences by exchanges between underfull ones, until no exchange raises the sum
    of squared fills or the items would not fit in fewer sequences."""
    fewest = -(-sum(lengths) // size)
    bins = list(bins)
    count = len(bins)
    if count <= fewest:
        return bins
    rooms = [size - sum(lengths[i] for i in b) for b in bins]
    openings = _Openings(size)
    for at, items in enumerate(bins):
        openings.put(at, items, lengths, rooms[at])
    moved = True
    while moved:
        moved = False
        for giver in sorted((b for b in range(len(bins)) if bins[b] and rooms[b]), key=rooms.__getitem__, reverse=True):
            before = rooms[giver]
            while before and (found := openings.exchange(giver, bins[giver], lengths, rooms[giver])):
                item, taker, back = found
                gain = lengths[item] - sum(lengths[x] for x in back)
                bins[giver] = [x for x in bins[giver] if x != item] + list(back)
                bins[taker] = [x for x in bins[taker] if x not in back] + [item]
                rooms[giver] += gain
                rooms[taker] -= gain
                openings.put(taker, bins[taker], lengths, rooms[taker])
            if rooms[giver] != before:
                moved = True
                openings.put(giver, bins[giver], lengths, rooms[giver])
                count -= not bins[giver]
                if count <= fewest:
                    return [b for b in bins if b]
    return [b for b in bins if b]


def pack(docs: DataFrame, tokenizer_file: str, end_id: int = 1, length: int = 4096,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Place every document's tokens in sequences of at most ``length`` tokens.

    One row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (tokens of the document
    before it), ``length``, ``ids_crc32`` (of the ids as little-endian 32-bit integers),
    ``ids`` (little-endian, 16 bits if the vocabulary allows), ``sequence_id`` and
    ``offset`` in the sequence. Documents longer than a sequence are cut; others stay
    whole. An empty or NULL text is its end id alone; an empty table gives no rows.
    """
    cut = stored(pieces(id_and_text(docs, id_col, text_col), tokenizer_file, end_id, length), "token_pieces")
    groups = max(1, -(-cut.count() // GROUP))
    schema = pa.schema([("placed", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])

    def place(key: tuple, group: pa.Table) -> pa.Table:
        group = group.sort_by("row")
        lengths, rows = group.column("length").to_pylist(), group.column("row").to_numpy()
        bins = local_search(best_fit(lengths, length), lengths, length)
        items = np.fromiter((i for b in bins for i in b), np.int64, len(lengths))
        sequence = np.repeat(np.arange(len(bins)), [len(b) for b in bins])
        ends = np.cumsum(np.asarray(lengths)[items])
        starts = ends - np.asarray(lengths)[items]
        first = np.searchsorted(sequence, sequence)
        return pa.Table.from_arrays([pa.array(rows[items]), pa.array((key[0].as_py() << 32) + sequence),
                                     pa.array(starts - starts[first])], schema=schema)

    placed = (cut.select("row", "length", F.pmod(F.xxhash64("row"), F.lit(groups)).alias("group"))
              .groupBy("group").applyInArrow(place, "placed long, sequence_id long, offset long"))
    return restored_id(cut.join(placed, cut["row"] == placed["placed"]).drop("row", "placed"))
