"""Token ids in compact binary files.

Ids are replaced by their frequency rank over the whole corpus, so common tokens take one
byte. Ranks are written in one to four little-endian bytes; their lengths sit apart in
control bytes, two bits a rank and the first rank in the lowest bits, so a reader finds all
positions by a table lookup and a running sum instead of testing every byte.

A file is a run of blocks. A block is four little-endian 64-bit integers (documents, ids,
control bytes, data bytes), the documents' ids and id counts (64 bits each), the control
bytes and the data bytes. Documents lie in ascending order within and across files.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rainline.config import new_run_dir
from rainline.llm.tables import as_batch, id_and_text, restored_id, slices, stored
from rainline.llm.tokens import chunk_tokenizer, id_type, with_end

# For each control byte, the lengths of its four ranks.
_LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3).astype(np.int64) + 1


ID_TABLE = "id_of_rank"  # the file beside the token files that names each rank's id


def encode(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of unsigned 32-bit ranks."""
    ranks = ranks.astype("<u4")
    sizes = 1 + (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    codes = np.zeros(-(-len(ranks) // 4) * 4, np.uint8)
    codes[:len(ranks)] = sizes - 1
    control = (codes.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(1, dtype=np.uint8)
    used = np.arange(4) < sizes[:, None]
    return control.tobytes(), ranks.view(np.uint8).reshape(-1, 4)[used].tobytes()


def decode(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The ranks back from ``encode``."""
    sizes = _LENGTHS[np.frombuffer(control, np.uint8)].ravel()[:count]
    at = np.cumsum(sizes) - sizes
    held = np.frombuffer(data + b"\0\0\0", np.uint8)
    ranks = held[at].astype(np.uint32)
    for byte in range(1, int(sizes.max(initial=1))):
        long = sizes > byte
        ranks[long] |= held[at[long] + byte].astype(np.uint32) << np.uint32(8 * byte)
    return ranks


def frequency_ranks(tokens: DataFrame, vocabulary: int, kind: str) -> np.ndarray:
    """For each id its rank by how often it occurs in all of ``tokens``; ties by id."""
    schema = pa.schema([("id", pa.int32()), ("n", pa.int64())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(vocabulary, np.int64)
        for batch in batches:
            for part in slices(batch, "ids"):
                total += np.bincount(np.frombuffer(b"".join(part.column("ids").to_pylist()), kind), minlength=vocabulary)
        seen = np.flatnonzero(total)
        yield as_batch([seen, total[seen]], schema)

    totals = np.zeros(vocabulary, np.int64)
    for row in tokens.select("ids").mapInArrow(count, "id int, n long").groupBy("id").agg(F.sum("n").alias("n")).collect():
        totals[row["id"]] = row["n"]  # at most one row for each id of the vocabulary
    ranks = np.empty(vocabulary, np.uint32)
    ranks[np.argsort(-totals, kind="stable")] = np.arange(vocabulary)
    return ranks


def write(docs: DataFrame, tokenizer_file: str, end_id: int = 2, id_col: str = "doc_id",
          text_col: str = "text") -> tuple[DataFrame, np.ndarray]:
    """Tokenize every document, append ``end_id`` and write the ids to files.

    Returns one row per file (``path``, ``part`` in document order, ``first`` id position,
    ``n_tokens``) and the id of each rank, which is also stored beside the files. A NULL or empty text is its end id alone; an
    empty table gives no file. A repeated task writes a new file and only the successful
    attempt's name is listed.
    """
    vocabulary = max(chunk_tokenizer(tokenizer_file).vocabulary, end_id + 1)
    kind = id_type(vocabulary)
    token_schema = pa.schema([("doc_id", pa.int64()), ("ids", pa.binary())])

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = chunk_tokenizer(tokenizer_file)
        for batch in batches:
            for part in slices(batch, "text"):
                ids, ends = with_end(*tokenizer.encode(part.column("text")), end_id)
                yield as_batch([part.column("doc_id"), [x.tobytes() for x in np.split(ids.astype(kind), ends[:-1])]], token_schema)

    tokens = stored(id_and_text(docs, id_col, text_col).mapInArrow(tokenize, "doc_id long, ids binary"), "token_ids")
    ranks = frequency_ranks(tokens, vocabulary, kind)
    folder = new_run_dir(docs.sparkSession, "token_files")
    where, name = fs.FileSystem.from_uri(f"{folder}/{ID_TABLE}")
    where.create_dir(name.rpartition("/")[0], recursive=True)
    with where.open_output_stream(name) as out:
        out.write(np.argsort(ranks).astype("<u4").tobytes())
    file_schema = pa.schema([("path", pa.string()), ("part", pa.int32()), ("n_tokens", pa.int64())])

    def save(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, total, out, path = TaskContext.get().partitionId(), 0, None, f"{folder}/{uuid.uuid4().hex}.tokens"
        for batch in batches:
            for rows in slices(batch, "ids"):
                if out is None:
                    where, name = fs.FileSystem.from_uri(path)
                    where.create_dir(name.rpartition("/")[0], recursive=True)
                    out = where.open_output_stream(name)
                each = [np.frombuffer(x.as_buffer(), kind) for x in rows.column("ids")]
                control, data = encode(ranks[np.concatenate(each)])
                sizes = np.array([len(x) for x in each], "<i8")
                out.write(np.array([len(each), sizes.sum(), len(control), len(data)], "<i8").tobytes())
                out.write(rows.column("doc_id").to_numpy().astype("<i8").tobytes() + sizes.tobytes())
                out.write(control)
                out.write(data)
                total += int(sizes.sum())
        if out is not None:
            out.close()
            yield as_batch([[path], [part], [total]], file_schema)

    files = stored(tokens.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
                   .mapInArrow(save, "path string, part int, n_tokens long"), "token_file_list")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    files = files.withColumn("first", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))
    return files, np.argsort(ranks).astype(np.uint32)


def id_table(path: str) -> np.ndarray:
    """The id of each rank, from beside a token file; with it any session can decode the file."""
    where, name = fs.FileSystem.from_uri(f"{path.rpartition('/')[0]}/{ID_TABLE}")
    with where.open_input_stream(name) as source:
        return np.frombuffer(source.read(), "<u4")


def blocks(path: str, id_of_rank: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """A file's blocks as document ids, id counts and all token ids."""
    where, name = fs.FileSystem.from_uri(path)
    with where.open_input_stream(name) as source:
        while head := source.read(32):
            n_docs, n_ids, n_control, n_data = np.frombuffer(head, "<i8").tolist()
            doc_ids, sizes = np.frombuffer(source.read(16 * n_docs), "<i8").reshape(2, -1)
            yield doc_ids, sizes, id_of_rank[decode(source.read(n_control), source.read(n_data), n_ids)]


def read_digests(files: DataFrame, id_of_rank: np.ndarray) -> DataFrame:
    """Read files back: per document ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids_crc32`` of its ids as little-endian 32-bit integers."""
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids_crc32", pa.int64())])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column("path").to_pylist(), batch.column("first").to_pylist()):
                for doc_ids, sizes, ids in blocks(path, id_of_rank):
                    ends = np.cumsum(sizes)
                    crcs = [zlib.crc32(x.astype("<u4").tobytes()) for x in np.split(ids, ends[:-1])]
                    yield as_batch([doc_ids, start + ends - sizes, sizes, crcs], schema)
                    start += int(ends[-1])

    spread = files.select("path", "first").repartition(max(1, files.count()), "path")
    return restored_id(spread.mapInArrow(digest, "doc_id long, start long, n_tokens long, ids_crc32 long"))
