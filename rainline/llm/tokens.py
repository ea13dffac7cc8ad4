"""Tokenizing many texts that share a vocabulary of chunks."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Sequence
from functools import lru_cache
from operator import attrgetter

import numpy as np
import pyarrow as pa

# White space of the Unicode White_Space property: ASCII, and beyond it by UTF-8 bytes.
_ASCII_SPACE = np.isin(np.arange(256), [*b"\t\n\v\f\r "])
_WIDE_SPACES = np.array([int.from_bytes(c.encode().ljust(3, b"\0")) for c in
                         "\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"])
_MAY_BE_WIDE = np.isin(np.arange(256), _WIDE_SPACES >> 16)


def wide_spaces(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where white space of several bytes begins and ends."""
    at = np.flatnonzero(_MAY_BE_WIDE[data])
    size = np.where(data[at] < 0xE0, 2, 3)
    code = data[at].astype(np.int64) << 16 | data[at + 1].astype(np.int64) << 8 | np.where(size == 3, data[np.minimum(at + 2, len(data) - 1)], 0)
    found = np.isin(code, _WIDE_SPACES)
    return at[found], (at + size)[found]


def chunk_starts(data: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Where the chunks of UTF-8 ``data`` start, given where its texts that are not empty do.

    A word takes the one space before it along. Other white space before a word is cut
    before its last character; at the end of a text it is one chunk.
    """
    space = _ASCII_SPACE[data]
    begins, ends = wide_spaces(data)
    for byte in range(3):
        space[np.minimum(begins + byte, ends - 1)] = True
    turns = np.flatnonzero(space[1:] != space[:-1]) + 1
    words = np.setdiff1d(turns[~space[turns]], texts, assume_unique=True)  # those after white space
    last = words - 1
    if len(ends):  # the character before a word may have several bytes
        at = np.minimum(np.searchsorted(ends, words), len(ends) - 1)
        last = np.where(ends[at] == words, begins[at], last)
    starts = np.zeros(len(data), bool)
    starts[texts] = starts[turns[space[turns]]] = starts[last] = True
    starts[words[data[last] != 0x20]] = True
    return np.flatnonzero(starts)


# A word that one model call can encode, and what may follow it: words of lower-case letters
# need no normalizing, and no token joins a letter and one of these marks.
_WORD = re.compile("( ?[A-Za-zß-öø-ÿ]+)([.,]?)")


def _byte_letters() -> dict[int, int]:
    """How byte-level vocabularies write each byte: printable ones as themselves, the others
    as the letters from 256 on, in order."""
    hidden = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)]
    return {b: 256 + n for n, b in enumerate(hidden)}


_LETTERS = _byte_letters()
_SPACE_LETTER = chr(_LETTERS[0x20])


_ID = attrgetter("id")


def _packed(ids: Iterable[int]) -> bytes:
    return array("I", ids).tobytes()


class _Words(dict):
    """Ids of plain words straight from the tokenizer's model, which skips normalizing and
    splitting, as the bytes of 32-bit integers. ``lower`` says how the file treats words: lower case without the space before
    them, or as they are. It is None if neither gives what the whole tokenizer does."""

    def __init__(self, tokenizer):
        super().__init__()
        self._model = tokenizer.model
        probes = [" Straße", "a", "the", " The", " xqzvé", "Unbelievably", " ñandúes", "don"]
        whole = [_packed(tokenizer.encode(p, add_special_tokens=False).ids) for p in probes]
        self.lower = next((lower for lower in (False, True) if [self._ids(p, lower) for p in probes] == whole), None)
        self.tails = {t: _packed(tokenizer.encode(t, add_special_tokens=False).ids) for t in ("", ".", ",")}

    def _ids(self, word: str, lower: bool) -> bytes:
        word = word.strip().lower() if lower else word
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(_LETTERS)
        elif word[0] == " ":
            word = _SPACE_LETTER + word[1:]
        return _packed(map(_ID, self._model.tokenize(word)))

    def __missing__(self, word: str) -> bytes:
        self[word] = ids = self._ids(word, self.lower)
        return ids


class _Numbered(dict):
    """Numbers chunks in the order they are first looked up; ``new`` lists those not yet encoded."""

    def __init__(self) -> None:
        super().__init__()
        self.new: list[str] = []

    def __missing__(self, chunk: str) -> int:
        self[chunk] = number = len(self)
        self.new.append(chunk)
        return number


class ChunkTokenizer:
    """Token ids of texts from a ``tokenizers`` file, encoding each distinct chunk once.

    A chunk is a run without white space and the one space before it, or a run of white
    space. Byte-level and word-end BPE files never join text across such a border, so the
    ids of a text are those of its chunks in order. Once the known chunks pass ``keep`` in
    number or 16 times that in characters, those used only once are forgotten before the
    next texts, and all of them if that leaves more than half; this bounds the memory.
    Strings of special tokens are ordinary text.
    """

    def __init__(self, path: str, keep: int = 1_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already uses every core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        self._keep = keep
        self.vocabulary = self._tokenizer.get_vocab_size()
        self._words = _Words(self._tokenizer)
        self._known = _Numbered()
        self._forget(np.zeros(0, np.int64))

    def _forget(self, kept: np.ndarray) -> None:
        """Know only the chunks numbered ``kept``, under new numbers."""
        names = list(self._known)
        names = [names[k] for k in kept.tolist()]
        sizes = np.diff(self._ends)[kept] if len(kept) else np.zeros(0, np.int64)
        ends = np.r_[0, np.cumsum(sizes)]
        self._ids = self._ids[np.repeat(self._ends[kept] - ends[:-1], sizes) + np.arange(ends[-1])] if len(kept) else np.zeros(0, np.uint32)
        self._known, self._ends, self._uses = _Numbered(), ends, np.zeros(len(kept), np.int64)
        self._known.update(zip(names, range(len(names))))
        self._chars = sum(map(len, names))
        self._words.clear()

    def _learn(self) -> None:
        """Encode the chunks that were looked up for the first time."""
        new, self._known.new = self._known.new, []
        self._chars += sum(map(len, new))
        plain = [None if self._words.lower is None else _WORD.fullmatch(c) for c in new]
        other = iter(self._tokenizer.encode_batch_fast([c for c, p in zip(new, plain) if not p], add_special_tokens=False))
        words, tails = self._words, self._words.tails
        encoded = [words[p[1]] + tails[p[2]] if p else _packed(next(other).ids) for p in plain]
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded)) // 4
        ids = np.frombuffer(b"".join(encoded), np.uint32)
        self._ids = np.concatenate([self._ids, ids])
        self._ends = np.concatenate([self._ends, self._ends[-1] + np.cumsum(sizes)])
        self._uses = np.concatenate([self._uses, np.zeros(len(new), np.int64)])

    def encode(self, texts: Sequence[str] | pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """All ids one after another, and where each text's ids end."""
        if len(self._known) > self._keep or self._chars > 16 * self._keep:
            again = np.flatnonzero(self._uses > 1)
            self._forget(again if 2 * len(again) < self._keep else again[:0])
            if self._chars > 8 * self._keep:
                self._forget(again[:0])
        texts = texts if isinstance(texts, pa.StringArray) else pa.array(texts, pa.string())
        borders = np.frombuffer(texts.buffers()[1] or bytes(4), np.int32)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[borders[0]:borders[-1]]
        borders = borders - borders[0]
        starts = chunk_starts(data, borders[:-1][borders[:-1] < borders[1:]])
        # Chunks lie one after another in the texts' own bytes, so they are counted where they are.
        chunks = pa.StringArray.from_buffers(len(starts), pa.py_buffer(np.r_[starts, len(data)].astype(np.int32)), pa.py_buffer(data)).dictionary_encode()
        places = chunks.indices.to_numpy()
        known = np.fromiter(map(self._known.__getitem__, chunks.dictionary.to_numpy(False)), np.int64, len(chunks.dictionary))
        if self._known.new:
            self._learn()
        self._uses[known] += np.bincount(places, minlength=len(known))
        at = known[places]
        sizes = self._ends[at + 1] - self._ends[at]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        ids = self._ids[np.repeat(self._ends[at] - ends[:-1], sizes) + np.arange(ends[-1])]
        return ids, ends[np.searchsorted(starts, borders[1:])]


@lru_cache(1)
def chunk_tokenizer(path: str) -> ChunkTokenizer:
    """The process's tokenizer for a file; tasks that follow each other share what it knows."""
    return ChunkTokenizer(path)


def with_end(ids: np.ndarray, ends: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Append ``end_id`` to each text's ids."""
    return np.insert(ids, ends, end_id), ends + np.arange(1, len(ends) + 1)


def id_type(vocabulary: int) -> str:
    """The narrowest unsigned little-endian type that holds the ids."""
    return "<u2" if vocabulary <= 1 << 16 else "<u4"
