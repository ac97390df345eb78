"""Byte-level BPE encoding and decoding with a published rank file.

Texts are cut into pre-tokens. Most pre-tokens of a text are whole entries of
the vocabulary; a minimal perfect hash finds their ids for a whole slice of
texts at once. Only the other ones are merged, byte by byte, with a heap of
mergeable pairs over linked parts. A worker remembers the latest merged ones.

Token ids are stored as one binary value per text: unsigned 32-bit integers,
little-endian, which training jobs can map without parsing.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from cumulus.llm.text_arrays import FACTOR, code_points, mixed, slices, span_hashes, text_bytes

OTHER, LETTER, NUMBER, SPACE = range(4)
SLICE_BYTES = 1 << 20
#: Merged pre-tokens that a worker remembers before it starts anew.
REMEMBERED = 400_000
_remembered: dict[int, dict[int, tuple[int, ...]]] = {}


def character_runs() -> tuple[np.ndarray, np.ndarray]:
    """The character class of all code points, as values and lengths of runs."""
    table = np.zeros(0x110000, np.uint8)
    characters = "".join(map(chr, range(0x110000)))
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\p{White_Space}+")):
        for m in regex.finditer(pattern, characters):
            table[m.start() : m.end()] = kind
    at = np.flatnonzero(np.diff(table, prepend=255))
    return table[at], np.diff(at, append=len(table))


def token_starts(points: np.ndarray, bounds: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """Where pre-tokens begin.

    A pre-token is a contraction such as 's, or a run of letters, of numbers or of other visible
    characters, each with the space in front of it, or white space that is left over.
    """
    n = len(points)
    kind = kinds[points]
    new_text = np.zeros(n + 1, bool)
    new_text[bounds] = True
    changes = np.ones(n, bool)
    changes[1:] = (kind[1:] != kind[:-1]) | new_text[1:n]
    space = kind == SPACE
    after_blank = np.zeros(n, bool)
    after_blank[1:] = (points[:-1] == 32) & ~new_text[1:n]
    starts = changes & (space | ~after_blank)
    last_space = space[:-1] & ~space[1:] & ~new_text[1:n]
    starts[:-1] |= last_space

    quote = np.flatnonzero(starts[:-1] & (points[:-1] == ord("'")) & (kind[1:] == LETTER) & ~new_text[1:n])
    one, two = points[quote + 1], np.where(new_text[quote + 2], 0, points[np.minimum(quote + 2, n - 1)])
    size = np.isin(one, list(map(ord, "stmd"))) + 2 * np.isin(one.astype(np.uint64) << np.uint64(32) | two, [ord(a) << 32 | ord(b) for a, b in ("re", "ve", "ll")])
    quote, size = quote[size > 0], size[size > 0]
    starts[quote + 1] = False
    end = quote + 1 + size
    end = end[end < n]
    starts[end] |= kind[end] == LETTER
    return np.flatnonzero(starts)


class PerfectHash:
    """Minimal perfect hash: as many slots as keys. A bucket of keys is moved until all its slots are free."""

    KEYS_PER_BUCKET = 4

    def __init__(self, keys: np.ndarray):
        n = len(keys)
        self.shift = np.zeros(n // self.KEYS_PER_BUCKET + 1, np.uint64)
        self.slots = np.zeros(n, np.int64)
        taken = np.zeros(n, bool)
        bucket = (keys >> np.uint64(32)) % np.uint64(len(self.shift))
        order = np.argsort(bucket, kind="stable")
        groups = np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1)
        for group in sorted(groups, key=len, reverse=True):
            tried, tries = 0, np.arange(64, dtype=np.uint64)
            while True:
                at = np.sort(self._slot(keys[group][None, :], tries[:, None] + np.uint64(tried)), axis=1)
                free = ~taken[at].any(axis=1) & (np.diff(at, axis=1) > 0).all(axis=1)
                if free.any():
                    break
                tried, tries = tried + len(tries), np.arange(min(2 * len(tries), 1 << 16), dtype=np.uint64)
            self.shift[bucket[group[0]]] = found = np.uint64(tried + int(np.argmax(free)))
            at = self._slot(keys[group], np.full(1, found))
            taken[at], self.slots[at] = True, group
        self.keys = keys[self.slots]

    def _slot(self, keys, shift):
        return (mixed(keys + (shift + np.uint64(1)) * FACTOR) % np.uint64(len(self.slots))).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key, -1 for keys that are not in the table."""
        at = self._slot(keys, self.shift[(keys >> np.uint64(32)) % np.uint64(len(self.shift))])
        return np.where(self.keys[at] == keys, self.slots[at], -1)


def merge(piece: bytes, ranks: dict[bytes, int]) -> tuple[int, ...]:
    """Token ids of one pre-token: the pair of neighbours with the lowest rank merges first."""
    n = len(piece)
    after, before = [*range(1, n + 1), -1], [*range(-1, n)]
    heap = [(rank, i, i + 2) for i in range(n - 1) if (rank := ranks.get(piece[i : i + 2])) is not None]
    heapq.heapify(heap)
    while heap:
        _, left, end = heapq.heappop(heap)
        middle = after[left]
        if middle < 0 or middle == n or after[middle] != end:
            continue  # one of the two parts has changed since
        after[left], after[middle], before[end] = end, -1, left
        if end < n and (rank := ranks.get(piece[left : after[end]])) is not None:
            heapq.heappush(heap, (rank, left, after[end]))
        if left and (rank := ranks.get(piece[before[left] : end])) is not None:
            heapq.heappush(heap, (rank, before[left], end))
    ids, at = [], 0
    while at < n:
        ids.append(ranks[piece[at : after[at]]])
        at = after[at]
    return tuple(ids)


def spread(counts: np.ndarray, values: np.ndarray) -> np.ndarray:
    """For each value, that many numbers from it upwards."""
    ends = np.cumsum(counts)
    return np.repeat(values - ends + counts, counts) + np.arange(ends[-1] if len(ends) else 0)


class Codec:
    """Encodes and decodes slices of texts. Its arrays travel to the tasks; no task opens a file."""

    remembered = REMEMBERED

    def __init__(self, rank_file: str):
        with open(rank_file, "rb") as lines:
            tokens = dict(map(bytes.split, lines))
        order = sorted(tokens, key=lambda t: int(tokens[t]))
        if [int(tokens[t]) for t in order] != list(range(len(order))):
            raise ValueError(f"{rank_file}: ranks must run from 0 without gaps")
        entries = list(map(base64.b64decode, order))
        self.data = np.frombuffer(b"".join(entries), np.uint8)
        self.bounds = np.concatenate([[0], np.cumsum([len(t) for t in entries])])
        hashes = span_hashes(self.data, self.bounds[:-1], self.bounds[1:])
        self.table, self.name = PerfectHash(hashes), int(np.bitwise_xor.reduce(hashes))
        self.character_runs = character_runs()
        self._ready()

    def _ready(self) -> None:
        self.kinds = np.repeat(*self.character_runs)
        data, bounds = self.data.tobytes(), self.bounds.tolist()
        self.ranks = {data[a:b]: i for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True))}

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in ("kinds", "ranks")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._ready()

    def __len__(self) -> int:
        return len(self.ranks)

    def merged(self, piece: bytes) -> tuple[int, ...]:
        """Token ids of a pre-token that the vocabulary does not hold as a whole."""
        return merge(piece, self.ranks)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts, and where each text's ids begin and end."""
        data, bounds = text_bytes(texts)
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
        points, text_at = code_points(data, bounds)
        starts = token_starts(points, text_at, self.kinds)
        start = np.flatnonzero((data & 0xC0) != 0x80)[starts]
        end = np.append(start[1:], len(data))
        hashes = span_hashes(data, start, end)
        found = self.table.find(hashes)
        missing = np.flatnonzero(found < 0)

        known = _remembered.setdefault(self.name, {})
        if len(known) > self.remembered:
            known.clear()
        keys, example, back = np.unique(hashes[missing], return_index=True, return_inverse=True)
        example, raw, merged = missing[example], data.tobytes(), []
        for key, a, b in zip(keys.tolist(), start[example].tolist(), end[example].tolist(), strict=True):
            ids = known.get(key)
            if ids is None:
                ids = known[key] = self.merged(raw[a:b])
            merged.append(ids)
        sizes = np.fromiter(map(len, merged), np.int64, len(merged))
        flat = np.fromiter((i for ids in merged for i in ids), np.uint32, int(sizes.sum()))

        counts = np.ones(len(found), np.int64)
        counts[missing] = sizes[back]
        at = np.concatenate([[0], np.cumsum(counts)])
        out = np.empty(at[-1], np.uint32)
        out[at[:-1][found >= 0]] = found[found >= 0]
        out[spread(counts[missing], at[missing])] = flat[spread(counts[missing], (np.cumsum(sizes) - sizes)[back])]
        return out, at[np.searchsorted(starts, text_at)]

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bytes of the tokens, and where each token's bytes begin and end."""
        sizes = np.diff(self.bounds)[ids]
        return self.data[spread(sizes, self.bounds[ids])], np.concatenate([[0], np.cumsum(sizes)])


def binary_column(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """One binary value for each pair of neighbouring bounds."""
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data))]).cast(pa.binary())


def _with_column(source: str, name: str, limit: int, make):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, source, limit):
            yield pa.record_batch({c: batch.column(c) for c in batch.schema.names if c != name} | {name: make(batch.column(source))})

    return run


def _schema(frame: DataFrame, name: str) -> T.StructType:
    return T.StructType([*frame.drop(name).schema.fields, T.StructField(name, T.BinaryType())])


def encode(docs: DataFrame, codec: Codec) -> DataFrame:
    """Documents with ``tokens``, the ids of ``text`` as little-endian unsigned 32-bit integers.

    Null and empty texts have no tokens. All columns stay; one that is called ``tokens`` is replaced.
    """

    def tokens(texts: pa.Array) -> pa.Array:
        ids, bounds = codec.encode(texts)
        return binary_column(ids.astype("<u4").view(np.uint8), 4 * bounds)

    return docs.mapInArrow(_with_column("text", "tokens", SLICE_BYTES, tokens), _schema(docs, "tokens"))


def decode(frame: DataFrame, codec: Codec) -> DataFrame:
    """Rows with ``decoded``, the bytes that the ids in ``tokens`` stand for; null tokens give no bytes.

    All columns stay; one that is called ``decoded`` is replaced.
    """

    def decoded(tokens: pa.Array) -> pa.Array:
        tokens = tokens.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = tokens.buffers()
        bounds = np.frombuffer(offsets, np.int64)[tokens.offset : tokens.offset + len(tokens) + 1]
        ids = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]].view("<u4") if data else np.zeros(0, np.uint32)
        found, at = codec.decode(ids)
        return binary_column(found, at[(bounds - bounds[0]) // 4])

    return frame.mapInArrow(_with_column("tokens", "decoded", 2 * SLICE_BYTES, decoded), _schema(frame, "decoded"))
