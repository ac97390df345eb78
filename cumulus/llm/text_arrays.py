"""Text columns as numpy arrays: words, their places and 64-bit hashes.

Tasks of the operators call these helpers on slices of Arrow batches. Each
slice holds a bounded number of text bytes (one longer text makes a slice of
its own), so memory does not depend on how many rows a batch has.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20
#: Bytes hashed at once.
SEGMENT_BYTES = 1 << 20
FACTOR = np.uint64(0x9E3779B97F4A7C15)

_bytes = np.arange(256)
LOWER = np.where((_bytes >= ord("A")) & (_bytes <= ord("Z")), _bytes + 32, _bytes).astype(np.uint8)
#: Words end at ASCII white space.
BETWEEN_SPACES = ~np.isin(_bytes, list(b" \t\n\v\f\r"))
#: Words are ASCII letters and digits, and everything beyond ASCII.
LETTERS_AND_DIGITS = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all of their bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xFF51AFD7ED558CCD)
    return h ^ (h >> np.uint64(32))


#: One random value for each byte.
BYTE_VALUES = mixed((np.arange(256, dtype=np.uint64) + np.uint64(1)) * FACTOR)
_powers: dict[str, np.ndarray] = {}


def _powers_of_factor(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The factor's powers 0 to n, and those of its inverse modulo 2**64."""
    if len(_powers.get("up", ())) <= n:
        n = max(n, SEGMENT_BYTES)
        for name, base in (("up", int(FACTOR)), ("down", pow(int(FACTOR), -1, 1 << 64))):
            steps = np.full(n + 1, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps)
    return _powers["up"], _powers["down"]


def slices(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches where the texts of a column pass a number of bytes."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        total, start = np.cumsum(sizes, dtype=np.int64), 0
        while start < batch.num_rows:
            before = total[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(total, before + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and where each begins and ends; null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    found = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]] if data else np.zeros(0, np.uint8)
    return found, bounds - bounds[0]


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes; spans ascend and do not overlap."""
    out = np.empty(len(start), np.uint64)
    i = 0
    while i < len(start):
        j = max(i + 1, int(np.searchsorted(end, start[i] + SEGMENT_BYTES, side="right")))
        base, size = start[i], int(end[j - 1] - start[i])
        up, down = _powers_of_factor(size)
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(BYTE_VALUES[data[base : base + size]] * up[:size], out=sums[1:])
        out[i:j] = (sums[end[i:j] - base] - sums[start[i:j] - base]) * down[start[i:j] - base]
        i = j
    return mixed(out + (end - start).astype(np.uint64))


@dataclass
class Words:
    """Words of some texts. ``first[i]:first[i + 1]`` are the words of text i."""

    data: np.ndarray
    bounds: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    hash: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def owner(self) -> np.ndarray:
        """The text of each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def runs(inside: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where unbroken runs of true values begin and end; a text's end also ends a run."""
    opened, closed = inside.copy(), inside.copy()
    opened[1:] &= ~inside[:-1]
    closed[:-1] &= ~inside[1:]
    filled = bounds[1:] > bounds[:-1]
    for mask, at in ((opened, bounds[:-1][filled]), (closed, bounds[1:][filled] - 1)):
        mask[at] = inside[at]
    return np.flatnonzero(opened), np.flatnonzero(closed) + 1


def split_words(texts: pa.Array, word_bytes: np.ndarray = BETWEEN_SPACES, lower: bool = True) -> Words:
    """Words are unbroken runs of ``word_bytes``; ``lower`` folds A to Z."""
    data, bounds = text_bytes(texts)
    data = LOWER[data] if lower else data
    start, end = runs(word_bytes[data], bounds)
    return Words(data, bounds, start, end, np.searchsorted(start, bounds), span_hashes(data, start, end))


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text of every run of ``size`` words; a shorter text is one run."""
    h, n = words.hash, len(words.hash)
    whole = max(0, n - size + 1)
    run = np.zeros(whole, np.uint64)
    for j in range(size):
        run = run * FACTOR + h[j : whole + j]
    owner = words.owner
    kept = owner[:whole] == owner[n - whole :] if whole else np.zeros(0, bool)
    found, texts = [run[kept]], [owner[:whole][kept]]
    for count in range(1, size):
        short = np.flatnonzero(words.counts == count)
        run = np.full(len(short), count, np.uint64)
        for j in range(count):
            run = run * FACTOR + h[words.first[short] + j]
        found.append(run)
        texts.append(short)
    return mixed(np.concatenate(found)), np.concatenate(texts)


def code_points(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unicode code points of UTF-8 bytes, with each text's bounds in code points."""
    points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    leading = np.zeros(len(data) + 1, np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=leading[1:])
    return points, leading[bounds]
