"""Hashed character n-grams of texts, counted or weighed without building them as strings."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from cumulus.llm.text_arrays import FACTOR, code_points, mixed, text_bytes

#: Lower case of each character of the first planes' alphabets that has one of a single character.
LOWER_CASE = np.array([ord(c.lower()) if len(c.lower()) == 1 else ord(c) for c in map(chr, range(0x600))], np.uint32)


def lowered_points(texts: pa.Array, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all texts, each text between two line feeds."""
    points, bounds = code_points(*text_bytes(texts))
    n = np.arange(len(bounds))
    points = np.insert(points, np.concatenate([bounds[:-1], bounds[1:]]), 10) if len(texts) else points
    if lower:
        small = points < len(LOWER_CASE)
        points = np.where(small, LOWER_CASE[np.where(small, points, 0)], points)
    return points, bounds + 2 * n


def grams(points: np.ndarray, size: int, buckets: int) -> np.ndarray:
    """The bucket of the n-gram that starts at each code point; the last ones of a text reach beyond it."""
    n = max(0, len(points) - size + 1)
    run = np.full(n, size, np.uint64)
    for j in range(size):
        run = run * FACTOR + points[j : n + j]
    return (mixed(run) & np.uint64(buckets - 1)).astype(np.int32)


def text_grams(texts: pa.Array, sizes: tuple[int, ...], buckets: int, lower: bool = True) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each size, the buckets of all n-grams and each text's first and last bounds (a row of two)."""
    points, bounds = lowered_points(texts, lower)
    out = []
    for size in sizes:
        found = grams(points, size, buckets)
        last = np.maximum(bounds[1:] - size + 1, bounds[:-1])
        out.append((found, np.minimum(np.stack([bounds[:-1], last]), len(found))))
    return out


def mean_weights(texts: pa.Array, weights: np.ndarray, sizes: tuple[int, ...], lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Each text's sum of the weights of its n-grams, and how many there are."""
    total, count = np.zeros(len(texts)), np.zeros(len(texts), np.int64)
    for found, (first, last) in text_grams(texts, sizes, len(weights), lower):
        sums = np.concatenate([[0.0], np.cumsum(weights[found], dtype=np.float64)])
        total += sums[last] - sums[first]
        count += last - first
    return total, count
