"""Verbatim passages of test items inside training documents.

Each task builds suffix arrays over shards of the documents it reads: word
positions in the order of the words that follow them. Every suffix of every
test item is then looked up by binary search. Only positions that can start a
match enter an array: their first words must be words of the items in an order
that the items have. Nothing is shuffled; the items travel to the tasks in
blocks of bounded size, and each block adds its matches to those before it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cumulus.llm.columns import free_name, with_free_names
from cumulus.llm.text_arrays import LETTERS_AND_DIGITS, slices, split_words

WINDOW_WORDS = 10
#: Text of the items that one pass over the documents looks for.
BLOCK_BYTES = 32 << 20
KEY_BITS = 63

MATCH = T.StructType(
    [
        T.StructField("item_id", T.StringType()),
        T.StructField("item_start", T.LongType()),
        T.StructField("doc_start", T.LongType()),
        T.StructField("n_words", T.LongType()),
    ]
)


@dataclass
class ItemWindows:
    """Windows of items as runs of word numbers, packed into integers that sort alike."""

    ids: np.ndarray
    vocabulary: np.ndarray
    bits: int
    low: np.ndarray
    high: np.ndarray
    length: np.ndarray
    item: np.ndarray
    start: np.ndarray

    @property
    def per_key(self) -> int:
        return KEY_BITS // self.bits


def packed(ids: np.ndarray, at: np.ndarray, bits: int, per_key: int, keys: int, length: np.ndarray, fill: int) -> np.ndarray:
    """A row of integers for each position: its next word numbers, ``fill`` beyond ``length``."""
    out = np.zeros((keys, len(at)), np.int64)
    for j in range(keys * per_key):
        where = np.minimum(at + j, len(ids) - 1)
        out[j // per_key] = out[j // per_key] << bits | np.where(j < length, ids[where], fill)
    return out


def item_windows(item_ids: list, texts: pa.Array, window: int = WINDOW_WORDS) -> ItemWindows:
    """Every run of ``window`` words of each item; an item of fewer words is one run."""
    words = split_words(texts, LETTERS_AND_DIGITS)
    vocabulary, numbers = np.unique(words.hash, return_inverse=True)
    bits = max(1, int(len(vocabulary) + 1).bit_length())
    owner, counts = words.owner, words.counts
    place = np.arange(len(owner)) - words.first[owner]
    at = np.flatnonzero((place + window <= counts[owner]) | (place == 0))
    length = np.minimum(counts[owner[at]], window)
    per_key = KEY_BITS // bits
    keys = -(-window // per_key)
    low, high = (packed(numbers + 1, at, bits, per_key, keys, length, fill) for fill in (0, (1 << bits) - 1)) if len(at) else (np.zeros((keys, 0), np.int64),) * 2
    return ItemWindows(np.array(item_ids, object), vocabulary, bits, low, high, length, owner[at], place[at])


def bisect(values: np.ndarray, wanted: np.ndarray, lo: np.ndarray, hi: np.ndarray, after: bool) -> np.ndarray:
    """Binary search of each wanted value between its own bounds."""
    lo, hi = lo.copy(), hi.copy()
    while (open_ := lo < hi).any():
        mid = (lo + hi) // 2
        seen = values[np.minimum(mid, len(values) - 1)]
        right = open_ & ((seen <= wanted) if after else (seen < wanted))
        lo = np.where(right, mid + 1, lo)
        hi = np.where(open_ & ~right, mid, hi)
    return lo


def known_numbers(hashes: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
    """Each word's number in the items' vocabulary, from 1; 0 for other words."""
    at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
    return np.where(vocabulary[at] == hashes, at + 1, 0)


def shard_matches(texts: pa.Array, items: ItemWindows) -> tuple[np.ndarray, ...]:
    """Number of words by text, then text, item, item start, text start and words of each longest match."""
    words = split_words(texts, LETTERS_AND_DIGITS)
    none = np.zeros(0, np.int64)
    if not len(words.hash) or not len(items.item):
        return words.counts, none, none, none, none, none
    keys, per_key = len(items.low), items.per_key
    # A zero after each text keeps a match from running into the next text.
    numbers = np.zeros(len(words.hash) + len(words.counts), np.int64)
    owner = words.owner
    place = np.arange(len(owner)) + owner
    numbers[place] = known_numbers(words.hash, items.vocabulary)

    at = place[numbers[place] > 0]
    first = packed(numbers, at, items.bits, per_key, 1, np.full(len(at), per_key), 0)[0]
    starts = np.unique(np.stack([items.low[0], items.high[0]]), axis=1)
    reach = np.maximum.accumulate(starts[1])
    near = np.searchsorted(starts[0], first, side="right") - 1
    at = at[(near >= 0) & (first <= reach[np.maximum(near, 0)])]
    if not len(at):
        return words.counts, none, none, none, none, none

    suffix = packed(numbers, at, items.bits, per_key, keys, np.full(len(at), keys * per_key), 0)
    order = np.lexsort(suffix[::-1])
    suffix, at = suffix[:, order], at[order]
    lo, hi = np.zeros(len(items.item), np.int64), np.full(len(items.item), len(at))
    for k in range(keys):
        lo, hi = bisect(suffix[k], items.low[k], lo, hi, False), bisect(suffix[k], items.high[k], lo, hi, True)
    found = np.maximum(hi - lo, 0)
    window = np.repeat(np.arange(len(found)), found)
    rank = np.arange(len(window)) - np.repeat(np.cumsum(found) - found, found) + lo[window]
    where = np.searchsorted(place, at[rank])
    text = owner[where]
    start = where - words.first[text]

    # Windows that follow each other in both texts belong to one longer match.
    item, item_start, length = items.item[window], items.start[window], items.length[window]
    order = np.lexsort((start, start - item_start, item, text))
    text, item, item_start, start, length = (x[order] for x in (text, item, item_start, start, length))
    new = np.ones(len(text), bool)
    new[1:] = (np.diff(text) != 0) | (np.diff(item) != 0) | (np.diff(start) != 1) | (np.diff(item_start) != 1)
    head = np.flatnonzero(new)
    tail = np.append(head[1:], len(text))[: len(head)] - 1
    return words.counts, text[head], item[head], item_start[head], start[head], start[tail] + length[tail] - start[head]


def _search(items: ItemWindows, text: str, matches: str, n_words: str):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("item_id", pa.string()), ("item_start", pa.int64()), ("doc_start", pa.int64()), ("n_words", pa.int64())]))
        for batch in slices(batches, text):
            counts, owner, item, *numbers = shard_matches(batch.column(text), items)
            found = pa.StructArray.from_arrays([pa.array(items.ids[item], pa.string()), *(pa.array(x, pa.int64()) for x in numbers)], fields=list(kind.value_type))
            lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(len(counts) + 1)), pa.int32()), found, type=kind)
            columns = {c: batch.column(c) for c in batch.schema.names if c not in (matches, n_words)}
            yield pa.record_batch(columns | {n_words: pa.array(counts, pa.int64()), matches: lists})

    return run


def find_matches(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Documents with ``doc_words`` and ``matches``, the longest verbatim matches with test items.

    ``docs`` needs a column ``text``, ``items`` the columns ``item_id`` and ``text``. Words are
    lower-cased ASCII letters and digits and all other characters beyond ASCII. A match has
    ``window`` words at least; an item of fewer words must occur whole. ``item_start`` and
    ``doc_start`` count words from 0. Repeated items give a match each; items with the same id
    count as parts of one item. A null or empty text has no words and no match, and a null item
    id is kept as null. All columns of ``docs`` stay; those called as the new ones are replaced.
    """
    docs = docs.drop("doc_words", "matches")
    part = free_name(items, "part")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // block_bytes
    parts = items.select(F.col("item_id").cast("string").alias("item_id"), "text", (F.abs(F.xxhash64("item_id", "text") % blocks)).alias(part))
    schema = T.StructType([*docs.schema.fields, T.StructField("doc_words", T.LongType()), T.StructField("matches", T.ArrayType(MATCH))])
    out, found = docs, None
    for k in range(blocks):
        block = parts.where(F.col(part) == k).orderBy("item_id", "text").toArrow()
        windows = item_windows(block["item_id"].to_pylist(), pa.concat_arrays([c.cast(pa.large_string()) for c in block["text"].chunks] or [pa.array([], pa.large_string())]), window)
        if found is not None:
            out = out.withColumnRenamed("matches", found)
            schema = T.StructType([*out.drop("doc_words").schema.fields, *schema.fields[-2:]])
        out = out.mapInArrow(_search(windows, "text", "matches", "doc_words"), schema)
        if found is not None:
            out = out.withColumn("matches", F.concat(found, "matches")).drop(found)
        found = free_name(out, "earlier_matches")
    return out


def covered_words(matches):
    """How many words of the document lie in at least one match."""
    spans = F.array_sort(F.transform(matches, lambda m: F.struct(m.doc_start.alias("a"), (m.doc_start + m.n_words).alias("b"))))
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("to"))
    return F.aggregate(
        spans,
        start,
        lambda s, m: F.struct((s.n + F.greatest(F.lit(0), m.b - F.greatest(s.to, m.a))).alias("n"), F.greatest(s.to, m.b).alias("to")),
        lambda s: s.n,
    )


def without_matches(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """The documents that share no passage of ``window`` words, and no whole shorter item, with the items."""
    clean = lambda rows: find_matches(rows, items, window).where(F.size("matches") == 0)
    return with_free_names(docs, ("doc_words", "matches"), clean).select(*docs.columns)
