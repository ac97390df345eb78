"""Passages that repeat across documents, removed everywhere but where they come first.

Texts are cut into sentences, which end with their sign or their line. Where no
sentence ends for a few words, the word with the smallest hash begins a new part,
so that a passage has the same parts wherever it stands. Every run of several
consecutive parts is hashed, runs meet in one aggregation, and the parts in a
later occurrence of a repeated run go.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cumulus.llm.columns import free_name
from cumulus.llm.membership_filter import may_hold, membership_filter
from cumulus.llm.storage import stored
from cumulus.llm.text_arrays import FACTOR, Words, mixed, slices, split_words

#: Runs of fewer words are too common to be one passage.
MIN_WORDS = 12
#: Parts have fewer words. Passages of ``MIN_WORDS + 2 * NEIGHBOURS`` words are surely found.
NEIGHBOURS = 9

_line_end = np.isin(np.arange(256), list(b"\n"))
_sentence_end = np.isin(np.arange(256), list(b".!?"))


def lowest(values: np.ndarray) -> np.ndarray:
    """Which values are the smallest of some ``NEIGHBOURS - 1`` in a row; beyond both ends all are 0."""
    size = NEIGHBOURS - 1
    beyond, n = np.zeros(size - 1, np.uint64), len(values)
    padded = np.concatenate([beyond, values, beyond])
    least = padded[: n + size - 1].copy()
    for j in range(1, size):
        np.minimum(least, padded[j : j + len(least)], out=least)
    most = least[:n].copy()
    for j in range(1, size):
        np.maximum(most, least[j : j + n], out=most)
    return values == most


def part_starts(words: Words) -> np.ndarray:
    """The words that begin a part. Sentences come first; only where none begins for a few words do hashes decide."""
    opens = np.ones(len(words.hash), bool)
    breaks = np.concatenate([[0], np.cumsum(_line_end[words.data])])
    opens[1:] = (breaks[words.start[1:]] > breaks[words.end[:-1]]) | _sentence_end[words.data[words.end[:-1] - 1]]
    opens[words.first[:-1][words.counts > 0]] = True
    return np.flatnonzero(lowest(np.where(opens, np.uint64(0), mixed(words.hash) | np.uint64(1))))


def spans(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first word and size of the runs of parts: from each part on, and back from each, until they have enough words."""
    starts, n = part_starts(words), len(words.hash)
    edges = np.append(starts, n)
    ahead = np.searchsorted(edges, starts + MIN_WORDS)
    back = np.searchsorted(edges, edges[1:] - MIN_WORDS, side="right") - 1
    onward = np.flatnonzero(ahead < len(edges))
    # Most runs back are also runs on from their first part.
    other = np.flatnonzero((back >= 0) & (ahead[np.maximum(back, 0)] != np.arange(1, len(edges))))
    first, last = np.concatenate([starts[onward], starts[back[other]]]), np.concatenate([edges[ahead[onward]], edges[other + 1]])
    inside = words.owner[first] == words.owner[last - 1] if len(first) else np.zeros(0, bool)
    first, size = first[inside], (last - first)[inside]
    run = size.astype(np.uint64)
    for j in range(int(size.max(initial=0))):
        more = j < size
        run[more] = run[more] * FACTOR + words.hash[first[more] + j]
    return mixed(run).view(np.int64), first, size


def _spans(bits: np.ndarray | None):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = split_words(batch.column("text"))
            found, at, size = spans(words)
            if bits is not None:
                kept = may_hold(bits, found)
                found, at, size = found[kept], at[kept], size[kept]
            text = np.searchsorted(words.first, at, side="right") - 1
            place = at - words.first[text]
            rows = batch.select(["doc_id", "digest"]).take(pa.array(text))
            yield pa.record_batch({"span": pa.array(found), "doc_id": rows.column("doc_id"), "digest": rows.column("digest"), "place": pa.array(place, pa.int32()), "size": pa.array(size, pa.int32())})

    return run


def _remove(places: str, names: tuple[str, str]):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts, lists = batch.column("text"), batch.column(places)
            words = split_words(texts, lower=False)
            owner = np.repeat(np.arange(len(texts)), lists.value_lengths().fill_null(0).to_numpy())
            place, size = (lists.flatten().field(c).to_numpy() for c in ("place", "size"))
            at = words.first[owner] + place
            edge = np.zeros(len(words.hash) + 1, np.int64)
            np.add.at(edge, at, 1)
            np.add.at(edge, at + size, -1)
            gone = np.cumsum(edge[:-1]) > 0
            # A word reaches to the next one, white space included.
            ends = np.append(words.start[1:], len(words.data))[: len(gone)]
            last = words.first[1:][words.counts > 0] - 1
            ends[last] = words.bounds[1:][words.counts > 0]
            edge = np.zeros(len(words.data) + 1, np.int64)
            np.add.at(edge, words.start[gone], 1)
            np.add.at(edge, ends[gone], -1)
            kept = np.cumsum(edge[:-1]) == 0
            at = np.concatenate([[0], np.cumsum(kept)])[words.bounds]
            clean = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(at.astype(np.int64)), pa.py_buffer(words.data[kept])).cast(pa.string())
            lost = np.diff(np.concatenate([[0], np.cumsum(gone)])[words.first])
            new = {names[0]: pa.compute.if_else(pa.array(lost > 0), clean, texts.cast(pa.string())), names[1]: pa.array(lost, pa.int64())}
            yield pa.record_batch({c: batch.column(c) for c in batch.schema.names if c != places} | new)

    return run


def without_repeated_spans(docs: DataFrame) -> DataFrame:
    """Documents with ``clean_text``, which lacks repeated passages, and ``n_removed_words``.

    ``docs`` needs an integer ``doc_id`` and ``text``. The first of several occurrences, by id, then by the
    text's hash, then by place, stays. Of a later one, only whole parts go: fewer than ``NEIGHBOURS`` words can stay at
    either end, where it does not begin or end with a sentence. Rows with equal ids and texts are one document and get the same
    result. Null and empty texts stay as they are, and null ids come first. All columns of ``docs`` stay;
    those called as the new ones are replaced.
    """
    docs = docs.drop("clean_text", "n_removed_words")
    keys = docs.select("doc_id", "text", F.xxhash64("text").alias("digest"))
    kind = T.StructType([T.StructField("span", T.LongType()), keys.schema["doc_id"], T.StructField("digest", T.LongType()), T.StructField("place", T.IntegerType()), T.StructField("size", T.IntegerType())])
    where = F.struct("doc_id", "digest", "place")
    repeated = stored(
        keys.mapInArrow(_spans(None), kind).groupBy("span").agg(F.min(where).alias("first"), F.max(where).alias("last")).where("first != last").select("span", "first")
    )
    covered = (
        keys.mapInArrow(_spans(membership_filter(repeated, "span")), kind)
        .join(repeated, "span")
        .where(where != F.col("first"))
        .groupBy("doc_id", "digest")
        .agg(F.collect_set(F.struct("place", "size")).alias("places"))
    )
    digest, places = free_name(docs, "digest"), free_name(docs, "places")
    covered = covered.select(F.col("doc_id").alias("covered_id"), F.col("digest").alias("covered_digest"), F.col("places").alias(places))
    keyed = docs.withColumn(digest, F.xxhash64("text"))
    joined = keyed.join(covered, keyed["doc_id"].eqNullSafe(covered["covered_id"]) & (keyed[digest] == covered["covered_digest"]), "left").select(*docs.columns, places)
    schema = T.StructType([*docs.schema.fields, T.StructField("clean_text", T.StringType()), T.StructField("n_removed_words", T.LongType())])
    return joined.mapInArrow(_remove(places, ("clean_text", "n_removed_words")), schema)
