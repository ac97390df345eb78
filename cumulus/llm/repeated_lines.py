"""Removal of lines that several documents share.

Every line is known by two hashes of 64 bits. The shared ones go into an index of
small shards: a minimal perfect hash gives each of n lines one of n places, where
arrays hold a fingerprint, the number of documents and the document that keeps
the line. The lines of the documents are dealt to the shards and looked up there,
so no line meets another one in a join.

Lines of very many documents would gather in one shard's task. They are few,
however large the input is: those of more than one in ``COMMON_SHARE`` documents
are no more than ``COMMON_SHARE`` times the mean number of lines of a document.
Their shard travels to all tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cumulus.llm.columns import free_name
from cumulus.llm.line_rules import line_spans
from cumulus.llm.storage import stored
from cumulus.llm.text_arrays import BETWEEN_SPACES, FACTOR, LOWER, mixed, slices, span_hashes, text_bytes

MIN_CHARACTERS = 20
MIN_DOCUMENTS = 3
COMMON_SHARE = 4096
#: Lines of documents that are looked up in one shard, on average.
SHARD_LINES = 1 << 15
#: Bits for each key that a level of the perfect hash has left to place.
ROOM = 2
NO_ID = -(2**63)


@dataclass
class Shard:
    """Shared lines behind a minimal perfect hash.

    On each level, keys that have a bit to themselves are placed there and the others go on to the next one.
    The number of set bits before a key's own is its place.
    """

    sizes: np.ndarray
    bits: np.ndarray
    fingerprint: np.ndarray
    documents: np.ndarray
    keeper: np.ndarray

    @classmethod
    def of(cls, key: np.ndarray, check: np.ndarray, documents: np.ndarray, keeper: np.ndarray) -> "Shard":
        left, levels, order = np.arange(len(key)), [], []
        while len(left):
            size = ROOM * len(left) + 1
            at = cls._bit(key[left], check[left], len(levels), size)
            alone = np.bincount(at, minlength=size) == 1
            placed = alone[at]
            order.append(left[placed][np.argsort(at[placed])])
            levels.append(alone)
            left = left[~placed]
        row = np.concatenate([np.zeros(0, np.int64), *order])
        bits = np.packbits(np.concatenate([np.zeros(0, bool), *levels]))
        return cls(np.array([len(x) for x in levels], np.int64), bits, check[row], documents[row], keeper[row])

    @staticmethod
    def _bit(key: np.ndarray, check: np.ndarray, level: int, size: int) -> np.ndarray:
        # The second hash parts keys that share the first one.
        seed = np.full(1, level + 1, np.uint64) * FACTOR
        return (mixed(key.view(np.uint64) + mixed(check.view(np.uint64) + seed)) % np.uint64(size)).astype(np.int64)

    def find(self, key: np.ndarray, check: np.ndarray) -> np.ndarray:
        """The place of each line, -1 for lines that the shard does not hold."""
        found, left, first = np.full(len(key), -1), np.arange(len(key)), 0
        bits = np.unpackbits(self.bits).astype(bool)
        before = np.cumsum(bits) - bits
        for level, size in enumerate(self.sizes.tolist()):
            at = first + self._bit(key[left], check[left], level, size)
            found[left[bits[at]]] = before[at[bits[at]]]
            left, first = left[~bits[at]], first + size
        known = found >= 0
        known[known] = self.fingerprint[found[known]] == check[known]
        return np.where(known, found, -1)

    def loses(self, key: np.ndarray, check: np.ndarray, document: np.ndarray) -> np.ndarray:
        """Which lines the shard takes from their documents."""
        at = self.find(key, check)
        out = at >= 0
        out[out] = self.keeper[at[out]] != document[out]
        return out


ARRAYS = ("sizes", "bits", "fingerprint", "documents", "keeper")
LINES = ["key", "check", "document"]


def line_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First line of each text, and for each line its two hashes and its length in code points.

    White space at both ends and the case of A to Z do not count.
    """
    data, bounds = text_bytes(texts)
    start, end, first = line_spans(data, bounds)
    shown = np.flatnonzero(BETWEEN_SPACES[data])
    low, high = np.searchsorted(shown, start), np.searchsorted(shown, end)
    full = high > low
    edges = np.append(shown, len(data))
    start, end = np.where(full, edges[low], start), np.where(full, edges[high - 1] + 1, start)
    leading = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    lowered = LOWER[data]
    key, check = (span_hashes(x, start, end).view(np.int64) for x in (lowered, ~lowered))
    return first, key, check, leading[end] - leading[start]


def _long_lines(batches: Iterable[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """Each document's different lines of at least so many characters."""
    for batch in slices(batches):
        first, key, check, size = line_keys(batch.column("text"))
        row = np.repeat(np.arange(batch.num_rows), np.diff(first))
        found = np.unique(np.stack([row, key, check], 1)[size >= least], axis=0)
        document = batch.column("document").to_numpy()[found[:, 0]]
        yield pa.record_batch([pa.array(found[:, 1]), pa.array(found[:, 2]), pa.array(document)], LINES)


def _shard(table: pa.Table) -> Shard:
    return Shard.of(*(table[c].to_numpy() for c in ("key", "check", "documents", "keeper")))


def _shard_row(table: pa.Table) -> pa.Table:
    shard = _shard(table)
    return pa.table({"shard": table["shard"][:1]} | {c: [getattr(shard, c).tobytes()] for c in ARRAYS})


def _looked_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines that a document loses. Rows are sorted by shard, and its arrays come before the lines dealt to it."""
    shard = Shard.of(*np.zeros((4, 0), np.int64))
    for batch in batches:
        arrays = np.flatnonzero(batch.column("bits").is_valid())
        key, check, document = (batch.column(c).fill_null(0).to_numpy() for c in LINES)
        # Lines of a shard without arrays meet those of another one, whose fingerprints they do not have.
        for start, end in zip([0, *(arrays + 1)], [*arrays, batch.num_rows], strict=True):
            if start:
                row = {c: batch.column(c)[int(start) - 1].as_py() for c in ARRAYS}
                shard = Shard(*(np.frombuffer(row[c], np.uint8 if c == "bits" else np.int64) for c in ARRAYS))
            part = slice(start, end)
            lost = shard.loses(key[part], check[part], document[part])
            yield pa.record_batch([pa.array(x[part][lost]) for x in (key, check, document)], LINES)


def _marks(row: np.ndarray, key: np.ndarray, check: np.ndarray) -> np.ndarray:
    """One number for a line of a row."""
    return mixed(key.view(np.uint64) + mixed(check.view(np.uint64) + mixed(row.astype(np.uint64) * FACTOR)))


def _kept_texts(batch: pa.RecordBatch, document: str, lost: str, common: Shard, least: int) -> list[pa.Array]:
    """Number of lines, of dropped lines, and the text without those."""
    texts, rows = batch.column("text"), np.arange(batch.num_rows)
    first, key, check, size = line_keys(texts)
    counts = np.diff(first)
    row, long = np.repeat(rows, counts), size >= least
    dropped = np.zeros(len(key), bool)
    dropped[long] = common.loses(key[long], check[long], batch.column(document).to_numpy()[row[long]])
    found = batch.column(lost)
    of_row = np.repeat(rows, found.value_lengths().fill_null(0).to_numpy())
    own = [found.flatten().field(c).to_numpy() for c in ("key", "check")]
    dropped |= long & np.isin(_marks(row, key, check), _marks(of_row, *own))
    n_dropped = np.bincount(row[dropped], minlength=len(rows))
    kept = texts.to_pylist()
    for i in np.flatnonzero(n_dropped).tolist():
        gone = dropped[first[i] : first[i + 1]].tolist()
        kept[i] = "\n".join(line for line, g in zip(kept[i].split("\n"), gone, strict=True) if not g)
    return [pa.array(counts), pa.array(n_dropped), pa.array(kept, pa.string())]


def drop_shared_lines(docs: DataFrame, min_characters: int = MIN_CHARACTERS, min_documents: int = MIN_DOCUMENTS,
                      common_share: int = COMMON_SHARE) -> DataFrame:
    """Documents with ``kept_text``, their lines but for those that a document with a larger id has too.

    ``docs`` needs ``text`` and an integer ``doc_id``. Lines are compared without white space at their ends and
    without the case of A to Z. Those of at least ``min_characters`` code points that at least ``min_documents``
    documents have stay only in the one with the largest ``doc_id``, with all their repeats there. Every row is a
    document; rows that share the largest id all keep the line. A null id counts as the smallest one. ``n_lines``
    counts the lines before, ``n_dropped`` those that go; null and empty texts have one empty line and stay as
    they are. Other columns stay; those called as the three new ones are replaced.
    """
    new = {"n_lines": T.LongType(), "n_dropped": T.LongType(), "kept_text": T.StringType()}
    docs = docs.drop(*new)
    document, lost = free_name(docs, "document"), free_name(docs, "lost")
    numbered = docs.withColumn(document, F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)))

    line = "key long, check long, document long"
    texts = numbered.select(F.col(document).alias("document"), "text")
    lines = stored(texts.mapInArrow(lambda batches: _long_lines(batches, min_characters), line))
    shared = lines.groupBy("key", "check").agg(F.count("*").alias("documents"), F.max("document").alias("keeper"))
    shared = stored(shared.where(F.col("documents") >= min_documents))

    most = F.col("documents") > docs.count() // common_share
    common = _shard(shared.where(most).toArrow())
    shard = F.pmod("key", F.lit(lines.count() // SHARD_LINES + 1)).alias("shard")
    arrays = "sizes binary, bits binary, fingerprint binary, documents binary, keeper binary"
    index = shared.where(~most).withColumn("shard", shard).groupBy("shard").applyInArrow(_shard_row, f"shard long, {arrays}")

    def uncommon(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(common.find(*(batch.column(c).to_numpy() for c in LINES[:2])) < 0))

    dealt = index.unionByName(lines.mapInArrow(uncommon, line).select(shard, *LINES), allowMissingColumns=True)
    dealt = dealt.repartition("shard").sortWithinPartitions("shard", F.col("bits").isNull())
    found = dealt.mapInArrow(_looked_up, line).groupBy(F.col("document").alias(document)).agg(F.collect_list(F.struct("key", "check")).alias(lost))

    kept = docs.schema.fields

    def without(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            own = [batch.column(f.name) for f in kept]
            yield pa.record_batch(own + _kept_texts(batch, document, lost, common, min_characters), [f.name for f in kept] + list(new))

    return numbered.join(found, document, "left").mapInArrow(without, T.StructType([*kept, *(T.StructField(*f) for f in new.items())]))
