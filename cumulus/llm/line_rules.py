"""Quality rules for web text: boilerplate lines of a host, repetition and length.

A line that many documents of one host share is boilerplate. Such lines are
removed, and a document that loses most of its words with them is rejected.
Lines are compared by a hash of their lower-cased words. Copies of a text count
once, so being copied makes no line boilerplate.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cumulus.llm.columns import free_name
from cumulus.llm.text_arrays import FACTOR, LOWER, mixed, slices, span_hashes, split_words

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
#: A line is boilerplate in more than this many different documents of its host.
HOST_DOCUMENTS = 5
#: Tasks that share the documents with one line.
SPREAD = 32
#: Share of its words that a document must keep.
WORDS_LEFT = 0.3
MIN_WORDS = 50
MAX_REPEATED_SHARE = 0.5
WINDOW = 3

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
LINES = T.ArrayType(T.StructType([T.StructField("hash", T.LongType()), T.StructField("n_words", T.IntegerType())]))


def line_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begin and end of every line, and the first line of each text."""
    breaks = np.flatnonzero(data == 10)
    start = np.sort(np.concatenate([bounds[:-1], breaks + 1]))
    end = np.sort(np.concatenate([breaks, bounds[1:]]))
    return start, end, np.arange(len(bounds)) + np.searchsorted(breaks, bounds)


def repeated(values: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which values occur more than once for their owner, and which of them follow an equal one."""
    _, first, back, n = np.unique(mixed(values ^ mixed(owner.astype(np.uint64) + FACTOR)), return_index=True, return_inverse=True, return_counts=True)
    later = np.ones(len(values), bool)
    later[first] = False
    return n[back] > 1, later


def text_profile(texts: pa.Array) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray, np.ndarray]:
    """Counts by text; then the first line of each text, and each line's hash (0 without words) and words."""
    words = split_words(texts, lower=False)
    n, owner = len(words.counts), words.owner
    leading, symbols = (np.concatenate([[0], np.cumsum(x)]) for x in ((words.data & 0xC0) != 0x80, SYMBOLS[words.data]))
    start, end, first_line = line_spans(words.data, words.bounds)
    line_first, line_last = np.searchsorted(words.start, start), np.searchsorted(words.start, end)
    line_words, line_owner = line_last - line_first, np.repeat(np.arange(n), np.diff(first_line))

    full = np.flatnonzero(line_words)
    _, later = repeated(span_hashes(words.data, start[full], end[full]), line_owner[full])

    whole = max(0, len(owner) - WINDOW + 1)
    run = np.zeros(whole, np.uint64)
    for j in range(WINDOW):
        run = run * FACTOR + words.hash[j : whole + j]
    inside = np.flatnonzero(owner[:whole] == owner[len(owner) - whole :])
    again = inside[repeated(run[inside], owner[inside])[0]]
    covered = np.zeros(len(owner), bool)
    for j in range(WINDOW):
        covered[again + j] = True

    place = np.arange(len(owner)) - np.repeat(line_first, line_words)
    lowered = mixed(span_hashes(LOWER[words.data], words.start, words.end) + place.astype(np.uint64) * FACTOR)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(lowered, dtype=np.uint64)])
    line_hash = np.where(line_words > 0, (sums[line_last] - sums[line_first]) | np.uint64(1), np.uint64(0)).view(np.int64)
    count = lambda which: np.bincount(which, minlength=n)
    counts = {
        "n_words": words.counts,
        "word_chars": np.bincount(owner, leading[words.end] - leading[words.start], minlength=n).astype(np.int64),
        "n_symbols": np.diff(symbols[words.bounds]),
        "n_dup_lines": count(line_owner[full][later]),
        "n_repeat_words": count(owner[covered]),
    }
    return counts, first_line, line_hash, line_words


def _profile(lines: str):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = [pa.field("hash", pa.int64()), pa.field("n_words", pa.int32())]
        for batch in slices(batches):
            counts, first, hashes, n_words = text_profile(batch.column("text"))
            each = pa.StructArray.from_arrays([pa.array(hashes), pa.array(n_words, pa.int32())], fields=kind)
            kept = {c: batch.column(c) for c in batch.schema.names}
            yield pa.record_batch(kept | {k: pa.array(v, pa.int64()) for k, v in counts.items()} | {lines: pa.ListArray.from_arrays(pa.array(first, pa.int32()), each)})

    return run


def apply_line_rules(docs: DataFrame, host_documents: int = HOST_DOCUMENTS, words_left: float = WORDS_LEFT) -> DataFrame:
    """Documents with ``clean_text``, counts of the original text, ``base_failed`` and ``kept``.

    ``docs`` needs the columns ``text`` and ``source``, the host. A null host is a host of its own.
    ``base_failed`` marks documents of fewer than 50 words and those where more than half of the words
    lie in three-word runs that the text repeats. Of the rest, those are kept that have at least
    ``words_left`` of their words on lines that are not boilerplate, which more than ``host_documents``
    different texts of one host have. Null and empty texts have no words and fail. All columns of ``docs``
    stay; those called as the new ones are replaced.
    """
    new = [*COUNTS, "n_boilerplate_words", "clean_text", "base_failed", "kept"]
    docs = docs.drop(*new)
    lines, host, digest, common = (free_name(docs, x) for x in ("lines", "host", "digest", "boilerplate"))
    schema = T.StructType([*docs.schema.fields, *(T.StructField(c, T.LongType()) for c in COUNTS), T.StructField(lines, LINES)])
    profiles = docs.mapInArrow(_profile(lines), schema).withColumn(host, F.coalesce(F.col("source").cast("string"), F.lit("\0"))).withColumn(digest, F.xxhash64("text"))

    part = F.pmod(digest, F.lit(SPREAD)).cast("int").alias("part")
    seen = profiles.select(host, digest, part, F.explode(F.array_distinct(f"{lines}.hash")).alias("line")).where("line != 0")
    shared = seen.groupBy(host, "line").agg(F.count_distinct(digest).alias("n")).where(F.col("n") > host_documents)
    shared = shared.select(host, "line", F.explode(F.array(*map(F.lit, range(SPREAD)))).alias("part"))
    boilerplate = seen.join(shared, [host, "line", "part"]).groupBy(host, digest).agg(F.collect_set("line").alias(common))
    is_common = lambda line: F.coalesce(F.array_contains(common, line.hash), F.lit(False))
    lost = F.aggregate(lines, F.lit(0).cast("long"), lambda n, x: n + F.when(is_common(x), x.n_words).otherwise(0))
    base_failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > MAX_REPEATED_SHARE * F.col("n_words"))
    clean = F.array_join(F.filter(F.split("text", "\n", -1), lambda _, i: ~is_common(F.get(lines, i))), "\n")
    return (
        profiles.join(boilerplate, [host, digest], "left")
        .withColumn("n_boilerplate_words", lost)
        .withColumn("clean_text", F.when(F.col("n_boilerplate_words") > 0, clean).otherwise(F.col("text")))
        .withColumn("base_failed", base_failed)
        .withColumn("kept", ~F.col("base_failed") & (F.col("n_words") - F.col("n_boilerplate_words") >= words_left * F.col("n_words")))
        .drop(lines, host, digest, common)
    )
