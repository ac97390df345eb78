"""Log probabilities of texts, from word counts and from a self-attention model.

Both learn from the same training rows of the whole input. Word counts are a
table that grows with the input. The most frequent words, a bounded number,
travel to the tasks; rarer ones meet their counts in a join, which no single
word can make uneven. The attention model starts from a few texts; then each
task goes on with its own share of all training texts, and the weights are
averaged.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cumulus.llm import attention_model as model
from cumulus.llm.byte_bpe import Codec, binary_column
from cumulus.llm.storage import stored
from cumulus.llm.text_arrays import slices, split_words

FREQUENT_WORDS = 1 << 19
WORDS_COUNTED_AT_ONCE = 1 << 22
#: Texts that the model's first weights are fitted to.
FIRST_TEXTS = 400
#: Bytes of token ids read at once; the arrays made of them take about thirty times as much.
ID_BYTES = 1 << 20
SUMMED_IN_PARALLEL = 8
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class LibraryCodec(Codec):
    """The same ids, with rare pre-tokens merged by the tiktoken library."""

    #: That library is quick, and the model needs the memory.
    remembered = 1 << 17

    def _ready(self) -> None:
        super()._ready()
        self.library = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=self.ranks, special_tokens={})

    def __getstate__(self) -> dict:
        return {k: v for k, v in super().__getstate__().items() if k != "library"}

    def merged(self, piece: bytes) -> tuple[int, ...]:
        return tuple(self.library.encode_ordinary(piece.decode()))


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def counted(parts: list[np.ndarray]) -> pa.RecordBatch:
        words, n = np.unique(np.concatenate(parts), return_counts=True)
        return pa.record_batch({"word": pa.array(words.view(np.int64)), "n": pa.array(n.astype(np.int64))})

    parts, held = [], 0
    for batch in slices(batches):
        parts.append(split_words(batch.column("text")).hash)
        held += len(parts[-1])
        if held > WORDS_COUNTED_AT_ONCE:
            yield counted(parts)
            parts, held = [], 0
    if held:
        yield counted(parts)


def word_counts(docs: DataFrame) -> DataFrame:
    """How often each ``word`` (a hash of it) occurs, as ``n``."""
    return docs.select("text").mapInArrow(_count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def frequent_words(counts: DataFrame, most: int = FREQUENT_WORDS) -> tuple[DataFrame, DataFrame]:
    """Split counts where at most ``most`` words are more frequent: those words, and the rest."""
    level = F.floor(F.log2("n") * 8)
    sizes = counts.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect()
    total, least = 0, 1 << 20
    for row in sizes:
        total += row["count"]
        if total > most:
            break
        least = row["level"]
    return counts.where(level >= least), counts.where(level < least)


def _read_texts(codec: Codec, words: np.ndarray, counts: np.ndarray):
    """Drop each text for its token ids, its frequent words' part of the base score and its other words."""
    counts = np.append(counts, 0)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = split_words(batch.column("text"))
            n, owner = len(found.counts), found.owner
            unique, back = np.unique(found.hash, return_inverse=True)
            at = np.searchsorted(words, unique)
            at = np.where(np.append(words, 0)[at] == unique, at, len(words))
            seen = counts[at][back]
            rare = np.flatnonzero(seen == 0)
            pairs, times = np.unique(owner[rare] * len(unique) + back[rare], return_counts=True)
            each = pa.StructArray.from_arrays([pa.array(unique[pairs % len(unique)].view(np.int64)), pa.array(times, pa.int64())], names=["word", "times"])
            first = np.searchsorted(pairs, np.arange(n + 1) * len(unique))
            ids, bounds = codec.encode(batch.column("text"))
            yield pa.record_batch(
                {c: batch.column(c) for c in batch.schema.names if c != "text"}
                | {
                    "n_words": pa.array(found.counts, pa.int64()),
                    "n_frequent": pa.array(np.bincount(owner[seen > 0], minlength=n), pa.int64()),
                    "log_sum": pa.array(np.bincount(owner, np.log10(seen + 1.0), minlength=n)),
                    "rare": pa.ListArray.from_arrays(pa.array(first, pa.int32()), each),
                    "ids": binary_column(ids.astype("<u2").view(np.uint8), 2 * bounds),
                }
            )

    return run


def _ids(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    for batch in slices(batches, "ids", ID_BYTES):
        column = batch.column("ids").cast(pa.large_binary())
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
        ids = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]].view("<u2") if data else np.zeros(0, np.uint16)
        yield batch, ids.astype(np.int64), (bounds - bounds[0]) // 2


def id_counts(tokens: DataFrame, n_ids: int) -> np.ndarray:
    """How often each token id occurs, and last how many texts there are."""

    def count(batches):
        total = np.zeros(n_ids + 1, np.int64)
        for _, ids, bounds in _ids(batches):
            total += np.bincount(ids, minlength=n_ids + 1)
            total[-1] += len(bounds) - 1
        at = np.flatnonzero(total)
        yield pa.record_batch({"id": pa.array(at, pa.int64()), "n": pa.array(total[at])})

    rows = tokens.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(n_ids + 1)
    out[rows["id"].to_numpy()] = rows["n"].to_numpy()
    return out


def pair_counts(tokens: DataFrame, vocabulary: model.Vocabulary) -> np.ndarray:
    """How often each pair of frequent token ids occurs."""

    def count(batches):
        total = np.zeros(model.PAIRED**2, np.int32)
        for _, ids, bounds in _ids(batches):
            vocabulary.count_pairs(total, ids, bounds)
        at = np.flatnonzero(total)
        yield pa.record_batch({"pair": pa.array(at, pa.int32()), "n": pa.array(total[at], pa.int64())})

    rows = tokens.select("ids").mapInArrow(count, "pair int, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(model.PAIRED**2, np.float32)
    out[rows["pair"].to_numpy()] = rows["n"].to_numpy()
    return out


def fitted_weights(tokens: DataFrame, vocabulary: model.Vocabulary, n_texts: int) -> dict[str, np.ndarray]:
    """Weights of the attention model: first fitted to a few texts, then averaged over tasks that read all texts."""
    few = tokens.where(F.pmod(F.xxhash64("row"), F.lit(1 + n_texts // FIRST_TEXTS)) == 0).select("ids").toArrow()
    first, _, steps = model.train(model.new_weights(), vocabulary, (x[1:] for _ in range(3) for x in _ids(few.to_batches())))
    if not steps:
        return first
    names, sizes = list(first), np.cumsum([x.size for x in first.values()])[:-1]
    kind = "weights binary, steps long"

    def row(total: np.ndarray, steps: int) -> pa.RecordBatch:
        return pa.record_batch({"weights": pa.array([total.astype("<f4").tobytes()], pa.binary()), "steps": pa.array([steps], pa.int64())})

    def local(batches):
        found, _, steps = model.train(first, vocabulary, (x[1:] for x in _ids(batches)), rate=0.002)
        if steps:
            yield row(np.concatenate([found[k].ravel() for k in names]), steps)

    def average(batches):
        total, steps = 0.0, 0
        for batch in batches:
            for weights, n in zip(batch.column("weights"), batch.column("steps").to_pylist(), strict=True):
                total, steps = total + n * np.frombuffer(weights.as_py(), "<f4").astype(float), steps + n
        if steps:
            yield row(total / steps, steps)

    parts = tokens.select("ids").mapInArrow(local, kind).repartition(SUMMED_IN_PARALLEL).mapInArrow(average, kind).toArrow()
    mean = next(average(parts.to_batches())).column("weights")[0].as_py()
    return {k: x.reshape(first[k].shape).astype(np.float32) for k, x in zip(names, np.split(np.frombuffer(mean, "<f4"), sizes), strict=True)}


def _score(learned: Broadcast):
    """``learned`` has the weights and the vocabulary. As a part of this function, each task would hold the pickled pair counts beside the loaded ones."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, vocabulary = learned.value
        for batch, ids, bounds in _ids(batches):
            scores = model.text_scores(weights, vocabulary, ids, bounds)
            yield pa.record_batch({c: batch.column(c) for c in batch.schema.names if c != "ids"} | {"score": pa.array(scores)})

    return run


def score_texts(docs: DataFrame, rank_file: str, training: str = "training") -> DataFrame:
    """Log10 probabilities of all texts under two models that learn from the rows where ``training`` is true.

    Words lie between white space, A to Z count as a to z, and each text closes with an end, which is a
    token too. ``base_score`` adds log10((c + 1) / (N + V + 1)) over the tokens: c is how often the token
    occurs in training texts, N (``train_tokens``) the number of their tokens and V that of different ones.
    ``n_tokens`` counts a text's tokens and ``n_known`` those with c > 0. ``score`` is the attention model's
    log10 probability of the text's subwords and its end. A null text is an empty one. Equal rows are
    scored alike. The other columns of ``docs`` stay, except for ``text``; they must not be called as the new ones.
    """
    codec = LibraryCodec(rank_file)
    if len(codec) >= 1 << 16:
        raise ValueError(f"{rank_file}: token ids must fit into 16 bits")
    learned = docs.where(F.col(training))
    counts = stored(word_counts(learned))
    ends = learned.count()
    n, v = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    n_all, v_all = n + ends, v + (ends > 0)

    frequent, others = frequent_words(counts)
    head = frequent.toArrow()
    words = head["word"].to_numpy().view(np.uint64)
    order = np.argsort(words)
    kept = [f for f in docs.schema.fields if f.name != "text"]
    new = "n_words long, n_frequent long, log_sum double, rare array<struct<word: long, times: long>>, ids binary"
    read = docs.mapInArrow(_read_texts(codec, words[order], head["n"].to_numpy()[order]), T.StructType([*kept, *T.StructType.fromDDL(new).fields]))
    texts = stored(read.withColumn("row", F.monotonically_increasing_id()))

    tokens = texts.where(F.col(training)).select("row", "ids")
    vocabulary = model.Vocabulary.of(id_counts(tokens, len(codec)))
    weights = fitted_weights(tokens, vocabulary, ends)
    vocabulary.learn_pairs(pair_counts(tokens, vocabulary))
    model_parts = docs.sparkSession.sparkContext.broadcast((weights, vocabulary))
    scored = texts.drop("rare").mapInArrow(_score(model_parts), T.StructType([*(f for f in texts.drop("rare", "ids").schema.fields), T.StructField("score", T.DoubleType())]))
    rare = (
        texts.select("row", F.inline("rare"))
        .join(others, "word")
        .groupBy("row")
        .agg(F.sum("times").alias("n_rare"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("rare_sum"))
    )
    zero = F.lit(0)
    return scored.join(rare, "row", "left").select(
        *(f.name for f in kept),
        (F.col("n_words") + 1).alias("n_tokens"),
        (F.col("n_frequent") + F.coalesce("n_rare", zero) + int(ends > 0)).alias("n_known"),
        F.lit(n_all).cast("long").alias("train_tokens"),
        (F.col("log_sum") + F.coalesce("rare_sum", zero) + float(np.log10(ends + 1)) - (F.col("n_words") + 1) * float(np.log10(n_all + v_all + 1))).alias("base_score"),
        "score",
    )
