"""Alignment of the tokens that two tokenizers cut the same texts into.

Both sides are laid over the bytes of the text. For each token, a backward
as-of merge on the first byte finds the token of the other side that covers it;
both directions together give all pairs that overlap. Where a pair ends at the
same byte, a group ends: the least number of tokens of both sides that stand
for the same bytes. The last tokens of a group are linked, and how often two ids
are linked in all texts tells which id of one vocabulary stands for which of the
other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cumulus.llm.byte_bpe import Codec, binary_column
from cumulus.llm.text_arrays import slices, text_bytes

SLICE_BYTES = 1 << 20
ALIGNED = ("tokens_a", "tokens_b", "ends_a", "ends_b")


class PieceCodec:
    """A sentencepiece model that puts a space before each text. The model travels to the tasks; no task opens a file."""

    def __init__(self, model_file: str):
        with open(model_file, "rb") as model:
            self.model = model.read()
        self._ready()
        pieces = [self.processor.id_to_piece(i) for i in range(len(self.processor))]
        entries = [bytes([int(p[3:5], 16)]) if self.processor.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.data = np.frombuffer(b"".join(entries), np.uint8)
        self.bounds = np.concatenate([[0], np.cumsum([len(e) for e in entries])])

    def _ready(self) -> None:
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=self.model)

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "processor"}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._ready()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts, and where each text's ids begin and end."""
        ids = self.processor.encode(texts.to_pylist(), num_threads=1)
        bounds = np.concatenate([[0], np.cumsum([len(i) for i in ids], dtype=np.int64)]).astype(np.int64)
        return np.fromiter(chain.from_iterable(ids), np.uint32, int(bounds[-1])), bounds

    decode = Codec.decode


def covering(tokens: pd.DataFrame, others: pd.DataFrame) -> np.ndarray:
    """For each token, the row of the other side's token that covers its first byte."""
    numbered = others.assign(row=np.arange(len(others)))[["text", "start", "row"]]
    return pd.merge_asof(tokens[["text", "start"]], numbered, on="start", by="text")["row"].to_numpy()


def overlaps(a: pd.DataFrame, b: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Rows of all pairs of tokens that share bytes. Both sides have ``text`` and ``start`` and cover the same bytes."""
    by_a, by_b = covering(a, b), covering(b, a)
    # Pairs that start together were found from both sides.
    later = a["start"].to_numpy()[by_b] < b["start"].to_numpy()
    return np.concatenate([np.arange(len(a)), by_b[later]]), np.concatenate([by_a, np.flatnonzero(later)])


def _same_bytes(codec, ids: np.ndarray, at: np.ndarray, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For which texts the tokens joined are the text."""
    joined, ends = codec.decode(ids)
    start, raw, whole = ends[at].tolist(), data.tobytes(), joined.tobytes()
    return np.array([whole[a:b] == raw[c:d] for a, b, c, d in zip(start, start[1:], bounds.tolist(), bounds[1:].tolist())], bool)


def _numbers(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return binary_column(values.astype("<u4").view(np.uint8), 4 * bounds)


def aligned_texts(texts: pa.Array, a: Codec, b: PieceCodec) -> dict[str, pa.Array]:
    """The columns that :func:`align_tokens` adds."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    spaced = pc.binary_join_element_wise(pa.scalar(" ", pa.large_string()), texts, pa.scalar("", pa.large_string()))
    data, bounds = text_bytes(spaced)
    coded = [(a, *a.encode(spaced)), (b, *b.encode(texts))]
    kept = np.diff(bounds) > 1
    for codec, ids, at in coded:
        kept &= _same_bytes(codec, ids, at, data, bounds)
    sides, tokens, firsts = [], [], []
    for codec, ids, at in coded:
        counts = np.where(kept, np.diff(at), 0)
        ids = ids[np.repeat(kept, np.diff(at))]
        end = np.cumsum(np.diff(codec.bounds)[ids])
        sides.append(pd.DataFrame({"text": np.repeat(np.arange(len(texts)), counts), "start": end - np.diff(codec.bounds)[ids], "end": end}))
        tokens.append(ids)
        firsts.append(np.concatenate([[0], np.cumsum(counts)]))
    rows = overlaps(*sides)
    together = sides[0]["end"].to_numpy()[rows[0]] == sides[1]["end"].to_numpy()[rows[1]]
    out = {}
    for name, side, ids, first, found in zip("ab", sides, tokens, firsts, rows, strict=True):
        last = np.sort(found[together])
        text = side["text"].to_numpy()[last]
        out[f"tokens_{name}"] = _numbers(ids, first)
        out[f"ends_{name}"] = _numbers(last + 1 - first[text], np.searchsorted(text, np.arange(len(texts) + 1)))
    return out


def align_tokens(docs: DataFrame, a: Codec, b: PieceCodec) -> DataFrame:
    """Documents with the tokens of ``text`` by both tokenizers and where they end together.

    ``tokens_a`` are the ids of the text after a space, ``tokens_b`` those of the text, to which the model adds
    the space. ``ends_a`` and ``ends_b`` count, for each group, the tokens up to its end. All four hold
    little-endian unsigned 32-bit integers and are empty for null and empty texts and for those that the tokens
    of one side do not give back byte by byte. Other columns stay; those called as the new ones are replaced.
    """

    return _added(docs, (), dict.fromkeys(ALIGNED, T.BinaryType()), "text", lambda batch: aligned_texts(batch.column("text"), a, b))


def _integers(column: pa.Array, kind: str = "<u4") -> tuple[np.ndarray, np.ndarray]:
    """The numbers in a binary column, and where each row's begin and end."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    found = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]] if data else np.zeros(0, np.uint8)
    return np.frombuffer(found.tobytes(), kind).astype(np.int64), (bounds - bounds[0]) // np.dtype(kind).itemsize


def _groups_in_words(a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray, groups: np.ndarray) -> list[bytes]:
    """Each text's groups as ``a1,a2|b1;a3|b2``. ``last_a`` and ``last_b`` are the rows of each group's last tokens."""
    before_b = np.concatenate([[0], last_b[:-1] + 1]) if len(last_b) else last_b
    group_a = np.repeat(np.arange(len(last_a)), np.diff(last_a, prepend=-1))
    group_b = np.repeat(np.arange(len(last_b)), np.diff(last_b, prepend=-1))
    place_a, place_b = np.arange(len(a)) + before_b[group_a], np.arange(len(b)) + last_a[group_b] + 1
    ids, marks = np.empty(len(a) + len(b), np.int64), np.zeros(len(a) + len(b), np.int8)
    ids[place_a], ids[place_b] = a, b
    marks[place_a[last_a]], marks[place_b[last_b]] = 1, 2
    signs = pa.DictionaryArray.from_arrays(pa.array(marks), pa.array([",", "|", ";"])).cast(pa.string())
    data, at = text_bytes(pc.binary_join_element_wise(pa.array(ids).cast(pa.string()), signs, ""))
    cuts, raw = at[np.concatenate([[0], place_b[last_b] + 1])[groups]].tolist(), data.tobytes()
    return [raw[i : max(i, j - 1)] for i, j in zip(cuts, cuts[1:])]


def _added(frame: DataFrame, gone: tuple[str, ...], new: dict[str, T.DataType], column: str, make) -> DataFrame:
    """The rows with the columns that ``make`` gives for a slice of them, in place of those called ``gone`` or as the new ones."""
    rest = frame.drop(*gone, *new).schema.fields
    kept = [f.name for f in rest]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, column, SLICE_BYTES):
            made = make(batch)
            yield pa.record_batch({c: batch.column(c) for c in kept} | {c: made[c] for c in new})

    return frame.mapInArrow(run, T.StructType([*rest, *(T.StructField(*f) for f in new.items())]))


def alignment_summaries(docs: DataFrame, a: Codec, b: PieceCodec, id_bits: int = 16) -> DataFrame:
    """Documents with numbers and a digest of what :func:`align_tokens` finds.

    ``n_a``, ``n_b`` and ``n_groups`` count tokens and groups. ``groups_sha256`` is the digest of the decimal ids,
    written as ``a1,a2|b1;a3|b2``, and empty for documents without tokens. ``links`` holds the two ids that end each
    group, in ``id_bits`` each, 16 or 32, which must be enough for both vocabularies. Other columns stay; those
    called as the new ones are replaced.
    """

    def make(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        aligned = aligned_texts(batch.column("text"), a, b)
        (ids_a, at_a), (ids_b, at_b), (end_a, groups), (end_b, _) = (_integers(aligned[c]) for c in ALIGNED)
        if max(ids_a.max(initial=0), ids_b.max(initial=0)) >> id_bits:
            raise ValueError(f"token ids need more than {id_bits} bits")
        text = np.repeat(np.arange(batch.num_rows), np.diff(groups))
        last_a, last_b = at_a[text] + end_a - 1, at_b[text] + end_b - 1
        digests = [hashlib.sha256(w).hexdigest() if w else "" for w in _groups_in_words(ids_a, ids_b, last_a, last_b, groups)]
        links = (ids_a[last_a] << id_bits | ids_b[last_b]).astype(f"<u{id_bits // 4}")
        return {
            "n_a": pa.array(np.diff(at_a)), "n_b": pa.array(np.diff(at_b)), "n_groups": pa.array(np.diff(groups)),
            "groups_sha256": pa.array(digests, pa.string()), "links": binary_column(links.view(np.uint8), id_bits // 4 * groups),
        }

    new = dict.fromkeys(("n_a", "n_b", "n_groups"), T.LongType()) | {"groups_sha256": T.StringType(), "links": T.BinaryType()}
    return _added(docs, (), new, "text", make)


def link_counts(summary: DataFrame, id_bits: int = 16) -> DataFrame:
    """How often each pair of ids is linked: ``a``, ``b`` and ``n``.

    Of two tokens that end together, one's bytes end with the other's. So there are no more pairs than the tokens
    of both vocabularies have bytes, whatever the number of documents.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, n = np.unique(_integers(batch.column("links"), f"<u{id_bits // 4}")[0], return_counts=True)
            yield pa.record_batch({"a": pa.array(found >> id_bits), "b": pa.array(found & ((1 << id_bits) - 1)), "n": pa.array(n)})

    return summary.select("links").mapInArrow(run, "a long, b long, n long").groupBy("a", "b").agg(F.sum("n").alias("n"))


def rated_links(summary: DataFrame, counts: DataFrame, id_bits: int = 16) -> DataFrame:
    """Documents with ``n_links``, ``n_best`` and ``count_sum`` in place of ``links``.

    ``counts`` comes from :func:`link_counts`. ``n_best`` counts the links of a b id to one of the a ids that it is
    linked to most often, and ``count_sum`` adds up how often the pairs of all links are linked.
    """
    pairs = counts.toPandas().sort_values(["a", "b"])
    keys, n = (pairs["a"].to_numpy() << id_bits) | pairs["b"].to_numpy(), pairs["n"].to_numpy(np.int64)
    best = n == pairs.groupby("b")["n"].transform("max").to_numpy()

    def make(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        links, bounds = _integers(batch.column("links"), f"<u{id_bits // 4}")
        at = np.searchsorted(keys, links)
        added = lambda values: pa.array(np.diff(np.concatenate([[0], np.cumsum(values[at], dtype=np.int64)])[bounds]))
        return {"n_links": pa.array(np.diff(bounds)), "n_best": added(best), "count_sum": added(n)}

    return _added(summary, ("links",), dict.fromkeys(("n_links", "n_best", "count_sum"), T.LongType()), "links", make)
