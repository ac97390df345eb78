"""Toxic texts by a linear classifier over character n-grams.

Every n-gram's frequency is scaled by its naive Bayes log-count ratio: how much
more often toxic texts use it than others. A logistic regression on the scaled
frequencies gives the score. Frequencies do not depend on the length of a text,
and a short insult changes several n-grams at once.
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
from cumulus.llm.hashed_grams import mean_weights, text_grams
from cumulus.llm.labelled_samples import labelled_sample
from cumulus.llm.text_arrays import slices

SIZES = (4, 5)
BUCKETS = 1 << 20
#: Labelled rows of each label that the classifier is fitted to, about.
ROWS_PER_LABEL = 1500
STEPS = 150
#: Frequencies are counted in so many n-grams.
SCALE = 100.0
#: N-grams count whose log-count ratio is this far from 0 at least.
LEAST_RATIO = 0.7


@dataclass
class ToxicityModel:
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probability that each text is toxic."""
        total, count = mean_weights(texts, self.weights, SIZES)
        return 1 / (1 + np.exp(-np.clip(self.bias + total / np.maximum(count, 1), -30, 30)))


def text_counts(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The different n-grams of each text, and how often it has them."""
    for part in slices([pa.record_batch({"text": texts})]):
        found = text_grams(part.column("text"), SIZES, BUCKETS)
        for i in range(part.num_rows):
            yield np.unique(np.concatenate([x[a[i] : b[i]] for x, (a, b) in found]), return_counts=True)


def fit(texts: pa.Array, labels: np.ndarray, weights: np.ndarray) -> ToxicityModel:
    """A model from texts, their labels (1: toxic) and how many texts each stands for."""
    if not 0 < labels.sum() < len(labels):
        return ToxicityModel(np.zeros(BUCKETS, np.float32), 4.0 if len(labels) and labels.all() else -4.0)
    share = np.full((2, BUCKETS), 0.5, np.float32)
    for label, (own, _) in zip(labels, text_counts(texts), strict=True):
        share[label, own] += 1
    ratio = np.log(share[1] / (labels.sum() + 1)) - np.log(share[0] / ((1 - labels).sum() + 1))
    # N-grams of a few texts tell nothing about others, and those that both labels use alike weigh little.
    telling = (share.sum(0) > 3) & (abs(ratio) >= LEAST_RATIO)
    used, number = np.flatnonzero(telling), np.cumsum(telling, dtype=np.int32) - 1
    ratio = ratio[used]
    rows, columns, values = [], [], []
    for own, n in text_counts(texts):
        kept = telling[own]
        columns.append(number[own[kept]])
        values.append((n[kept] * (SCALE / max(1, n.sum()))).astype(np.float32) * ratio[columns[-1]])
        rows.append(len(columns[-1]))
    at = len(rows)
    row, column, value = np.repeat(np.arange(at, dtype=np.int32), rows), np.concatenate(columns), np.concatenate(values)
    del columns, values

    w, m, s, bias = np.ones(len(used)), np.zeros(len(used) + 1), np.zeros(len(used) + 1), -2.0
    weights = weights / weights.sum()
    for step in range(1, STEPS + 1):
        z = np.bincount(row, value * w[column], minlength=at) + bias
        error = weights * (1 / (1 + np.exp(-np.clip(z, -30, 30))) - labels)
        g = np.append(np.bincount(column, value * error[row], minlength=len(used)) + 1e-6 * w, error.sum())
        m, s = 0.9 * m + 0.1 * g, 0.99 * s + 0.01 * g * g
        change = 0.05 * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-9)
        w, bias = w - change[:-1], bias - change[-1]
    out = np.zeros(BUCKETS, np.float32)
    out[used] = SCALE * w * ratio
    return ToxicityModel(out, float(bias))


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows_per_label: int = ROWS_PER_LABEL) -> ToxicityModel:
    """Fit a model to the documents that ``labels`` marks in its column ``toxic``."""
    sample = labelled_sample(docs, labels, "toxic", rows_per_label)
    return fit(sample["text"].cast(pa.large_string()).combine_chunks(), sample["label"].to_numpy(), sample["weight"].to_numpy().astype(float))


def scored(docs: DataFrame, model, name: str) -> DataFrame:
    """Documents with the model's score of ``text`` in a column ``name``, which replaces one of that name.

    Null texts count as empty.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.record_batch({c: batch.column(c) for c in batch.schema.names if c != name} | {name: pa.array(model.scores(batch.column("text")), pa.float64())})

    return docs.mapInArrow(run, T.StructType([*docs.drop(name).schema.fields, T.StructField(name, T.DoubleType())]))


def without_toxic(docs: DataFrame, model: ToxicityModel, limit: float = 0.5) -> DataFrame:
    """The documents whose score is below ``limit``."""
    score = free_name(docs, "toxicity")
    return scored(docs, model, score).where(F.col(score) < limit).select(*docs.columns)
