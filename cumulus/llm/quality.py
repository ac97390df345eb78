"""Text quality by supervised subword embeddings.

Words and character n-grams have vectors in a shared table of hash buckets. The
mean vector of a text goes through a softmax. After training, the product of
each vector with the output weights is one number, and the mean of these
numbers gives exactly the same score; tasks only need those.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cumulus.llm.hashed_grams import text_grams
from cumulus.llm.labelled_samples import labelled_sample
from cumulus.llm.text_arrays import slices, split_words

SIZES = (3, 4)
BUCKETS = 1 << 18
WIDTH = 8
#: Labelled rows of each label that the vectors are trained on, about.
ROWS_PER_LABEL = 1500
EPOCHS = 6
RATE = 0.5


def features(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Buckets of words and n-grams, and where each text's begin and end. Upper case counts."""
    words = split_words(texts, lower=False)
    return [((words.hash & np.uint64(BUCKETS - 1)).astype(np.int32), np.stack([words.first[:-1], words.first[1:]])), *text_grams(texts, SIZES, BUCKETS, lower=False)]


@dataclass
class QualityModel:
    values: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probability that each text is of good quality."""
        total, count = np.zeros(len(texts)), np.zeros(len(texts), np.int64)
        for found, (first, last) in features(texts):
            sums = np.concatenate([[0.0], np.cumsum(self.values[found], dtype=np.float64)])
            total += sums[last] - sums[first]
            count += last - first
        return 1 / (1 + np.exp(-np.clip(self.bias + total / np.maximum(count, 1), -30, 30)))


def fit(texts: pa.Array, labels: np.ndarray, weights: np.ndarray, seed: int = 5) -> QualityModel:
    """Stochastic gradient descent over texts, their labels (1: good) and how many texts each stands for."""
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1 / WIDTH, 1 / WIDTH, (BUCKETS, WIDTH)).astype(np.float32)
    out, bias = np.zeros((2, WIDTH), np.float32), np.zeros(2, np.float32)
    bags = []
    for part in slices([pa.record_batch({"text": texts})]):
        found = features(part.column("text"))
        for i in range(part.num_rows):
            own, n = np.unique(np.concatenate([x[a[i] : b[i]] for x, (a, b) in found]), return_counts=True)
            bags.append((own, (n / max(1, n.sum())).astype(np.float32)))
    # Frequent labels are drawn as often as rare ones; their weight returns in the bias below.
    balance = {k: float(weights[labels == k].sum()) for k in (0, 1)}
    steps = EPOCHS * len(bags)
    for step, i in enumerate(np.concatenate([random.permutation(len(bags)) for _ in range(EPOCHS)]) if bags else ()):
        own, share = bags[i]
        mean = share @ vectors[own]
        z = out @ mean + bias
        p = np.exp(z - z.max())
        error = p / p.sum() - (np.arange(2) == labels[i])
        rate = np.float32(RATE * (1 - step / steps))
        change = error @ out
        out -= rate * np.outer(error, mean).astype(np.float32)
        bias -= rate * error.astype(np.float32) / 10
        vectors[own] -= (rate * len(own) ** 0.5) * share[:, None] * change.astype(np.float32)
    drawn = [max(1, int((labels == k).sum())) for k in (0, 1)]
    prior = np.log((balance[1] + 1) / (balance[0] + 1)) - np.log(drawn[1] / drawn[0])
    return QualityModel((vectors @ (out[1] - out[0])).astype(np.float32), float(bias[1] - bias[0] + prior))


def fit_quality(docs: DataFrame, labels: DataFrame, rows_per_label: int = ROWS_PER_LABEL) -> QualityModel:
    """Train a model on the documents that ``labels`` marks in its column ``quality``."""
    sample = labelled_sample(docs, labels, "quality", rows_per_label)
    return fit(sample["text"].cast(pa.large_string()).combine_chunks(), sample["label"].to_numpy(), sample["weight"].to_numpy().astype(float))
