"""Array code of the text operators against plain statements of the same rules."""

from __future__ import annotations

import base64
import collections
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import tiktoken

from cumulus.llm import attention_model as model
from cumulus.llm.byte_bpe import Codec
from cumulus.llm.language_model import PATTERN
from cumulus.llm.line_rules import COUNTS, text_profile
from cumulus.llm.queries import rank_file
from cumulus.llm.suffix_matches import item_windows, shard_matches


def item_words(text):
    return re.findall(r"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def test_passages_equal_a_window_by_window_search():
    random.seed(1)
    for _ in range(60):
        few = "a b C d é".split()[: random.choice([1, 2, 5])]
        many = [f"w{i}" for i in range(random.choice([1, 50, 3000]))]
        made = lambda n: " ".join(random.choice(few if random.random() < 0.7 else many) for _ in range(n))
        items = [(str(i), made(random.choice([0, 1, 3, 9, 10, 11, 25]))) for i in range(4)]
        docs = [f"{made(random.choice([0, 1, 5, 60]))} {random.choice(items)[1]} {made(3)}" for _ in range(8)] + [None, ""]
        windows = item_windows([i for i, _ in items], pa.array([t for _, t in items]))
        counts, owner, item, item_start, start, size = shard_matches(pa.array(docs), windows)
        for k, doc in enumerate(docs):
            words, hit, found = item_words(doc), set(), set()
            for i, text in items:
                own = item_words(text)
                for a in range(max(1, len(own) - 9)) if own else ():
                    for b in range(len(words) - len(own[a : a + 10]) + 1):
                        if words[b : b + 10][: len(own[a : a + 10])] == own[a : a + 10]:
                            hit |= set(range(b, b + len(own[a : a + 10])))
                            found.add(i)
            at = np.flatnonzero(owner == k)
            assert counts[k] == len(words)
            assert {x for j in at for x in range(start[j], start[j] + size[j])} == hit
            assert {windows.ids[item[j]] for j in at} == found


def test_text_counts_equal_plain_ones():
    random.seed(2)
    parts = ["a", "b ", "é", " ", "\n", "\n\n", "#", "a b\n", "\r", "A "]
    texts = [None] + ["".join(random.choice(parts) for _ in range(random.choice([0, 1, 3, 20, 80]))) for _ in range(600)]
    counts = text_profile(pa.array(texts, pa.string()))[0]
    for i, text in enumerate(texts):
        text = text or ""
        words, seen, repeated = re.findall(r"[^ \t-\r]+", text), set(), 0
        for line in text.split("\n"):
            if re.search(r"[^ \t-\r]", line):
                repeated += line in seen
                seen.add(line)
        runs = [tuple(words[j : j + 3]) for j in range(len(words) - 2)]
        times = collections.Counter(runs)
        covered = {j + k for j, run in enumerate(runs) if times[run] > 1 for k in range(3)}
        assert [counts[c][i] for c in COUNTS] == [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(covered)]


def test_token_ids_equal_the_library_and_decode_to_the_text():
    codec = Codec(rank_file())
    with open(rank_file(), "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    library = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    random.seed(3)
    parts = [" ", "  ", "\n", "\t", "'", "s", "t", "re", "ve", "ll", "x", "5", "²", "é", "中", "!", "''", " ", "\x1c", "\x85", "🙂", "́", "the ", "\r\n", "İ", "ª"]
    texts = [None, "", "x" * 3000] + ["".join(random.choice(parts) for _ in range(random.choice([1, 2, 5, 30]))) for _ in range(3000)]
    ids, bounds = codec.encode(pa.array(texts, pa.string()))
    for i, text in enumerate(texts):
        own = ids[bounds[i] : bounds[i + 1]]
        assert own.tolist() == library.encode_ordinary(text or "")
        assert codec.decode(own)[0].tobytes() == (text or "").encode()


def test_a_text_learns_nothing_from_the_text_before():
    vocabulary = model.Vocabulary.of(np.arange(40.0, 0, -1))
    ids = np.arange(2 * (model.BLOCK - 1))
    inputs, targets, first, _ = model.blocks(ids, np.array([0, len(ids) // 2, len(ids)]), 39)
    weights = model.new_weights()
    found = []
    for size in (1, 1e36):
        # The earlier text's words, which the later one lacks.
        earlier = weights | {"embed": weights["embed"].copy()}
        earlier["embed"][vocabulary.row_of[ids[: len(ids) // 2]]] *= size
        loss, g = model.gradients(earlier, vocabulary, inputs, targets[1:], first[1:])
        found.append((loss, g["out"]))
    assert found[0][0] == found[1][0] and (found[0][1] == found[1][1]).all()


def test_attention_gradients_equal_differences():
    ids, n_ids = np.random.default_rng(0).integers(0, 90, 200), 100
    vocabulary = model.Vocabulary.of(np.bincount(ids, minlength=n_ids + 1).astype(float))
    inputs, targets, first, _ = model.blocks(ids, np.array([0, 0, 70, 200]), n_ids)
    weights = {k: w.astype(float) for k, w in model.new_weights().items()}
    inputs = np.concatenate([inputs[:1], inputs])
    loss = lambda: model.gradients(weights, vocabulary, inputs, targets, first)
    for name, gradient in loss()[1].items():
        at = np.unravel_index(np.argmax(abs(gradient)), gradient.shape)
        before, ends = weights[name][at], []
        for step in (1e-4, -1e-4):
            weights[name][at] = before + step
            ends.append(loss()[0])
        weights[name][at] = before
        assert abs((ends[0] - ends[1]) / 2e-4 - gradient[at]) < 1e-4


def test_counting_pairs_takes_no_second_table():
    n_ids = 300
    ids, bounds = np.random.default_rng(0).integers(0, n_ids, 2000), np.array([0, 900, 2000])
    vocabulary = model.Vocabulary.of(np.bincount(ids, minlength=n_ids + 1).astype(float))
    total = np.zeros(model.PAIRED**2, np.int32)
    tracemalloc.start()
    vocabulary.count_pairs(total, ids, bounds)
    vocabulary.count_pairs(total, ids, bounds)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < total.nbytes / 10
    assert (total == 2 * np.bincount(vocabulary.pairs(ids, bounds), minlength=len(total))).all()


def test_attention_probabilities_sum_to_one():
    n_ids = 300
    ids = np.random.default_rng(0).integers(0, n_ids, 2000)
    bounds = np.array([0, 2000])
    vocabulary = model.Vocabulary.of(np.bincount(ids, minlength=n_ids + 1).astype(float))
    vocabulary.learn_pairs(np.bincount(vocabulary.pairs(ids, bounds), minlength=model.PAIRED**2))
    weights = model.new_weights()
    start = ids[:20]
    every = np.concatenate([np.append(start, i) for i in range(n_ids)])
    longer = model.text_scores(weights, vocabulary, every, np.arange(n_ids + 1) * 21)
    # Ending after the start or going on with any id: what the longer texts' own ends take is put back.
    ended = model.text_scores(weights, vocabulary, start, np.array([0, 20]))[0]
    assert (10.0**longer).sum() + 10.0**ended < 1
    assert np.allclose([(10.0 ** vocabulary.shares(np.full(n_ids + 1, k), np.arange(n_ids + 1))).sum() for k in (3, n_ids)], len(set(vocabulary.class_of)), atol=1e-3)
