"""Token alignment against the tokenizers' own libraries and a search of all pairs."""

from __future__ import annotations

import collections
import hashlib
import os
import random

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from cumulus.llm import byte_bpe, queries, token_alignment

TEXTS = [None, "", " ", "a", "Hello, world! It's 2031.", "naïve  Straße\n\n\tÉtude", "▁ under ▁", "emoji 🙂🙂 漢字", "<s> </s> <unk> <|endoftext|> <0x41>", "\x00\x01 control", "x" * 5000, "same same same same"]


@pytest.fixture(scope="module")
def codecs():
    a, b = (queries.rank_file(name=name) for name in queries.ALIGNED_FILES)
    return byte_bpe.Codec(a), token_alignment.PieceCodec(b)


def library_tokens(text):
    """Ids and bytes of both sides' tokens, as their libraries give them."""
    a = Tokenizer.from_file(queries.rank_file(name="byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=queries.rank_file(name=queries.ALIGNED_FILES[1]))
    # Byte-level vocabularies write visible bytes as themselves and the other ones as characters from 256 upwards.
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(i): i for i in shown} | {chr(256 + k): i for k, i in enumerate(i for i in range(256) if i not in shown)}
    ids_a, ids_b = a.encode(f" {text}", add_special_tokens=False).ids, b.encode(text)
    pieces = [b.id_to_piece(i) for i in ids_b]
    bytes_a = [bytes(byte[c] for c in a.id_to_token(i)) for i in ids_a]
    return ids_a, bytes_a, ids_b, [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(ids_b, pieces, strict=True)]


def ends(tokens):
    total, out = 0, []
    for t in tokens:
        out.append(total := total + len(t))
    return out


def plain_alignment(text):
    """Numbers of tokens, links as pairs of ids, and groups in words."""
    if not text:
        return 0, 0, [], ""
    ids_a, bytes_a, ids_b, bytes_b = library_tokens(text)
    if not b"".join(bytes_a) == b"".join(bytes_b) == f" {text}".encode():
        return 0, 0, [], ""
    end_a, end_b = ends(bytes_a), ends(bytes_b)
    links = [(x, y) for x, i in zip(ids_a, end_a) for y, j in zip(ids_b, end_b) if i == j]
    groups, before = [], 0
    for end in sorted(set(end_a) & set(end_b)):
        groups.append("|".join(",".join(str(x) for x, i in zip(ids, at) if before < i <= end) for ids, at in ((ids_a, end_a), (ids_b, end_b))))
        before = end
    return len(ids_a), len(ids_b), links, ";".join(groups)


def test_alignment_equals_a_search_of_all_pairs(spark, codecs):
    random.seed(9)
    parts = ["the", " ", "  ", "\n", "ing", "é", "Ü", "3", "42", "'s", ".", "🙂", "▁", "zz", "<s>"]
    texts = TEXTS + ["".join(random.choice(parts) for _ in range(random.choice([3, 20, 60]))) for _ in range(60)]
    docs = spark.createDataFrame([(i, t, 7, "x") for i, t in enumerate(texts)], "doc_id long, text string, row int, links string").repartition(5)
    summary = token_alignment.alignment_summaries(docs, *codecs)
    found = {r["doc_id"]: r for r in token_alignment.rated_links(summary, token_alignment.link_counts(summary)).collect()}
    plain = [plain_alignment(t) for t in texts]
    counts = collections.Counter(link for _, _, links, _ in plain for link in links)
    best = collections.defaultdict(int)
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    assert any(not n for (n, _, _, _), t in zip(plain, texts, strict=True) if t) and len(found) == len(texts)
    for i, (n_a, n_b, links, groups) in enumerate(plain):
        row = found[i]
        assert (row["n_a"], row["n_b"], row["n_groups"], row["n_links"]) == (n_a, n_b, len(links), len(links)), texts[i]
        assert row["groups_sha256"] == (hashlib.sha256(groups.encode()).hexdigest() if groups else "")
        assert row["n_best"] == sum(counts[x] == best[x[1]] for x in links)
        assert (row["count_sum"], row["row"]) == (sum(counts[x] for x in links), 7)
    for row in token_alignment.align_tokens(docs, *codecs).collect():
        a, b, end_a, end_b = (np.frombuffer(row[c], "<u4").tolist() for c in token_alignment.ALIGNED)
        assert [(a[i - 1], b[j - 1]) for i, j in zip(end_a, end_b, strict=True)] == plain[row["doc_id"]][2]


def test_empty_table(spark, codecs):
    docs = spark.createDataFrame([], "doc_id long, text string")
    summary = token_alignment.alignment_summaries(docs, *codecs)
    assert token_alignment.rated_links(summary, token_alignment.link_counts(summary)).count() == 0


def test_tokenizer_folder_is_a_parameter():
    assert queries.rank_file("/somewhere", "x") == os.path.join("/somewhere", "x")
