"""Text operators as Spark jobs, on small tables that the tests make up."""

from __future__ import annotations

import collections
import math
import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cumulus.llm import attention_model, byte_bpe, language_model, line_rules, quality, queries, repeated_spans, secret_scan, set_join, suffix_matches, toxicity
from cumulus.llm.components import components
from cumulus.llm.quote_threads import threads
from cumulus.llm.text_arrays import mixed, split_words

DOCS = "doc_id long, text string, source string, n int, word string"


def documents(spark, texts):
    """Texts as documents, with columns that share names with inner ones."""
    return spark.createDataFrame([(i, t, "host", 1, "x") for i, t in enumerate(texts)], DOCS)


def shingle_set(text):
    words = re.findall(r"[^ \t-\r]+", (text or "").lower())
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def test_groups_of_near_copies_equal_all_pairs(spark):
    random.seed(5)
    texts = [None, "", " ", None]
    for _ in range(60):
        base = [random.choice("abcdefghij") + random.choice("uvwxyz") for _ in range(random.choice([1, 3, 8, 10, 13, 16, 20, 40, 120]))]
        for _ in range(random.choice([1, 2, 6, 25])):
            words = list(base)
            for _ in range(random.choice([0, 0, 1, 2, 4])):
                words[random.randrange(len(words))] = "x" * random.randint(1, 4)
            texts.append(" ".join(words))
    sets, group = [shingle_set(t) for t in texts], list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    docs = documents(spark, texts)
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in set_join.similar_groups(docs.select("doc_id", "text")).collect()}
    assert found == {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group, strict=True))}
    assert {r["doc_id"] for r in set_join.one_of_each_group(docs).collect()} == set(group)


def test_components_of_a_chain_and_an_empty_graph(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 99), (7, 7)], "a long, b long")
    assert {tuple(r) for r in components(chain).collect()} == {(i, 0) for i in range(1, 41)} | {(100, 99)}
    assert components(chain.limit(0)).count() == 0


def test_edges_are_found_before_they_are_connected(spark, monkeypatch):
    plans = []
    stored = components.__globals__["stored"]
    monkeypatch.setitem(components.__globals__, "stored", lambda frame: (plans.append(frame._jdf.queryExecution().analyzed().toString()), stored(frame))[1])
    edges = spark.range(1, 20).select(F.col("id").alias("a"), F.floor(F.col("id") / 2).alias("b"))
    assert components(edges).count() == 19
    assert sum(p.count("Range (") for p in plans) == 1


def test_one_row_of_a_group_stays_and_all_without_words(spark):
    text = "a b c d e f g"
    rows = [(4, text), (4, text), (5, text), (4, text.upper()), (6, " "), (6, " "), (None, None), (None, None), (None, "other"), (None, "other")]
    kept = set_join.one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert collections.Counter((r["doc_id"], (r["text"] or "").lower()) for r in kept) == {(4, text): 1, (6, " "): 2, (None, ""): 2, (None, "other"): 1}


def test_token_ids_are_read_in_small_parts():
    batch = pa.record_batch({"ids": pa.array([bytes(100_000)] * 50, pa.binary())})
    parts = [len(ids) for _, ids, _ in language_model._ids([batch])]
    assert sum(parts) == 50 * 50_000 and max(parts) <= 1 << 19


def test_secrets_equal_a_plain_scan(spark):
    random.seed(1)
    # Credentials here are made up for the test.
    parts = ["token", "PassWord", "=", ": ", "'", " ", "secret=", "é", "AKIA", "ABCDEFGH12345678", "0123456789abcdef", "api_key", "a", "🙂", "\n"]
    texts = [None] + ["".join(random.choice(parts) for _ in range(random.choice([0, 3, 8, 20]))) for _ in range(500)]
    found = secret_scan.find_secrets(documents(spark, texts), secret_scan.BASE_RULES)
    plain = [(k, re.compile(r.pattern.replace("(?i)(", "((?i:").replace("key)", "key))", 1), re.A), r) for k, r in enumerate(secret_scan.BASE_RULES)]
    for row in found.collect():
        expected = sorted((m.start(), k, m.end(), r.kind) for k, p, r in plain for m in p.finditer(row["text"] or "") if len(m[r.group]) >= r.least)
        assert [tuple(s) for s in row["secrets"]] == expected
    clean = secret_scan.redacted(documents(spark, ["my token = abcdefghijkl12, and more", "nothing", None]), secret_scan.BASE_RULES)
    assert [r["text"] for r in clean.orderBy("doc_id").collect()] == ["my [secret], and more", "nothing", None]


def test_trigram_queries():
    assert secret_scan.trigram_query("ab(cd|ce)f?") == {frozenset({"abc", "bcd"}), frozenset({"abc", "bce"})}
    assert secret_scan.trigram_query("[0-9]+x") == {frozenset()}


def test_repeated_passage_stays_in_its_first_document_only(spark):
    random.seed(4)
    made = lambda n: " ".join("".join(random.choice("abcdefgh") for _ in range(5)) + random.choice(["", "", "", "", "."]) for _ in range(n))
    passage = made(60)
    texts = [made(80), f"{made(50)} {passage} {made(50)}", made(30), f"{made(40)}\n{passage}\n{made(20)}", None, "", made(5)]
    rows = repeated_spans.without_repeated_spans(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r["clean_text"] for i, r in enumerate(rows) if i != 3] == [t for i, t in enumerate(texts) if i != 3]
    assert 40 <= rows[3]["n_removed_words"] <= 62
    assert len(rows[3]["clean_text"].split()) == len(texts[3].split()) - rows[3]["n_removed_words"]


@pytest.mark.parametrize("ends", [("\n", 3), (". ", 3), (". ", 40), (" ", 1)], ids=["short lines", "short sentences", "long sentences", "no punctuation"])
def test_every_passage_of_51_words_is_found(spark, ends):
    random.seed(8)
    end, every = ends
    made = lambda n, skip=0: "".join("".join(random.choice("abcdefgh") for _ in range(6)) + (end if (i + skip) % every == 0 else " ") for i in range(n))
    passages = [made(51, random.randrange(every)) for _ in range(200)]
    texts = [made(random.randint(0, 30)) + p + made(random.randint(0, 30)) for _ in range(2) for p in passages]
    rows = repeated_spans.without_repeated_spans(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r["clean_text"] for r in rows[:200]] == texts[:200]
    assert all(51 - 2 * (repeated_spans.NEIGHBOURS - 1) <= r["n_removed_words"] <= 51 for r in rows[200:])
    for row, passage in zip(rows[200:], passages, strict=True):
        words = row["text"].split()
        own = [w for w in words if w not in passage.split()]
        assert [w for w in row["clean_text"].split() if w in own] == own


def test_whole_copies_and_whole_lines_go_to_the_last_word(spark):
    made = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    texts = [made("a", 70), made("a", 70), f"{made('b', 20)}\n{made('a', 70)}\n{made('c', 20)}", made("a", 12)]
    rows = repeated_spans.without_repeated_spans(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r["clean_text"] for r in rows] == [texts[0], "", f"{made('b', 20)}\n{made('c', 20)}", ""]


def test_removed_sentences_equal_a_plain_search(spark):
    random.seed(12)
    size, least = repeated_spans.NEIGHBOURS - 1, repeated_spans.MIN_WORDS
    made = lambda n: "".join("".join(random.choice("abcdefgh") for _ in range(4)) + random.choice([" ", " ", " ", " ", ". ", "! ", "\n"]) for _ in range(n))
    passages = [made(random.choice([9, 14, 30, 60])) for _ in range(12)]
    texts = [made(random.randrange(40)) + "".join(random.choice(passages) + made(random.randrange(25)) for _ in range(random.randrange(4))) for _ in range(60)]
    texts += [None, "", texts[3], texts[3]]

    seen, cut, parts = {}, {}, {}
    for i, text in enumerate(texts):
        tokens = re.findall(r"\S+\s*", text or "")
        hashes = mixed(split_words(pa.array([text], pa.string())).hash).tolist()
        score = [0 if k == 0 or "\n" in tokens[k - 1] or tokens[k - 1].strip()[-1] in ".!?" else hashes[k] | 1 for k in range(len(tokens))]
        windows = [range(k, k + size) for k in range(len(tokens) - size + 1)]
        edges = sorted({k for k, x in enumerate(score) if x == 0} | {min(w, key=score.__getitem__) for w in windows}) + [len(tokens)]
        runs = set()
        for k in edges[:-1]:
            runs |= {(k, next((e for e in edges if e >= k + least), None))}
        for e in edges[1:]:
            runs |= {(next((k for k in reversed(edges) if k <= e - least), None), e)}
        parts[i], cut[i] = tokens, set()
        for k, e in sorted(r for r in runs if None not in r):
            words = tuple(t.split()[0] for t in tokens[k:e])
            seen.setdefault(words, []).append((i, k, e))
    for found in seen.values():
        for i, k, e in sorted(found)[1:]:
            cut[i] |= set(range(k, e))
    for r in repeated_spans.without_repeated_spans(documents(spark, texts)).collect():
        own = parts[r["doc_id"]]
        lost = cut[r["doc_id"]]
        assert r["n_removed_words"] == len(lost)
        assert r["clean_text"] == (texts[r["doc_id"]] if not lost else "".join(t for k, t in enumerate(own) if k not in lost))


def test_boilerplate_lines_go_and_depleted_documents_fail(spark):
    own = lambda i: " ".join(f"w{i}x{j}" for j in range(60))
    menu = " ".join(f"menu{j}" for j in range(200))
    rows = line_rules.apply_line_rules(documents(spark, [own(i) + ("\n" + menu if i < 20 else "") for i in range(40)] + [None]), host_documents=10).orderBy("doc_id").collect()
    assert [r["kept"] for r in rows] == [False] * 20 + [True] * 20 + [False]
    assert rows[0]["clean_text"] == own(0) and rows[0]["n_boilerplate_words"] == 200


def test_boilerplate_is_found_on_small_hosts_and_in_a_small_share_of_large_ones(spark):
    own = lambda i: " ".join(f"w{i}x{j}" for j in range(60))
    rows = [("small", f"{own(i)}\nmenu") for i in range(8)] + [("large", own(i) + ("\nmenu" if i < 70 else "")) for i in range(1000)]
    rows += [("copies", f"{own(0)}\nmenu")] * 60 + [(None, "menu")]
    ruled = line_rules.apply_line_rules(spark.createDataFrame(rows, "source string, text string"))
    found = {(r["source"], r["n_boilerplate_words"]): r["count"] for r in ruled.groupBy("source", "n_boilerplate_words").count().collect()}
    assert found == {("small", 1): 8, ("large", 1): 70, ("large", 0): 930, ("copies", 0): 60, (None, 0): 1}


def test_classifiers_tell_held_out_texts_apart(spark):
    random.seed(6)
    made = lambda bad: " ".join(random.choice(["awful", "nasty"]) if bad and random.random() < 0.1 else random.choice("abcdef") * random.randint(1, 6) for _ in range(60))
    docs = documents(spark, [made(i % 2) for i in range(600)] + [None, ""])
    labels = docs.selectExpr("doc_id", "cast(doc_id % 2 as int) as toxic", "cast(1 - doc_id % 2 as int) as quality").where("doc_id < 400")
    for fit, good in ((toxicity.fit_toxicity, 1), (quality.fit_quality, 0)):
        rows = toxicity.scored(docs, fit(docs, labels), "score").where("doc_id >= 400").collect()
        right = sum((r["score"] >= 0.5) == (r["doc_id"] % 2 == good) for r in rows if r["text"])
        assert right >= 190 and all(0 <= r["score"] <= 1 for r in rows)
        assert toxicity.scored(docs, fit(docs, labels.limit(0)), "score").count() == 602


def test_base_scores_equal_plain_counts(spark):
    random.seed(7)
    texts = [" ".join(random.choice(["a", "B", "cc", "d", "é"]) for _ in range(random.randint(0, 9))) for _ in range(60)] + [None]
    docs = documents(spark, texts).selectExpr("doc_id", "text", "doc_id % 3 != 0 as training")
    split = [re.findall(r"\S+", (t or "").lower()) + [None] for t in texts]
    counts = collections.Counter(w for i, words in enumerate(split) if i % 3 for w in words)
    total = sum(counts.values())
    for row in language_model.score_texts(docs, queries.rank_file()).collect():
        words = split[row["doc_id"]]
        expected = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(words), sum(w in counts for w in words), total)
        assert row["base_score"] == pytest.approx(expected) and row["score"] < 0


def test_attention_weights_learn_from_every_text(spark):
    n = 1500
    rows = [(i, np.full(10, i, "<u2").tobytes()) for i in range(n)]
    vocabulary = attention_model.Vocabulary.of(np.append(np.full(n, 10.0), n))
    weights = language_model.fitted_weights(spark.createDataFrame(rows, "row long, ids binary"), vocabulary, n)
    learned = (weights["embed"] != attention_model.new_weights()["embed"]).any(1)
    assert learned[vocabulary.row_of].all()


def test_threads_follow_quotes(spark):
    # These messages are made up for the test.
    mails = [(1, 1, "Shall we meet?"), (2, 2, "On Monday Ann wrote:\n> Shall we meet?\nYes."), (3, 3, "> Yes.\n>> Shall we  meet?\nGood."), (4, 4, "> unknown\nHm."), (5, 5, None), (None, 6, "x")]
    rows = threads(spark.createDataFrame(mails, "message_id long, sent_at long, text string")).orderBy("message_id").collect()
    assert [(r["message_id"], r["parent_id"], r["conversation_id"], r["depth"], r["own_text"]) for r in rows] == [
        (1, None, 1, 0, "Shall we meet?"), (2, 1, 1, 1, "Yes."), (3, 2, 1, 2, "Good."), (4, None, 4, 0, "Hm."), (5, None, 5, 0, ""),
    ]


def test_threads_follow_partial_quotes(spark):
    # These messages are made up for the test.
    first, second = "The first plan is to meet in the old library.", "The second plan is to write a long letter."
    mails = [
        (1, 1, f"Hello,\n\n{first}\n{second}"),
        (2, 2, f"> {second}\nI like this one better than the other."),
        (3, 3, "> I like this one better than the other.\nSo do I."),
        (4, 4, f"> Hello,\n>\n> {first}\nNo.\n> {second}\nPerhaps."),
        (5, 5, "> Hello,\n>\n> Something that nobody here has written.\nWhat?"),
        (6, 6, "Another question"), (7, 7, "> Another question\nSo do I."), (8, 8, "> So do I.\n>> Another question\nFine."),
    ]
    rows = threads(spark.createDataFrame(mails, "message_id long, sent_at long, text string")).collect()
    assert {r["message_id"]: r["parent_id"] for r in rows} == {1: None, 2: 1, 3: 2, 4: 1, 5: None, 6: None, 7: 6, 8: 7}


def test_talks_that_begin_alike_stay_apart(spark):
    # These messages are made up for the test.
    mails = []
    for talk in range(4):
        first = 10 * talk
        mails += [(first, first, "Shall we meet?"), (first + 1, first + 1, "> Shall we meet?\nYes."), (first + 2, first + 2, "> Yes.\n>> Shall we meet?\nGood.")]
    rows = threads(spark.createDataFrame(mails, "message_id long, sent_at long, text string")).collect()
    assert {r["message_id"]: (r["conversation_id"], r["depth"]) for r in rows} == {10 * t + d: (10 * t, d) for t in range(4) for d in range(3)}


def test_parents_equal_a_search_of_all_earlier_messages(spark):
    # These messages are made up for the test. Their sentences differ in length, and few of them make many repeats.
    random.seed(11)
    sentences = ["word " * n + "end" for n in range(4, 9)]
    mails = []
    for i in range(300):
        quotes = [f"{sign} {random.choice(sentences)}" for sign in (">", ">>")][: random.choice([0, 1, 2])]
        mails.append((i, random.choice([None, *range(100)]), "\n".join([*quotes, random.choice(sentences)])))
    levels = {i: [next((x.lstrip("> ") for x in text.split("\n") if x.startswith(sign) and x[len(sign)] != ">"), None) for sign in (">", ">>")] + [text.split("\n")[-1]] for i, _, text in mails}
    place = {i: (-1 if at is None else at, i) for i, at, _ in mails}
    expected = {}
    for i, (quoted, before, _) in levels.items():
        found = [j for j, (context, _, own) in levels.items() if quoted and own == quoted and place[j] < place[i]]
        expected[i] = max(found, key=lambda j: (levels[j][0] == before, place[j]), default=None)
    messages = spark.createDataFrame(mails, "message_id long, sent_at long, text string")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert {r["message_id"]: r["parent_id"] for r in threads(messages).collect()} == expected
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert threads(messages.limit(0)).count() == 0


def test_items_in_several_blocks_and_empty_tables(spark):
    words = [f"word{i}" for i in range(40)]
    docs = documents(spark, [" ".join(words), None, "other"])
    items = spark.createDataFrame([(i, " ".join(words[i : i + 12])) for i in range(0, 20, 4)] + [(None, None)], "item_id long, text string")
    found = suffix_matches.find_matches(docs, items, block_bytes=150)
    row = found.select("doc_words", suffix_matches.covered_words(found["matches"]).alias("hit"), "matches", "n").where("doc_id = 0").first()
    assert (row["doc_words"], row["hit"], len(row["matches"]), row["n"]) == (40, 28, 5, 1)
    assert suffix_matches.without_matches(docs, items).count() == 2
    empty = docs.limit(0)
    codec = byte_bpe.Codec(queries.rank_file())
    for result in (suffix_matches.find_matches(empty, items), byte_bpe.encode(empty, codec), line_rules.apply_line_rules(empty), secret_scan.find_secrets(empty), repeated_spans.without_repeated_spans(empty), set_join.one_of_each_group(empty)):
        assert result.count() == 0


def test_columns_called_as_inner_ones_stay(spark):
    # The secret is made up for the test.
    names = ["n", "set", "root", "node", "verified", "secrets", "matches", "doc_words", "toxicity", "digest", "places", "copies", "text_key", "line", "host", "part", "score"]
    own = {name: f"own {name}" for name in names}
    docs = documents(spark, ["my token = abcdefghijkl12", "some other words here", None]).select("doc_id", "text", "source", *[F.lit(v).alias(k) for k, v in own.items()])
    items = spark.createDataFrame([("i", "nothing of this")], "item_id string, text string")
    model = toxicity.fit_toxicity(docs, spark.createDataFrame([(0, 0), (1, 1)], "doc_id long, toxic int"))
    results = {
        "groups": set_join.similar_groups(docs), "one of each": set_join.one_of_each_group(docs), "redacted": secret_scan.redacted(docs),
        "without matches": suffix_matches.without_matches(docs, items), "without toxic": toxicity.without_toxic(docs, model, 1.1),
        "without spans": repeated_spans.without_repeated_spans(docs), "rules": line_rules.apply_line_rules(docs),
    }
    for name, result in results.items():
        rows = result.collect()
        assert len(rows) == 3 and all(r[k] == v for r in rows for k, v in own.items()), name
    found = secret_scan.find_secrets(docs).orderBy("doc_id").collect()
    assert [len(r["secrets"]) > 0 for r in found] == [True, False, False] and found[0]["verified"] == "own verified"


def test_time_of_a_secret_scan_grows_with_the_matches(spark):
    # Long runs of hexadecimal digits, made up for the test.
    def seconds(n):
        docs = documents(spark, [" ".join(f"{i:016x}" for i in range(n))])
        began = time.perf_counter()
        assert len(secret_scan.find_secrets(docs, secret_scan.BASE_RULES).first()["secrets"]) == n
        return time.perf_counter() - began

    seconds(100)
    assert seconds(40_000) < 4 * seconds(20_000) + 5
