"""Secrets in texts, found through a trigram index.

A regular expression mostly needs certain strings. Their trigrams, joined by
"and" and "or", are a query that every matching text fulfils. An index lists the
texts that hold each of these trigrams; intersecting its lists gives the few
texts that a rule has to read. Rules without such strings read all texts.

Everything here is a DataFrame expression.
"""

from __future__ import annotations

from dataclasses import dataclass
from re import _parser as regex_parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cumulus.llm.columns import free_name, with_free_names

#: Alternatives that a trigram query may have.
MOST_ALTERNATIVES = 64
MATCHES_AT_ONCE = 256
ANY = frozenset([frozenset()])


@dataclass(frozen=True)
class Rule:
    """A kind of secret. Matches count whose group ``group`` has ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


BASE_RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 18),
    Rule("hex", r"[0-9a-f]{16,}"),
)
RULES = (
    *BASE_RULES,
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{5,}"),
)


def _either(*queries: frozenset) -> frozenset:
    found = frozenset().union(*queries)
    found = frozenset(a for a in found if not any(b < a for b in found))
    return found if len(found) <= MOST_ALTERNATIVES else ANY


def _both(a: frozenset, b: frozenset) -> frozenset:
    return _either(frozenset(x | y for x in a for y in b)) if len(a) * len(b) <= MOST_ALTERNATIVES**2 else a


def _trigrams(strings: set[str]) -> frozenset:
    return _either(frozenset(frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in strings))


def _needs(items) -> tuple[set[str] | None, frozenset]:
    """All strings that part of a pattern matches, if they are few, and else its trigram query."""
    strings, query, exact = {""}, ANY, True
    for kind, value in items:
        name, own, inner = str(kind), None, ANY
        if name == "LITERAL":
            own = {chr(value).lower()}
        elif name == "IN" and all(str(k) == "LITERAL" for k, _ in value):
            own = {chr(v).lower() for _, v in value}
        elif name == "SUBPATTERN":
            own, inner = _needs(value[3])
        elif name == "BRANCH":
            parts = [_needs(x) for x in value[1]]
            own = set().union(*(s for s, _ in parts)) if all(s is not None for s, _ in parts) else None
            inner = _either(*(q if s is None else _trigrams(s) for s, q in parts))
        elif name == "MAX_REPEAT" and value[0] <= 1:
            own, inner = _needs(value[2])
            if value[1] != 1:
                own, inner = None, inner if value[0] else ANY
            elif not value[0]:
                own, inner = (own | {""}, inner) if own is not None else (None, ANY)
        if own is not None and len(own) * len(strings) <= MOST_ALTERNATIVES:
            strings = {a + b for a in strings for b in own}
        else:
            query, strings, exact = _both(_both(query, _trigrams(strings)), inner), {""}, False
    return (strings, ANY) if exact else (None, _both(query, _trigrams(strings)))


def trigram_query(pattern: str) -> frozenset:
    """Sets of lower-case trigrams; a matching text holds all of at least one set. An empty set means any text."""
    strings, query = _needs(regex_parser.parse(pattern))
    return query if strings is None else _trigrams(strings)


def index_postings(docs: DataFrame, trigrams: list[str], *key: str) -> DataFrame:
    """The index: a row for each of the trigrams and each text that holds it in either case."""
    folded = free_name(docs, "folded")
    held = F.filter(F.array(*map(F.lit, trigrams)), lambda t: F.contains(F.col(folded), t))
    return docs.select(*key, F.lower("text").alias(folded)).select(*key, F.explode(held).alias("trigram"))


def rule_spans(text: Column, rule: Rule, rank: int) -> Column:
    """Where a rule matches: begin (from 0) and end in characters."""
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(F.split(text, rule.pattern, -1).alias("before"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("found"), F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("value"))
    none = F.expr("cast(array() as array<struct<start: int, rank: int, end: int, kind: string>>)")

    def add(done: Column, part: Column) -> Column:
        start = done.at + F.length(part.before)
        end = start + F.length(part.found)
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        kept = F.when(F.length(part.value) >= rule.least, F.concat(done.spans, F.array(span))).otherwise(done.spans)
        return F.struct(end.alias("at"), kept.alias("spans"))

    def add_block(done: Column, first: Column) -> Column:
        block = F.aggregate(F.slice(parts, first + 1, F.lit(MATCHES_AT_ONCE)), F.struct(done.at.alias("at"), none.alias("spans")), add)
        return F.struct(block.at.alias("at"), F.concat(done.blocks, F.array(block.spans)).alias("blocks"))

    # Adding to a list copies it, so matches are first listed in blocks. sequence() could fail, so Spark
    # would not move a filter with it below a join, and whole texts would be shuffled.
    firsts = F.filter(F.transform(parts, lambda _, i: i), lambda i: i % MATCHES_AT_ONCE == 0)
    found = F.aggregate(firsts, F.struct(F.lit(0).alias("at"), F.array(none).alias("blocks")), add_block, lambda done: F.flatten(done.blocks))
    return F.when(text.rlike(rule.pattern), found).otherwise(none)


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Documents with ``secrets``: begin, end and kind of each match, by begin and then in the order of the rules.

    ``docs`` needs ``text``; null and empty texts have no secrets. Matches of one rule do not overlap, those
    of different rules may. Positions count characters. All columns stay; one called ``secrets`` is replaced.
    """
    docs = docs.drop("secrets")
    queries = {rule: trigram_query(rule.pattern) for rule in rules}
    *keys, checked = (free_name(docs, name) for name in ("text_key", "text_check", "verified"))
    # Two hashes of the row's text: equal texts have equal secrets.
    keyed = docs.withColumn(keys[0], F.xxhash64("text")).withColumn(keys[1], F.hash("text"))
    in_order = lambda parts: F.array_sort(F.concat(*parts))
    spans_of = lambda chosen: [rule_spans(F.coalesce("text", F.lit("")), r, i) for i, r in enumerate(rules) if r in chosen] or [F.array()]

    read_all = {r for r, q in queries.items() if frozenset() in q}
    scanned = keyed.withColumn("secrets", in_order(spans_of(read_all)))
    indexed = [r for r in rules if r not in read_all]
    if not indexed:
        return scanned.drop(*keys)
    trigrams = sorted({t for r in indexed for part in queries[r] for t in part})
    held = index_postings(keyed, trigrams, *keys).groupBy(*keys).agg(F.collect_set("trigram").alias("held"))
    fulfilled = [F.size(F.array_except(F.array(*map(F.lit, sorted(part))), "held")) == 0 for r in indexed for part in sorted(queries[r], key=sorted)]
    candidates = held.where(F.greatest(*fulfilled)).select(*keys)
    verified = keyed.select("text", *keys).join(candidates, keys, "left_semi").select(*keys, in_order(spans_of(indexed)).alias(checked)).where(F.size(checked) > 0).dropDuplicates(keys)
    secrets = F.when(F.col(checked).isNull(), F.col("secrets")).otherwise(in_order([F.col("secrets"), F.col(checked)]))
    return scanned.join(verified, keys, "left").withColumn("secrets", secrets).drop(checked, *keys)


def span_list(spans: Column) -> Column:
    """kind:start:end of each match, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def redacted(docs: DataFrame, rules: tuple[Rule, ...] = RULES, mark: str = "[secret]") -> DataFrame:
    """The documents with ``mark`` in place of every secret in ``text``."""

    def add(done: Column, span: Column) -> Column:
        before = F.substring("text", done.at + 1, span.start - done.at)
        parts = F.when(span.start >= done.at, F.concat(done.parts, F.array(before, F.lit(mark)))).otherwise(done.parts)
        return F.struct(F.greatest(done.at, span.end).alias("at"), parts.alias("parts"))

    start = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<string>)").alias("parts"))
    text = F.aggregate("secrets", start, add, lambda done: F.concat(F.array_join(done.parts, ""), F.substring("text", done.at + 1, F.length("text"))))
    clean = lambda rows: find_secrets(rows, rules).withColumn("text", F.when(F.size("secrets") > 0, text).otherwise(F.col("text")))
    return with_free_names(docs, ("secrets",), clean).select(*docs.columns)
