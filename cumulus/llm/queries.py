"""Reports over a folder of text tables, one row per document.

Each function takes the session and the folder and applies one operator to
the whole ``documents`` table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.llm import byte_bpe, language_model, line_rules, quality, repeated_lines, repeated_spans, secret_scan, set_join, suffix_matches, token_alignment, toxicity, turn_repair
from cumulus.llm.columns import held_out
from cumulus.llm.storage import stored

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
#: The two tokenizers whose tokens are aligned.
ALIGNED_FILES = ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model")


def rank_file(folder: str | None = None, name: str = RANK_FILE) -> str:
    """A tokenizer's file, in ``folder`` or in the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def documents(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return table(spark, folder, "documents").select("doc_id", "text", *columns)


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's log10 probability; a seventh of the documents is not learned from."""
    apart = held_out(F.col("doc_id"), 7, 2)
    scored = language_model.score_texts(documents(spark, folder).withColumn("training", ~apart), rank_file())
    return scored.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that lie in passages of benchmark items, and those items."""
    found = suffix_matches.find_matches(documents(spark, folder), table(spark, folder, "benchmark"))
    items = F.array_sort(F.array_distinct("matches.item_id"))
    return found.select(
        "doc_id",
        F.col("doc_words").alias("n_words"),
        suffix_matches.covered_words(F.col("matches")).alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("matches") > 0).alias("contaminated"),
    )


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of each document's token ids, and the digest of what they decode to."""
    codec = byte_bpe.Codec(rank_file())
    coded = byte_bpe.decode(byte_bpe.encode(documents(spark, folder), codec).drop("text"), codec)
    return coded.select(
        "doc_id",
        (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts that the quality rules use, and which documents they keep."""
    ruled = line_rules.apply_line_rules(documents(spark, folder, "source"))
    return ruled.select("doc_id", *line_rules.COUNTS, "base_failed", "kept", "n_boilerplate_words")


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document is in."""
    return set_join.similar_groups(documents(spark, folder))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's toxicity; a fifth of the labelled documents is not learned from."""
    docs, apart = documents(spark, folder), held_out(F.col("doc_id"), 5, 0)
    model = toxicity.fit_toxicity(docs.where(~apart), table(spark, folder, "labels"))
    return toxicity.scored(docs, model, "score").select("doc_id", apart.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's quality; a quarter of the labelled documents is not learned from."""
    docs, apart = documents(spark, folder), held_out(F.col("doc_id"), 4, 2)
    model = quality.fit_quality(docs.where(~apart), table(spark, folder, "labels"))
    return toxicity.scored(docs, model, "score").select("doc_id", apart.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds passwords, access keys and other secrets."""
    found = secret_scan.find_secrets(documents(spark, folder))
    base = [r.kind for r in secret_scan.BASE_RULES]
    kinds = F.col("secrets.kind")
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in base]
    own = secret_scan.span_list(F.filter("secrets", lambda s: s.kind.isin(*base)))
    return found.select("doc_id", *counts, F.sha2(own.cast("binary"), 256).alias("base_sha256"), secret_scan.span_list(F.col("secrets")).alias("spans"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the passages that an earlier document has."""
    return repeated_spans.without_repeated_spans(documents(spark, folder)).select("doc_id", "n_removed_words", F.col("clean_text").alias("text"))


def conversation_repairs(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults and cheapest repair of each of the given conversations, also of those without turns."""
    found = turn_repair.repair_conversations(turns)
    lines = F.array_join(F.transform("repaired", lambda t: F.concat(t.role, F.lit(":"), t.text)), "\n")
    counts = [F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    digest = F.sha2(F.coalesce(lines, F.lit("")).cast("binary"), 256)
    return conversations.select("conv_id").distinct().join(found, "conv_id", "left").select("conv_id", *counts, F.coalesce("audit", F.lit("")).alias("audit"), digest.alias("repaired_sha256"))


def token_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers fall together in each document, and how usual these pairs are in all documents."""
    a, b = (rank_file(name=name) for name in ALIGNED_FILES)
    summary = token_alignment.alignment_summaries(documents(spark, folder), byte_bpe.Codec(a), token_alignment.PieceCodec(b))
    summary = stored(summary.drop("text"))
    return token_alignment.rated_links(summary, token_alignment.link_counts(summary)).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def lines_kept(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines each document loses to later ones, and the digest of what stays."""
    kept = repeated_lines.drop_shared_lines(documents(spark, folder))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("kept_text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))
