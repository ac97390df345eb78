"""Conversations rebuilt from messages that quote each other.

A reply holds what it answers behind ">" signs, and what that answered behind
more of them. What it answers, whole and by paragraph and line, is hashed without
signs and white space and joined to the messages with the same passages. The
longest passage decides, among messages with the same one what they quote, and then
which is the latest.
Replies then form trees, which become conversations without quotes.

Everything here is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cumulus.llm.storage import stored

SIGNS = r"^[ \t]*(?:>[ \t]?)+"
ATTRIBUTION = r"^(On|Am|Le|El) .{1,200}:[ \t]*$"

#: Shorter paragraphs and lines, such as greetings, are in too many messages to tell which one is quoted.
PART_LETTERS = 20
#: Stands for whatever a message quotes.
ANY = 1


def quote_level(line: Column) -> Column:
    """How many ">" signs a line begins with."""
    return F.length(F.regexp_replace(F.regexp_extract(line, SIGNS, 0), "[^>]", ""))


def passage(lines: Column, level: int) -> Column:
    """The lines of one quote level, without its signs."""
    return F.array_join(F.transform(F.filter(lines, lambda x: x.level == level), lambda x: x.text), "\n")


def passage_hash(text: Column) -> Column:
    """The hash of a passage in lower case and without white space; null if nothing is left."""
    bare = F.regexp_replace(F.lower(text), r"\s+", "")
    return F.when(bare != "", F.xxhash64(bare))


def passages(lines: Column, level: int) -> Column:
    """Hash and letters of the whole text of a quote level and of its longer paragraphs and lines."""
    bare = lambda x: F.regexp_replace(F.lower(x), r"\s+", "")
    # Lines of other levels become blank, so they end a paragraph too.
    text = F.array_join(F.transform(lines, lambda x: F.when(x.level == level, x.text).otherwise("")), "\n")
    parts = F.transform(F.concat(F.split(text, r"\n\s*\n"), F.split(text, "\n")), bare)
    whole = F.filter(F.array(bare(text)), lambda x: x != "")
    found = F.array_distinct(F.concat(whole, F.filter(parts, lambda x: F.length(x) >= PART_LETTERS)))
    return F.transform(found, lambda x: F.struct(F.xxhash64(x).alias("passage"), F.length(x).alias("letters")))


def parsed(messages: DataFrame) -> DataFrame:
    """Messages with ``own_text`` the passages of their own text and of what they quote, and hashes of the first two quote levels."""
    line = lambda x: F.struct(quote_level(x).alias("level"), F.regexp_replace(x, SIGNS, "").alias("text"))
    lines = F.filter(F.transform(F.split(F.coalesce("text", F.lit("")), "\r?\n", -1), line), lambda x: ~x.text.rlike(ATTRIBUTION))
    split = messages.select("message_id", "sent_at", lines.alias("lines"))
    hashes = (passage_hash(passage(F.col("lines"), k)).alias(name) for k, name in enumerate(("quoted", "quoted_before"), 1))
    parts = (passages(F.col("lines"), k).alias(name) for k, name in enumerate(("own_passages", "quoted_passages")))
    return split.select("message_id", "sent_at", F.trim(passage(F.col("lines"), 0)).alias("own_text"), *hashes, *parts)


def latest_originals(rows: DataFrame) -> DataFrame:
    """For each passage that a message quotes, the latest earlier message that has it as ``original``.

    Each passage is looked up twice: in messages that quote what the reply has on its second level, and in
    all (``context`` is ``ANY``).
    """
    contexts = lambda quote: F.explode(F.array(F.coalesce(quote, F.lit(0).cast("long")), F.lit(ANY).cast("long"))).alias("context")
    keyed = lambda parts, quote: rows.select("part", "message_id", "sent_at", quote, F.inline(parts)).select("part", "message_id", "sent_at", "passage", "letters", contexts(F.col(quote)))
    known = keyed("own_passages", "quoted").withColumn("original", F.struct("sent_at", "message_id"))
    lines = known.unionByName(keyed("quoted_passages", "quoted_before"), allowMissingColumns=True)

    key = ["passage", "context"]
    # A message's quotes come before its own text, which it cannot answer.
    so_far = Window.partitionBy(*key, "part").orderBy("sent_at", "message_id", F.col("original").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    earlier_parts = Window.partitionBy(*key).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    quotes = lines.withColumn("in_part", F.last("original", True).over(so_far)).where("original is null").drop("original")
    newest = lines.groupBy(*key, "part").agg(F.max("original").alias("newest"))
    before = newest.select(*key, "part", F.last("newest", True).over(earlier_parts).alias("before")).where("before is not null")
    found = quotes.join(before, [*key, "part"], "left").withColumn("original", F.coalesce("in_part", "before"))
    return found.where("original is not null").select("message_id", "letters", "context", "original")


def threads(messages: DataFrame) -> DataFrame:
    """``conversation_id``, ``depth``, ``message_id``, ``parent_id``, ``sent_at`` and ``own_text`` of each message.

    ``messages`` needs an integer ``message_id``, ``sent_at`` of any type that sorts, and ``text``. The
    parent is an earlier message with the longest quoted passage; of several, one that quotes what the reply has on
    its second level, and of these the latest, so that talks which begin alike stay apart. A conversation has the id
    of its first message. Ordered by conversation, depth and time, each message comes after the one it answers. Messages that quote nothing known begin a
    conversation. Null texts are empty. Rows with a null id are left out; of several with one id, the
    earliest stays.
    """
    rows = messages.dropna(subset=["message_id"]).groupBy("message_id").agg(F.min(F.struct("sent_at", "text")).alias("first"))
    # Parts follow each other in time, so a passage that very many messages share is spread over them.
    in_time = rows.select("message_id", "first.*").repartitionByRange("sent_at", "message_id")
    rows = stored(parsed(in_time).withColumn("part", F.spark_partition_id()))
    best = F.max_by("original.message_id", F.struct("letters", F.col("context") != ANY, "original"))
    parents = latest_originals(rows).groupBy("message_id").agg(best.alias("parent_id"))
    rows = rows.join(parents, "message_id", "left").select("message_id", "parent_id", "sent_at", "own_text")

    # Each turn doubles how far up a message looks, so long conversations take few turns. Messages
    # that have reached the top rest, and the last turns only join those of the longest conversations.
    seen = stored(rows.select("message_id", F.col("parent_id").alias("above"), F.coalesce("parent_id", "message_id").alias("top"), F.when(F.col("parent_id").isNull(), 0).otherwise(1).alias("depth")))
    up = seen.where("above is null")
    while (climbing := seen.where("above is not null")).limit(1).count():
        higher = up.unionByName(climbing).select(F.col("message_id").alias("above"), F.col("above").alias("next"), F.col("top").alias("next_top"), F.col("depth").alias("more"))
        seen = stored(climbing.join(higher, "above").select("message_id", F.col("next").alias("above"), F.col("next_top").alias("top"), (F.col("depth") + F.col("more")).alias("depth")))
        up = up.unionByName(seen.where("above is null"))
    return rows.join(up.select("message_id", F.col("top").alias("conversation_id"), "depth"), "message_id").select("conversation_id", "depth", "message_id", "parent_id", "sent_at", "own_text")
