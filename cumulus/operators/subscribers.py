"""Subscriber registry operators: first-seen ids, new ids and recipients."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cumulus.operators.ranking import sequence_number

# Membership statuses of a bot that can no longer write to the chat.
LOST_STATUSES = ("kicked", "left")
FEED_ORDER = ("polled_at", "poll_id", "pos")


def first_occurrences(updates: DataFrame) -> DataFrame:
    """One row per distinct ``chat_id`` with where it was first seen.

    Feed order is ``polled_at``, then ``poll_id``, then ``pos``. The minimum
    is taken with a partial aggregation, so a chat that writes very often
    costs one row per task in the shuffle.
    """
    firsts = updates.where(F.col("chat_id").isNotNull()).groupBy("chat_id").agg(
        F.min(F.struct(*FEED_ORDER)).alias("_first")
    )
    return firsts.select(
        "chat_id",
        F.col("_first.polled_at").alias("first_polled_at"),
        F.col("_first.poll_id").alias("first_poll_id"),
        F.col("_first.pos").alias("first_pos"),
    )


def first_seen(updates: DataFrame) -> DataFrame:
    """:func:`first_occurrences` with ``seq``, the 0-based order of first occurrence."""
    order = [F.col("first_polled_at"), F.col("first_poll_id"), F.col("first_pos")]
    return sequence_number(first_occurrences(updates), order, "seq")


def stored_ids(registry: DataFrame, columns: tuple[str, ...] = ("chat_id",)) -> DataFrame:
    """Distinct non-null ids held in the given registry columns, for membership tests.

    Null stored ids match nothing. A registry that keeps ids in several
    columns contributes every cell of every row. The ids are made distinct
    with a partial aggregation, so an id stored many times cannot load one
    task of the anti-join that follows.
    """
    if len(columns) == 1:
        ids = registry.select(F.col(columns[0]).cast("bigint").alias("chat_id"))
    else:
        ids = registry.select(F.explode(F.array(*[F.col(c).cast("bigint") for c in columns])).alias("chat_id"))
    return ids.where(F.col("chat_id").isNotNull()).distinct()


def unregistered(first: DataFrame, registry: DataFrame) -> DataFrame:
    """First occurrences of ids that the registry does not hold.

    The anti-join runs on the distinct ids only; Spark picks broadcast or a
    sort-merge join from the registry's size.
    """
    return first.join(stored_ids(registry), "chat_id", "left_anti")


def unseen(first: DataFrame, registry: DataFrame) -> DataFrame:
    """:func:`unregistered` ids, numbered from 0 in the order each was first seen."""
    fresh = unregistered(first, registry)
    order = [F.col("first_polled_at"), F.col("first_poll_id"), F.col("first_pos")]
    return sequence_number(fresh.drop("seq"), order, "seq")


def deliverable_id(chat_id: Column) -> Column:
    """The stored id; a stored row without an id cannot be delivered to, so it fails the job."""
    message = F.lit("subscriber registry holds a null chat_id")
    return F.when(chat_id.isNull(), F.raise_error(message)).otherwise(chat_id).cast("bigint")


def recipients(registry: DataFrame, new_ids: DataFrame | None = None) -> DataFrame:
    """Every stored registry row (repeats kept), then every new id once."""
    # As a filter, the check for null ids runs even if nobody reads the ids.
    known = registry.where(deliverable_id(F.col("chat_id")).isNotNull())
    stored = known.select(F.col("chat_id").cast("bigint").alias("chat_id"), F.lit(False).alias("is_new"))
    if new_ids is None:
        return stored
    fresh = new_ids.select("chat_id", F.lit(True).alias("is_new"))
    return stored.unionByName(fresh)


def recipients_by_column(registry: DataFrame, columns: Sequence[str], first: DataFrame) -> DataFrame:
    """Recipients from a registry that holds ids in several columns.

    Every cell of the named columns is one delivery, with the column's name
    as ``source``; a null cell fails the job. Then come, once each and
    without a source, the ids of ``first`` that stand in none of them.
    """
    # As filters, the checks for null ids run even if nobody reads the ids.
    known = registry
    for column in columns:
        known = known.where(deliverable_id(F.col(column)).isNotNull())
    cells = [F.struct(F.col(c).cast("bigint").alias("chat_id"), F.lit(c).alias("source")) for c in columns]
    fresh = first.join(stored_ids(registry, tuple(columns)), "chat_id", "left_anti")
    return known.select(F.inline(F.array(*cells))).unionByName(fresh.select("chat_id", F.lit(None).cast("string").alias("source")))


def lost_chats(events: DataFrame) -> DataFrame:
    """Chats whose latest event removed or blocked the bot: ``chat_id, status, update_id, since``.

    The latest event has the largest ``update_id``; it may come several times.
    """
    latest = events.groupBy("chat_id").agg(F.max(F.struct("update_id", "status", "since")).alias("last"))
    return latest.where(F.col("last.status").isin(*LOST_STATUSES)).select("chat_id", "last.status", "last.update_id", "last.since")


def audience_by_day(events: DataFrame, stored: DataFrame) -> DataFrame:
    """How many chats can be reached at the end of each day, and how many joined, were lost or wrote on it.

    ``events`` has ``chat_id, date, update_id, status, is_message``, ``stored`` the distinct ids registered from the
    outset. Other chats register with their first message. A chat's latest event so far, by ``update_id``, tells whether
    it has removed the bot. A chat's events are first reduced to one row a day, so no window partition is longer than
    the calendar, and only days on which a chat's state changes are counted.
    """
    lost = F.coalesce(F.col("status").isin(*LOST_STATUSES), F.lit(False))
    daily = events.groupBy("chat_id", "date").agg(F.max(F.struct("update_id", lost.alias("lost"))).alias("_last"), F.bool_or("is_message").alias("active"))
    so_far = Window.partitionBy("chat_id").orderBy("date")
    known = daily.join(stored.withColumn("_stored", F.lit(True)), "chat_id", "left").withColumn("_stored", F.coalesce("_stored", F.lit(False)))
    registered = F.col("_stored") | F.max("active").over(so_far)
    now = known.withColumn("_now", registered & ~F.max("_last").over(so_far)["lost"])
    moves = now.withColumn("_before", F.lag("_now").over(so_far)).withColumn("_before", F.coalesce("_before", "_stored"))
    counted = moves.groupBy("date").agg(*[F.count_if(c).alias(n) for n, c in (
        ("joined", F.expr("_now and not _before")), ("lost", F.expr("_before and not _now")), ("active", F.col("active")))])
    days = counted.agg(F.explode(F.sequence(F.min("date"), F.max("date"))).alias("date")).join(counted, "date", "left")
    # One row for each day of the calendar from here on.
    filled = days.select("date", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("joined", "lost", "active")])
    change = F.sum(F.col("joined") - F.col("lost")).over(Window.orderBy("date"))
    return filled.select("date", (change + stored.count()).alias("reachable"), "joined", "lost", "active")


def duplicates(registry: DataFrame) -> DataFrame:
    """Ids stored in more than one registry row, with their number of copies."""
    return (
        registry.select(F.col("chat_id").cast("bigint").alias("chat_id"))
        .where(F.col("chat_id").isNotNull())
        .groupBy("chat_id")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )
