"""Subscriber jobs: read the update feed, register new chats, list recipients."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.operators.subscribers import (
    audience_by_day, duplicates, first_occurrences, first_seen, lost_chats, recipients, recipients_by_column, stored_ids,
    unregistered, unseen,
)
from cumulus.operators.gaps import missing_runs
from cumulus.plans.workspace import FEED_REJECTS, REGISTRY, REGISTRY_STAGING, Workspace
from cumulus.sources import feed
from cumulus.sources.catalog import SourceTables

# Registry rows appended from the feed record where the id was first seen;
# rows taken over from the stored registry leave those columns null.
REGISTRY_SCHEMA = "chat_id bigint, first_polled_at timestamp_ntz, first_poll_id bigint, first_pos int"
PROVENANCE = ("first_polled_at", "first_poll_id", "first_pos")
STAGED_SCHEMA = (
    "chat_id bigint, first_polled_at timestamp_ntz, first_poll_id bigint, first_pos int, seq bigint"
)
FEED_REJECT_SCHEMA = "poll_id bigint, pos int, reason string"
FEED_ELEMENTS = "feed_elements"
ELEMENT_SCHEMA = (
    "poll_id bigint, polled_at timestamp_ntz, pos int, update_id bigint, chat_id bigint, reason string"
)


def extract_updates(polls: DataFrame, ws: Workspace) -> DataFrame:
    """Unnest polls once into the workspace, quarantine the malformed parts, return the updates.

    Every body is parsed a single time: the classified elements are staged,
    the rejects written to the feed quarantine, and the accepted updates
    read back from the staged table.
    """
    ws.overwrite(feed.classified(polls), FEED_ELEMENTS)
    elements = ws.read(FEED_ELEMENTS, ELEMENT_SCHEMA)
    ws.overwrite(feed.rejected(elements), FEED_REJECTS)
    return feed.accepted(elements)


def feed_update_extract(spark: SparkSession, source_dir: str, workspace: str | None = None) -> DataFrame:
    """One row per update of every valid poll: position, update id and chat id.

    Malformed polls and updates are written to the workspace's feed
    quarantine with their reason.
    """
    ws = Workspace.at(spark, workspace, "feed")
    return extract_updates(SourceTables(spark, source_dir).feed_polls(), ws)


def feed_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Malformed polls and updates with the reason each was rejected."""
    return feed.rejects(SourceTables(spark, source_dir).feed_polls())


def first_seen_chat_ids(spark: SparkSession, source_dir: str, strict: bool = False) -> DataFrame:
    """Distinct feed chat ids, numbered in the order each was first seen; ``strict`` fails on malformed feed data."""
    first = first_seen(feed.updates(SourceTables(spark, source_dir).feed_polls(), strict))
    return first.select("chat_id", "seq", "first_poll_id", "first_pos")


def new_ids(polls: DataFrame, registry: DataFrame) -> DataFrame:
    """Feed chat ids that the registry does not hold, numbered by first occurrence."""
    return unseen(first_occurrences(feed.updates(polls)), registry)


def new_chats(polls: DataFrame, registry: DataFrame) -> DataFrame:
    """As :func:`new_ids`, but not numbered, which needs no sort."""
    return unregistered(first_occurrences(feed.updates(polls)), registry)


def new_ids_of_updates(updates: DataFrame, registry: DataFrame) -> DataFrame:
    """As :func:`new_ids`, from already extracted updates."""
    return unseen(first_occurrences(updates), registry)


def new_subscribers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct feed chat ids not yet stored in the subscriber registry."""
    tables = SourceTables(spark, source_dir)
    return new_ids(tables.feed_polls(), tables.subscribers()).select("chat_id", "seq")


def open_registry(tables: SourceTables, ws: Workspace) -> DataFrame:
    """The workspace's registry, created from the stored registry on first use."""
    if not ws.exists(REGISTRY):
        stored = tables.subscribers().select(
            F.col("chat_id").cast("bigint"),
            F.lit(None).cast("timestamp_ntz").alias("first_polled_at"),
            F.lit(None).cast("bigint").alias("first_poll_id"),
            F.lit(None).cast("int").alias("first_pos"),
        )
        ws.overwrite(stored, REGISTRY)
    return ws.read(REGISTRY, REGISTRY_SCHEMA)


def register(polls: DataFrame, ws: Workspace, registry: DataFrame) -> DataFrame:
    """Append every unseen feed chat id once to the registry; returns the appended rows.

    The new ids are first written to a staging table, so the anti-join is
    evaluated once, before the append; the append itself is one write job.
    Malformed polls and updates are quarantined and do not stop the job.
    A replay finds every id stored and appends nothing.
    """
    ws.overwrite(new_ids_of_updates(extract_updates(polls, ws), registry), REGISTRY_STAGING)
    staged = ws.read(REGISTRY_STAGING, STAGED_SCHEMA)
    if staged.limit(1).count() > 0:
        ws.append(staged.select("chat_id", *PROVENANCE), REGISTRY)
    return staged


def subscriber_registration(spark: SparkSession, source_dir: str, workspace: str | None = None) -> DataFrame:
    """Register the feed's new chats in the subscriber registry and return them.

    The registry lives in the workspace (created from the stored registry on
    first use); every former row stays, and each new id is appended once.
    """
    tables = SourceTables(spark, source_dir)
    ws = Workspace.at(spark, workspace, "registry")
    staged = register(tables.feed_polls(), ws, open_registry(tables, ws))
    return staged.select("chat_id", "seq")


def recipient_list(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every stored registry row, then every new chat once, flagged by ``is_new``."""
    tables = SourceTables(spark, source_dir)
    registry = tables.subscribers()
    return recipients(registry, new_chats(tables.feed_polls(), registry))


def wide_registry_recipients(polls: DataFrame, registry: DataFrame, columns=("chat_id", "sender_id")) -> DataFrame:
    """A report's recipients when the registry holds chat ids in several columns.

    One row per registry row and named column, then every chat of the feed
    that none of those columns holds.
    """
    return recipients_by_column(registry, columns, first_occurrences(feed.updates(polls)))


def unreachable_recipients(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recipients that removed or blocked the bot, and how many copies of each report they are sent in vain.

    A later message makes a chat reachable again. Stored rows without an id are ignored.
    """
    tables = SourceTables(spark, source_dir)
    polls, registry = tables.feed_polls(), tables.subscribers().where(F.col("chat_id").isNotNull())
    sent = recipients(registry, new_chats(polls, registry)).groupBy("chat_id").agg(F.count("*").alias("deliveries"))
    return lost_chats(feed.chat_events(polls)).join(sent, "chat_id")


def audience_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Day by day, the chats that can be reached at its end, and those that joined, were lost or wrote on it.

    Stored ids count once however often they are stored, and rows without an id do not count.
    """
    tables = SourceTables(spark, source_dir)
    return audience_by_day(feed.dated_chat_events(tables.feed_polls()), stored_ids(tables.subscribers()))


def missed_feed_updates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs of update ids that no poll returned, whose chats may never have been registered.

    Updates are numbered without gaps, so an id between two seen ones was
    missed. ``seen_before`` and ``seen_after`` tell when the ids next to the
    run were first polled.
    """
    return missing_runs(feed.seen_update_ids(SourceTables(spark, source_dir).feed_polls()))


def duplicate_registry_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Chat ids stored more than once, which receive every report more than once."""
    return duplicates(SourceTables(spark, source_dir).subscribers())
