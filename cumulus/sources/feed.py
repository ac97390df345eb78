"""Chat update feed: landed polls unnested into updates, malformed parts set aside.

Each poll body is parsed once into a VARIANT. Valid polls are exploded
into one row per element of ``result`` (with its 0-based position); the
same exploded rows feed both the accepted updates and the rejects, so a
poll is parsed a single time per query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cumulus.functions import feed as fx

UPDATE_COLUMNS = ("poll_id", "polled_at", "pos", "update_id", "chat_id")
REJECT_COLUMNS = ("poll_id", "pos", "reason")


def parsed_polls(polls: DataFrame) -> DataFrame:
    """Polls with their parsed body and the poll-level reject reason (null when valid)."""
    parsed = polls.select("poll_id", "polled_at", "body", fx.parse_body(F.col("body")).alias("_doc"))
    return parsed.select(
        "poll_id", "polled_at", "_doc",
        fx.poll_reject_reason(F.col("_doc")).alias("_poll_reason"),
    )


def classified(polls: DataFrame) -> DataFrame:
    """Every poll reject and every element of a valid poll, with its reject reason (null if kept).

    Poll rejects carry a null ``pos``. A rejected poll is exploded into one empty element, so that polls and
    elements come from one parse of each body.
    """
    parsed = parsed_polls(polls)
    exploded = parsed.select(
        "poll_id", "polled_at", "_poll_reason",
        F.posexplode_outer(F.when(F.col("_poll_reason").isNull(), fx.result_array(F.col("_doc")))).alias("pos", "_update"),
    ).where(F.col("pos").isNotNull() | F.col("_poll_reason").isNotNull())
    with_id = exploded.withColumn("chat_id", fx.chat_id_value(F.col("_update")))
    reason = F.when(F.col("pos").isNotNull(), fx.update_reject_reason(F.col("_update"), F.col("chat_id")))
    return with_id.select(
        "poll_id", "polled_at", F.col("pos").cast("int").alias("pos"),
        fx.update_id_value(F.col("_update")).alias("update_id"), "chat_id",
        F.coalesce("_poll_reason", reason).alias("reason"),
    )


def accepted(elements: DataFrame) -> DataFrame:
    """Accepted updates of classified elements."""
    return elements.where(F.col("reason").isNull()).select(*UPDATE_COLUMNS)


def rejected(elements: DataFrame) -> DataFrame:
    """Rejected polls and updates of classified elements."""
    return elements.where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)


def updates(polls: DataFrame, strict: bool = False) -> DataFrame:
    """Accepted updates: ``poll_id, polled_at, pos, update_id, chat_id``.

    With ``strict``, a malformed poll or update fails the job instead of being left out.
    """
    elements = classified(polls)
    if strict:
        where = F.concat(F.lit("feed poll "), F.col("poll_id").cast("string"), F.lit(" is malformed: "), F.col("reason"))
        elements = elements.withColumn("reason", F.when(F.col("reason").isNotNull(), F.raise_error(where)))
    return accepted(elements)


def seen_update_ids(polls: DataFrame) -> DataFrame:
    """Distinct ``update_id`` of all elements of valid polls, also of rejected ones, and the first ``polled_at`` of each."""
    valid = parsed_polls(polls).where(F.col("_poll_reason").isNull())
    elements = valid.select("polled_at", F.explode(fx.result_array(F.col("_doc"))).alias("_update"))
    ids = elements.select("polled_at", fx.integral_number(F.col("_update"), "$.update_id").alias("update_id"))
    return ids.where(F.col("update_id").isNotNull()).groupBy("update_id").agg(F.min("polled_at").alias("polled_at"))


def chat_events(polls: DataFrame) -> DataFrame:
    """What every element of a valid poll says about its chat: ``chat_id, update_id, status, since``.

    ``status`` and ``since`` are the bot's membership and its time, null for
    messages. Elements without a chat or an update id are left out.
    """
    valid = parsed_polls(polls).where(F.col("_poll_reason").isNull())
    elements = valid.select(F.explode(fx.result_array(F.col("_doc"))).alias("_update"))
    number = {path: fx.integral_number(F.col("_update"), f"$.{path}") for path in (
        "update_id", "message.chat.id", "edited_message.chat.id", "my_chat_member.chat.id", "my_chat_member.date")}
    written = F.coalesce(number["message.chat.id"], number["edited_message.chat.id"])
    status = F.try_variant_get(F.col("_update"), "$.my_chat_member.new_chat_member.status", "string")
    return elements.select(
        F.coalesce(written, number["my_chat_member.chat.id"]).alias("chat_id"),
        number["update_id"].alias("update_id"),
        F.when(written.isNull(), status).alias("status"),
        F.when(written.isNull(), number["my_chat_member.date"]).alias("since"),
    ).where(F.col("chat_id").isNotNull() & F.col("update_id").isNotNull())


def dated_chat_events(polls: DataFrame) -> DataFrame:
    """What every element of a valid poll says about its chat on which day: ``chat_id, date, update_id, status, is_message``.

    ``date`` is the day in UTC. Elements without a chat, an update id or a time are left out.
    """
    valid = parsed_polls(polls).where(F.col("_poll_reason").isNull())
    elements = valid.select(F.explode(fx.result_array(F.col("_doc"))).alias("_update"))
    number = lambda path: fx.integral_number(F.col("_update"), f"$.{path}")
    kinds = ("message", "edited_message", "my_chat_member")
    about = [F.when(number(f"{k}.chat.id").isNotNull(), F.struct(number(f"{k}.chat.id").alias("chat_id"), number(f"{k}.date").alias("at"), F.lit(k).alias("kind"))) for k in kinds]
    status = F.try_variant_get(F.col("_update"), "$.my_chat_member.new_chat_member.status", "string")
    named = elements.select(F.coalesce(*about).alias("_about"), number("update_id").alias("update_id"), status.alias("status"))
    return named.where(F.col("update_id").isNotNull() & F.col("_about.at").between(*fx.DATED_SECONDS)).select(
        "_about.chat_id", F.date_from_unix_date(F.floor(F.col("_about.at") / 86400).cast("int")).alias("date"), "update_id",
        F.when(F.col("_about.kind") == kinds[2], F.col("status")).alias("status"), (F.col("_about.kind") == kinds[0]).alias("is_message"),
    )


def rejects(polls: DataFrame) -> DataFrame:
    """Rejected polls (``pos`` null) and rejected updates, with the reason."""
    return rejected(classified(polls))


def read_landed_polls(spark, folder: str) -> DataFrame:
    """Feed responses saved as one JSON file per poll, in the ``feed_polls`` layout.

    ``body`` is the whole file text, ``polled_at`` the file's modification
    time (wall clock in the session time zone) and ``poll_id`` a stable
    64-bit hash of the file path and that time.
    """
    raw = spark.read.option("wholetext", True).text(folder)
    modified = F.col("_metadata.file_modification_time")
    return raw.select(
        F.xxhash64(F.col("_metadata.file_path"), modified).alias("poll_id"),
        F.to_timestamp_ntz(F.date_format(modified, "yyyy-MM-dd HH:mm:ss.SSSSSS")).alias("polled_at"),
        F.col("value").alias("body"),
    )
