"""Delivery requests: one outbox row per recipient of a report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cumulus.functions.text import form_encode, query_string

OUTBOX_COLUMNS = ("report_date", "chat_id", "text", "query_string")


def encoded_reports(reports: DataFrame) -> DataFrame:
    """Reports with their text form-encoded once, before it meets the recipients."""
    return reports.select("report_date", "text", form_encode(F.col("text")).alias("_encoded"))


def address(recipients: DataFrame, reports: DataFrame) -> DataFrame:
    """Outbox rows: every recipient of a report date paired with that date's report.

    ``recipients`` carries ``report_date`` and ``chat_id``; ``reports`` has
    one row per report date. The pairing is an equi-join on the date, and
    the text is encoded per report, not per recipient. The reports are
    broadcast: one row of at most k short lines per date, a size set by the
    calendar. Shuffling the recipients on the date instead would send every
    recipient of a date to a single task.
    """
    encoded = F.broadcast(encoded_reports(reports))
    joined = recipients.select("report_date", "chat_id").join(encoded, "report_date", "inner")
    return joined.select(
        "report_date", "chat_id", "text",
        query_string(F.col("chat_id"), F.col("_encoded")).alias("query_string"),
    )
