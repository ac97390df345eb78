"""Rendering ranked rows into the report message."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cumulus.functions.dates import report_label
from cumulus.functions.text import DEFAULT_TITLE, TABLE_SEPARATOR, message, table_field, table_header, table_line


def table_text(
    ranked: DataFrame,
    report_dates: DataFrame,
    name_col: str = "country",
    value_col: str = "growth",
    sep: str = TABLE_SEPARATOR,
) -> DataFrame:
    """One ``(report_date, table)`` row per date of ``report_dates``.

    The table is the header line and one line per ranked row in
    ``position`` order; every line ends in a line feed. A date with no
    ranked rows gets the header line alone, which is why the lines are
    left-joined onto the list of dates. Each group holds at most k lines.
    """
    lines = ranked.select(
        "report_date", "position",
        table_line(table_field(F.col(name_col), sep), F.col(value_col).cast("string"), sep=sep).alias("_line"),
    )
    body = lines.groupBy("report_date").agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("position", "_line"))), lambda x: x["_line"]),
            "",
        ).alias("_body")
    )
    header = F.lit(table_header(sep))
    return report_dates.select("report_date").join(body, "report_date", "left").select(
        "report_date", F.concat(header, F.coalesce(F.col("_body"), F.lit(""))).alias("table")
    )


def report_messages(tables: DataFrame, title: str = DEFAULT_TITLE) -> DataFrame:
    """``(report_date, text)``: the message for every rendered table."""
    return tables.select(
        "report_date", message(title, report_label(F.col("report_date")), F.col("table")).alias("text")
    )
