"""Text expressions for the report message and its delivery requests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Title line of the daily message.
DEFAULT_TITLE = "TOP_10 countries for the incidence of the COVID-19"
# Separator of the report table: U+27A8 (heavy concave-pointed black rightwards arrow).
TABLE_SEPARATOR = "➨"
# Header line of the report table.
TABLE_HEADER = ("Country", "Growth")


def table_field(value: Column, sep: str = TABLE_SEPARATOR) -> Column:
    """Quote a table field only when it holds the separator, a quote, CR or LF.

    Inner double quotes are doubled, as in CSV.
    """
    needs_quotes = value.contains(sep) | value.contains('"') | value.contains("\r") | value.contains("\n")
    quoted = F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(needs_quotes, quoted).otherwise(value)


def table_line(*fields: Column, sep: str = TABLE_SEPARATOR) -> Column:
    """One table line, fields joined by the separator, ending in a line feed."""
    return F.concat(F.concat_ws(sep, *fields), F.lit("\n"))


def table_header(sep: str = TABLE_SEPARATOR, names: tuple[str, ...] = TABLE_HEADER) -> str:
    """The header line of the report table."""
    return sep.join(names) + "\n"


def message(title: Column | str, label: Column, table: Column) -> Column:
    """Compose the report message: title, date label and table text."""
    title_col = F.lit(title) if isinstance(title, str) else title
    return F.concat(
        F.lit(" "), title_col, F.lit(" \n\nReport for: "), label, F.lit("\n\n"), table
    )


def form_encode(value: Column) -> Column:
    """application/x-www-form-urlencoded encoding of a string column.

    Keeps A-Z, a-z, 0-9, '_', '.', '-' and '~', writes a space as '+', and
    every other UTF-8 byte as '%XX' with upper-case hex digits. Spark's
    ``url_encode`` keeps '*' and escapes '~'; the two replacements below
    turn its output into this encoding.
    """
    encoded = F.url_encode(value)
    return F.replace(F.replace(encoded, F.lit("*"), F.lit("%2A")), F.lit("%7E"), F.lit("~"))


def query_string(chat_id: Column, encoded_text: Column) -> Column:
    """``chat_id=<id>&text=<text>`` with an already encoded text."""
    return F.concat(
        F.lit("chat_id="), form_encode(chat_id.cast("string")), F.lit("&text="), encoded_text
    )
