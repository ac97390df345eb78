"""Column expressions for raw snapshot cells.

Snapshot files arrive as CSV text. Every cell is kept as the raw string
bound to its header name; these expressions decide which cells count as
missing and which count cells are whole numbers, and turn the rest into
typed values. All of them are built-in Spark expressions, so they run
inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell texts that mean "no value", as the common CSV readers treat them
# (an empty cell is missing as well).
NULL_TOKENS = (
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "N/A", "NA", "NULL", "NaN", "n/a", "nan", "null",
)

# The four cumulative measures, as named in the snapshot header, in the
# order in which offending cells are listed.
COUNT_COLUMNS = ("Confirmed", "Deaths", "Recovered", "Active")


def is_missing(cell: Column) -> Column:
    """True when a raw cell is null, empty or one of the missing-value tokens."""
    return F.coalesce(cell.isin("", *NULL_TOKENS), F.lit(True))


def clean_text(cell: Column) -> Column:
    """The cell as text, or null when it is a missing value. Text is kept exactly."""
    return F.when(~is_missing(cell), cell)


def parse_count(cell: Column) -> Column:
    """BIGINT value of a whole-count cell; null for missing or malformed cells.

    A whole count is an optional minus sign, digits, and optionally a point
    followed by zeros only ("28.0" is 28, "12.5" is not a count). No
    missing-value token looks like that, so one regular expression both
    validates and extracts the digits. Most cells hold digits only and are
    cast without it.
    """
    only_digits = F.translate(cell, "0123456789", "") == ""
    digits = F.when(only_digits, cell).otherwise(F.regexp_extract(cell, r"^(-?[0-9]+)(?:\.0+)?\z", 1))
    return F.nullif(digits, F.lit("")).try_cast("bigint")


def is_bad_count(cell: Column) -> Column:
    """True when a cell is present but is not a whole number that fits in BIGINT."""
    return ~is_missing(cell) & parse_count(cell).isNull()
