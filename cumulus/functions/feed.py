"""JSON expressions over chat update feed responses.

A poll body is parsed once into a VARIANT; its ``result`` array is read as
an array of variants so that every update keeps its own raw structure.
The checks below tell malformed polls and updates apart without any
Python code.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Reasons recorded for rejected polls and updates.
INVALID_JSON = "invalid_json"
NO_RESULT = "no_result"
NO_MESSAGE = "no_message"
BAD_CHAT_ID = "bad_chat_id"

# Unix seconds of the years 1 to 9999.
DATED_SECONDS = (-62135596800, 253402300799)

_INT64_MIN = -(2**63)
_INT64_MAX = 2**63 - 1
_NUMERIC_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")
_END_OF_BODY = "end-of-body"


def accept_repeated_keys(spark: SparkSession) -> None:
    """Let objects repeat a key, as most JSON parsers do; its last value counts."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_body(body: Column) -> Column:
    """VARIANT of an array that holds the poll body and an end mark, or null when the body is not valid JSON.

    The mark shows where the body ends: text behind its closing brace either
    breaks the array or moves the mark.
    """
    return F.try_parse_json(F.concat(F.lit("["), body, F.lit(f',"{_END_OF_BODY}"]')))


def is_json_object(parsed: Column) -> Column:
    """True when the body parsed and is one JSON object."""
    kind = F.schema_of_variant(F.try_variant_get(parsed, "$[0]", "variant"))
    marked = F.try_variant_get(parsed, "$[1]", "string") == _END_OF_BODY
    alone = F.try_variant_get(parsed, "$[2]", "variant").isNull()
    return F.coalesce(kind.startswith("OBJECT") & marked & alone, F.lit(False))


def result_array(parsed: Column) -> Column:
    """The ``result`` member as ARRAY<VARIANT>, or null when it is absent or not an array."""
    return F.try_variant_get(parsed, "$[0].result", "array<variant>")


def poll_reject_reason(parsed: Column) -> Column:
    """Why a poll is rejected, or null for a valid poll."""
    return (
        F.when(~is_json_object(parsed), F.lit(INVALID_JSON))
        .when(result_array(parsed).isNull(), F.lit(NO_RESULT))
    )


def has_message(update: Column) -> Column:
    """True when an update carries a ``message`` object."""
    return F.try_variant_get(update, "$.message", "struct<chat:variant>").isNotNull()


def integral_number(update: Column, path: str) -> Column:
    """The member at ``path`` as BIGINT when it is an integral JSON number in 64-bit range."""
    raw = F.try_variant_get(update, path, "variant")
    kind = F.schema_of_variant(raw)
    numeric = kind.isin(*_NUMERIC_TYPES) | kind.startswith("DECIMAL")
    exact = F.try_variant_get(raw, "$", "decimal(38,10)")
    # Tested on the number as written or as a double, before any rounding to fewer digits.
    double = F.try_variant_get(raw, "$", "double")
    whole = F.try_variant_get(raw, "$", "string").rlike(r"^-?[0-9]+(\.0+)?\z") | (kind.isin("FLOAT", "DOUBLE") & (double == F.rint(double)))
    integral = whole & exact.between(_INT64_MIN, _INT64_MAX)
    return F.when(raw.isNotNull() & numeric & integral, exact.cast("bigint"))


def chat_id_value(update: Column) -> Column:
    """``message.chat.id``, where it is an integral number."""
    return integral_number(update, "$.message.chat.id")


def update_reject_reason(update: Column, chat_id: Column) -> Column:
    """Why an update is rejected, or null when it yields a chat id."""
    return F.when(~has_message(update), F.lit(NO_MESSAGE)).when(chat_id.isNull(), F.lit(BAD_CHAT_ID))


def update_id_value(update: Column) -> Column:
    """The update's ``update_id`` as BIGINT, null when absent or not a number."""
    return F.try_variant_get(update, "$.update_id", "bigint")
