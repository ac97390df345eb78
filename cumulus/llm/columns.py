"""Small column helpers shared by the operators."""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def free_name(frame: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column is called so."""
    taken = {c.lower() for c in frame.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def with_free_names(docs: DataFrame, names: tuple[str, ...], change: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What ``change`` makes of the documents, without its columns ``names`` but with those that ``docs`` had under these names."""
    own = {c: free_name(docs, f"own_{c}") for c in docs.columns if c.lower() in names}
    return change(docs.withColumnsRenamed(own)).drop(*names).withColumnsRenamed({new: c for c, new in own.items()})


def held_out(doc_id: Column, parts: int, part: int) -> Column:
    """Whether crc32 of the id as text leaves the remainder ``part``; a null id counts as empty text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % parts == part


def all_of(conditions) -> Column:
    return functools.reduce(lambda a, b: a & b, conditions)
