"""Ordering, top-k and positional numbering.

Three ways to number rows, by the size of what is ranked:

* :func:`top_k` keeps the first k rows of one ranking. Spark plans it as
  ``TakeOrderedAndProject``: every task keeps its own k best rows and one
  final merge sees at most k rows per task.
* :func:`top_k_per` does the same for every group (for example every
  report date) with ``row_number`` and a filter, which Spark turns into a
  ``WindowGroupLimit`` before the shuffle.
* :func:`sequence_number` numbers a whole table 0..n-1 in a total order
  without moving it into one task: the rows are range-partitioned and
  sorted, each task numbers its own rows, and the per-partition counts
  (one row per partition) give every partition its offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cumulus.operators.compare import DELTA_ORDER
from cumulus.session import shared_root

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def mover_order(keys: Sequence[str] = ("country",), deltas: Sequence[str] = DELTA_ORDER) -> list[Column]:
    """Largest growth first: each delta descending, then the keys ascending by code point."""
    return [F.col(f"{d}_add").desc() for d in deltas] + [F.col(k).asc() for k in keys]


def top_k(df: DataFrame, order: Sequence[Column], k: int = 10, position: str = "position") -> DataFrame:
    """The first ``k`` rows in ``order`` with a 0-based ``position``; ties at the cut are not extended."""
    head = df.orderBy(*order).limit(k)
    numbered = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(*order)) - 1
    return head.withColumn(position, numbered.cast("bigint"))


def top_k_per(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int = 10, position: str = "position"
) -> DataFrame:
    """The first ``k`` rows of every group, numbered from 0 within the group."""
    rank = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return (
        df.withColumn("_rank", rank)
        .where(F.col("_rank") <= k)
        .withColumn(position, (F.col("_rank") - 1).cast("bigint"))
        .drop("_rank")
    )


def sequence_number(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Number all rows 0..n-1 in ``order``, which must be a total order.

    The numbered rows are checkpointed (to the session's checkpoint folder)
    so that the per-partition counts and the rows they offset come from
    the same materialised partitions.
    """
    spark = df.sparkSession
    shared_root(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    tagged = ordered.withColumn("_mid", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright(F.col("_mid"), _LOCAL_BITS)
    local = F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    counts = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(F.lit(0)).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    # ``offsets`` has one row per partition of ``ordered``: its size is bounded
    # by the shuffle partition count, not by the data.
    joined = tagged.join(F.broadcast(offsets), part == F.col("_part"), "inner")
    return joined.withColumn(name, (F.col("_offset") + local).cast("bigint")).drop(
        "_mid", "_part", "_offset"
    )
