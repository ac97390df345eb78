"""Runs of missing numbers in a sequence."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Ids are compared with their neighbours in blocks of 2**20 successive numbers.
BLOCK_BITS = 20


def missing_runs(seen: DataFrame) -> DataFrame:
    """Longest runs of ids between two seen ones; ``seen`` has distinct ``update_id`` with ``polled_at``.

    Each block is sorted by itself. Only the last id of every block, one row
    for up to a million ids, goes through a single task that hands it to the
    next block.
    """
    blocks = seen.select(F.shiftright("update_id", BLOCK_BITS).alias("_block"), F.struct("update_id", "polled_at").alias("_seen"))
    ends = blocks.groupBy("_block").agg(F.max("_seen").alias("_end"))
    handed = ends.select("_block", F.lag("_end").over(Window.orderBy("_block")).alias("_handed"))
    earlier = F.lag("_seen").over(Window.partitionBy("_block").orderBy("_seen"))
    pairs = blocks.join(handed, "_block").select("_seen", F.coalesce(earlier, F.col("_handed")).alias("_before"))
    first, last = F.col("_before.update_id") + 1, F.col("_seen.update_id") - 1
    return pairs.where(first < F.col("_seen.update_id")).select(
        first.alias("first_id"), last.alias("last_id"), (last - first + 1).alias("missing"),
        F.col("_before.polled_at").alias("seen_before"), F.col("_seen.polled_at").alias("seen_after"),
    )
