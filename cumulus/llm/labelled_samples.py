"""A bounded sample of labelled texts, drawn evenly from each label."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows_per_label: int) -> pa.Table:
    """``text``, ``label`` (0 or 1) and ``weight`` of about ``rows_per_label`` rows of each label.

    ``labels`` has ``doc_id`` and the label. Ids are drawn by a hash, before any text is read; the drawn
    ones are so few that they go to every task. A weight is how many labelled rows a drawn one stands for.
    Null ids and labels are left out; where an id has several labels, the largest counts.
    """
    known = labels.where(F.col(label).isin(0, 1)).dropna(subset=["doc_id"]).groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
    known = known.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    parts = F.create_map(*(F.lit(x) for row in known.groupBy("label").count().collect() for x in (row["label"], 1 + row["count"] // rows_per_label)), F.lit(-1), F.lit(1))
    drawn = known.withColumn("weight", parts[F.col("label")]).where(F.pmod(F.xxhash64("doc_id"), F.col("weight")) == 0)
    return docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").orderBy("doc_id", "text").select("text", "label", "weight").toArrow()
