"""Stream jobs end with the same tables as the batch jobs, across restarts and any arrival order."""

from __future__ import annotations

import json
from urllib.parse import urlencode

from pyspark.sql import functions as F
from cumulus.plans import history, ingest, subscribers
from cumulus.streaming.delivery import delivery_stream
from cumulus.streaming.reports import report_stream
from tests.builders import at
from tests.oracle_compare import canonical


def _arrive(df, folder, pieces, *order):
    df.repartitionByRange(pieces, *order).write.mode("append").parquet(folder)


def _split(df, col, cut):
    return df.where(F.col(col) <= F.lit(cut)), df.where(F.col(col) > F.lit(cut))


def test_report_stream_handles_out_of_order_arrival(spark, sf001, scratch, tmp_path):
    files = spark.read.parquet(f"{sf001}/snapshot_files.parquet")
    arrivals = f"{scratch}/landings"
    # Newest landings arrive first: corrections precede the files they replace.
    _arrive(files.where(F.col("landed_at") > F.lit("2031-04-20 00:00:00")), arrivals, 2, "landed_at")
    _arrive(files.where(F.col("landed_at") <= F.lit("2031-04-20 00:00:00")), arrivals, 2, "landed_at")
    streamed = report_stream(spark, sf001, arrivals, f"{scratch}/ws", f"{scratch}/cp", files_per_batch=2)
    batch = history.report_backfill(spark, sf001, str(tmp_path))
    assert canonical(streamed.collect()) == canonical(batch.collect())


def test_delivery_stream_addresses_every_report(spark, sf001, scratch, tmp_path):
    files = spark.read.parquet(f"{sf001}/snapshot_files.parquet")
    arrivals = f"{scratch}/landings"
    _arrive(files, arrivals, 3, "landed_at")
    outbox = delivery_stream(spark, sf001, arrivals, f"{scratch}/ws", f"{scratch}/cp", files_per_batch=3)
    stored = spark.read.parquet(f"{sf001}/subscribers.parquet").count()
    counts = {r.report_date: r.n for r in outbox.groupBy("report_date").agg(F.count(F.lit(1)).alias("n")).collect()}
    backfill = history.report_backfill(spark, sf001, str(tmp_path))
    texts = {r.report_date: r.text for r in backfill.collect()}
    assert set(counts) == set(texts)
    assert set(counts.values()) == {stored}
    for row in outbox.collect():
        assert row.text == texts[row.report_date]
        assert row.query_string == urlencode({"chat_id": row.chat_id, "text": row.text})
