"""The command-line runner runs a job and writes its result."""

from __future__ import annotations

from cumulus.__main__ import JOBS, main
from cumulus.plans import subscribers


def test_every_job_is_runnable_by_name():
    assert {"daily_report_delivery", "top_movers", "report_backfill", "subscriber_registration"} <= set(JOBS)


def test_runs_a_job_into_parquet(spark, sf001, tmp_path):
    out = str(tmp_path / "top")
    main(["top_movers", "--tables", sf001, "--param", "report_date=2031-05-30", "--output", out])
    rows = spark.read.parquet(out).collect()
    assert sorted(r.position for r in rows) == list(range(10))


def test_runs_a_stream(spark, sf001, scratch):
    spark.read.parquet(f"{sf001}/feed_polls.parquet").coalesce(1).write.parquet(f"{scratch}/polls")
    main(["registry_stream", "--tables", sf001, "--arrivals", f"{scratch}/polls", "--workspace", f"{scratch}/ws",
          "--checkpoint", f"{scratch}/progress", "--output", f"{scratch}/out"])
    new = subscribers.new_subscribers(spark, sf001)
    assert sorted(spark.read.parquet(f"{scratch}/out").collect()) == sorted(new.collect())
