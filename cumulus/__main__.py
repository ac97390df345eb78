"""Run one job from the command line and write or show its result.

    python -m cumulus daily_report_delivery --tables /data/landed \\
        --workspace /shared/cumulus --param run_date=2031-05-31

``--output`` writes the job's result as Parquet; without it the first rows
are shown. ``--param name=value`` passes a keyword argument to the job.

    python -m cumulus report_stream --tables /data/landed --arrivals /data/manifests \\
        --workspace /shared/cumulus --checkpoint /shared/progress --continuous

A stream takes what has arrived since its last run and ends, or goes on with
``--continuous``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from cumulus.plans import areas, delivery, forecast, history, ingest, reports, resends, subscribers
from cumulus.streaming.delivery import delivery_stream
from cumulus.streaming.ingest import ingest_stream
from cumulus.streaming.registry import registry_stream
from cumulus.streaming.reports import report_stream

JOBS = {
    name: getattr(module, name)
    for module, names in (
        (ingest, ("snapshot_file_audit", "late_snapshot_files", "snapshot_ingest", "snapshot_row_rejects",
                  "rollup_table_refresh", "snapshot_coverage", "snapshot_quality_report")),
        (reports, ("country_rollup_history", "snapshot_pair_scan", "progress_table", "top_movers",
                   "full_movers_ranking", "weekly_top_movers", "province_top_movers", "unmatched_countries",
                   "daily_top_movers_report", "fatality_ratio_movers")),
        (history, ("daily_delta_history", "daily_top_k_history", "report_backfill", "negative_delta_countries",
                   "correction_impact", "country_key_variants")),
        (subscribers, ("feed_update_extract", "feed_rejects", "first_seen_chat_ids", "new_subscribers",
                       "subscriber_registration", "recipient_list", "duplicate_registry_ids", "missed_feed_updates",
                       "unreachable_recipients", "audience_history")),
        (areas, ("area_version_history", "seven_day_incidence", "nearby_incidence", "case_curves", "growth_breakdown")),
        (forecast, ("case_forecast",)),
        (resends, ("report_resends",)),
        (delivery, ("delivery_requests", "report_outbox_write", "daily_report_delivery", "delivery_history",
                      "delivery_audit")),
    )
    for name in names
}
STREAMS = {
    "ingest_stream": ingest_stream,
    "report_stream": report_stream,
    "registry_stream": registry_stream,
    "delivery_stream": delivery_stream,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="cumulus", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS | STREAMS))
    parser.add_argument("--tables", required=True, help="folder holding the landed tables")
    parser.add_argument("--workspace", help="folder for the job's own tables (jobs that write)")
    parser.add_argument("--param", action="append", default=[], help="keyword argument as name=value")
    parser.add_argument("--output", help="write the result as Parquet to this folder")
    parser.add_argument("--arrivals", help="streams: folder where landing manifests or polls arrive")
    parser.add_argument("--checkpoint", help="streams: folder for their progress")
    parser.add_argument("--continuous", action="store_true", help="streams: go on until stopped")
    args = parser.parse_args(argv)
    if args.job in STREAMS and not (args.arrivals and args.checkpoint and args.workspace):
        parser.error(f"{args.job} needs --arrivals, --checkpoint and --workspace")
    kwargs = dict(p.split("=", 1) for p in args.param)
    if args.workspace:
        kwargs["workspace"] = args.workspace
    spark = SparkSession.builder.appName(f"cumulus-{args.job}").getOrCreate()
    if args.job in STREAMS:
        kwargs |= {"landing_dir" if args.job != "registry_stream" else "poll_dir": args.arrivals}
        result = STREAMS[args.job](spark, args.tables, checkpoint=args.checkpoint, continuous=args.continuous, **kwargs)
    else:
        result = JOBS[args.job](spark, args.tables, **kwargs)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
