"""DuckDB statements of what the batch jobs return, for comparing results.

Each job with a SQL statement of its result has a ``.sql`` file in the
``sql`` folder beside this module, named after the job. The statements
run over DuckDB views named after the input tables (``snapshot_files``,
``snapshot_rows``, ``feed_polls``, ``subscribers``) and share the view
files ``landing_views.sql``, ``line_views.sql`` and ``feed_views.sql``.
"""

from __future__ import annotations

import re
from pathlib import Path

from cumulus.functions.cells import NULL_TOKENS

SQL_DIR = Path(__file__).with_name("sql")
_LINE_VIEWS = ("raw_lines", "typed", "rollup_ratio", "rollup", "progress", "ranked")


def _read(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def _body(name: str) -> str:
    lines = [line for line in _read(name).splitlines() if not line.startswith("--")]
    return "\n".join(lines).strip()


def _tokens() -> str:
    return ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)


def _line_views(landing: str = "current_landing", lag: int = 1, suffix: str = "") -> str:
    text = _body("line_views").replace("{tokens}", _tokens()).replace("{landing}", landing)
    text = text.replace("{lag}", str(lag))
    if suffix:
        for view in _LINE_VIEWS:
            text = re.sub(rf"\b{view}\b(?=\s+(AS|c|p|WHERE|GROUP|$|\)))", f"{view}{suffix}", text)
    return text


def _view(name: str, sql: str) -> str:
    return f"{name} AS (\n{sql}\n)"


def snapshot_sql(final: str, lag: int = 1, with_reports: bool = False) -> str:
    """``final`` preceded by the snapshot views (current landing per date)."""
    views = [_body("landing_views"), _line_views(lag=lag)]
    if with_reports:
        views.append(_view("report_messages", _body("report_messages")))
    return "WITH " + ",\n".join(views) + "\n" + final


def feed_sql(final: str, with_reports: bool = False) -> str:
    """``final`` preceded by the feed views (and the snapshot views when needed)."""
    views = [_body("feed_views")]
    if with_reports:
        views = [_body("landing_views"), _line_views(), _view("report_messages", _body("report_messages"))] + views
    return "WITH " + ",\n".join(views) + "\n" + final


def correction_sql() -> str:
    """Rankings with first landings beside rankings with current landings."""
    views = [
        _body("landing_views"),
        _line_views("first_landing", suffix="_first"),
        _line_views("current_landing"),
        _view("first_top", "SELECT report_date, CAST(position AS BIGINT) AS position, country, "
                           "confirmed_add AS growth FROM ranked_first WHERE position < 10"),
        _view("current_top", "SELECT report_date, CAST(position AS BIGINT) AS position, country, "
                             "confirmed_add AS growth FROM ranked WHERE position < 10"),
    ]
    return "WITH " + ",\n".join(views) + "\n" + _body("correction_impact")


def oracle_queries() -> dict[str, str]:
    """Job name to DuckDB SQL of its expected rows."""
    snapshot_jobs = [
        "country_rollup_history", "snapshot_ingest", "snapshot_row_rejects", "snapshot_pair_scan",
        "progress_table", "daily_delta_history", "top_movers", "full_movers_ranking", "daily_top_k_history",
        "negative_delta_countries", "country_key_variants", "unmatched_countries", "snapshot_file_audit",
        "late_snapshot_files", "province_top_movers", "snapshot_coverage", "fatality_ratio_movers", "case_forecast",
    ]
    out = {name: snapshot_sql(_body(name)) for name in snapshot_jobs}
    out["rollup_table_refresh"] = out["country_rollup_history"]
    out["weekly_top_movers"] = snapshot_sql(_body("weekly_top_movers"), lag=7)
    for name in ("daily_top_movers_report", "report_backfill"):
        out[name] = snapshot_sql(_body(name), with_reports=True)
    out["correction_impact"] = correction_sql()
    for name in ("feed_update_extract", "feed_rejects", "first_seen_chat_ids", "new_subscribers",
                 "recipient_list", "duplicate_registry_ids"):
        out[name] = feed_sql(_body(name))
    out["subscriber_registration"] = out["new_subscribers"]
    out["delivery_requests"] = feed_sql(_body("delivery_requests"), with_reports=True)
    out["delivery_audit"] = feed_sql(_body("delivery_audit"), with_reports=True)
    return out
