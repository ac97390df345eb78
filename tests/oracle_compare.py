"""Compare a job's rows with DuckDB rows of its SQL statement."""

from __future__ import annotations

import math

import duckdb

TABLES = ("snapshot_files", "snapshot_rows", "feed_polls", "subscribers")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(value):
    if isinstance(value, float):
        return "nan" if math.isnan(value) else round(value, 9)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def canonical(rows) -> list:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)
