"""Helpers comparing a Spark DataFrame with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import decimal
from pathlib import Path

import duckdb

TABLES = (
    "ledger_postings",
    "statement_files",
    "contribution_archives",
    "treasuries",
    "rule_book",
    "report_layout",
    "report_columns",
    "subtotal_groups",
    "subtotal_anchors",
    "row_styles",
)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        p = Path(folder) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return decimal.Decimal(repr(v)).normalize()
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bytearray):
        return bytes(v)
    return v


def rows_of(records) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in records), key=repr)


def assert_same(spark_df, folder: str, sql: str) -> int:
    con = duck(folder)
    expected = con.execute(sql).fetchall()
    got = [tuple(r) for r in spark_df.collect()]
    e, g = rows_of(expected), rows_of(got)
    assert len(g) == len(e), f"{len(g)} rows, expected {len(e)}"
    for a, b in zip(g, e):
        assert a == b, f"{a} != {b}"
    return len(g)
