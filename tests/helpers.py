"""Comparison helpers: run reference SQL in DuckDB and compare result sets."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = [
    "reviews", "review_links", "review_platforms", "review_children", "submissions", "people",
    "ref_records", "tasks", "task_assignments", "batch_files", "load_requests", "load_marks", "assignment_changes",
]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck_rows(root: str, sql: str, params: dict | None = None) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql, params or {})
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return int(v) if v == v.to_integral_value() else float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = [tuple(r) for r in df.collect()]
    return df.columns, rows


def assert_same(df, expected_cols, expected_rows, columns: list[str] | None = None):
    """Spark result equals the expected rows as a multiset (on ``columns``)."""
    cols, rows = spark_rows(df)
    use = columns or list(expected_cols)
    si = [cols.index(c) for c in use]
    ei = [list(expected_cols).index(c) for c in use]
    got = Counter(tuple(_norm(r[i]) for i in si) for r in rows)
    want = Counter(tuple(_norm(r[i]) for i in ei) for r in expected_rows)
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(
            f"rows differ: {sum(got.values())} vs {sum(want.values())}\n"
            f"unexpected: {extra}\nmissing: {missing}"
        )


def frame(spark, table: str, rows: list[dict]):
    """A DataFrame of ``table``'s raw schema from partial rows (others NULL)."""
    from govtables.schemas import RAW_SCHEMAS

    schema = RAW_SCHEMAS[table]
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)
