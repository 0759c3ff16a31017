"""Small helpers shared by the tests."""

from __future__ import annotations

import math

import duckdb
import pyarrow.parquet as pq


def rows_of(df, order=None):
    """Collect a Spark DataFrame as a sorted list of tuples (None sorts first)."""
    out = [tuple(r) for r in df.collect()]
    return sorted(out, key=sort_key) if order is None else out


def sort_key(row):
    return tuple((v is not None, v) if not isinstance(v, list) else (True, tuple(v)) for v in row)


def records(data_dir, table, columns=None):
    """A table as a list of dicts, read without Spark."""
    t = pq.read_table(f"{data_dir}/{table}.parquet", columns=columns)
    return t.to_pylist()


def approx_equal(a, b, rel=1e-9):
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if len(x) != len(y):
            return False
        for u, v in zip(x, y):
            if isinstance(u, float) or isinstance(v, float):
                if u is None or v is None:
                    if u is not v:
                        return False
                elif not math.isclose(u, v, rel_tol=rel, abs_tol=1e-12):
                    return False
            elif u != v:
                return False
    return True


def duckdb_rows(data_dir, sql, tables=("test_executions", "test_runs", "suites", "result_files", "triage_labels")):
    """Run SQL in DuckDB with the data set's tables registered as views."""
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return [tuple(r) for r in con.execute(sql).fetchall()]
