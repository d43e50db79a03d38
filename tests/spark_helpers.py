"""Shared helpers of the tests: data folders and row comparison with DuckDB."""

import math
import os

import duckdb

TABLES = ("portfolio", "member_profiles", "transcript", "transcript_late", "events", "customer")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def scale_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits=6):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, list):
        return tuple(_norm(x, digits) for x in v)
    return v


def rows_of_spark(df, digits=6):
    return sorted((tuple(_norm(v, digits) for v in r) for r in df.collect()), key=repr)


def rows_of_duck(con, sql, digits=6):
    return sorted((tuple(_norm(v, digits) for v in r) for r in con.execute(sql).fetchall()),
                  key=repr)


def assert_same_rows(df, con, sql, digits=6):
    got = rows_of_spark(df, digits)
    want = rows_of_duck(con, sql, digits)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert len(g) == len(w)
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6), (g, w)
            else:
                assert a == b, (g, w)
