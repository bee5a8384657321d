"""Helpers to compare Spark results with DuckDB reference SQL."""

from __future__ import annotations

import math

import duckdb

TABLES = ("transactions", "customers", "model_data", "score_requests", "prediction_log")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", v)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("f", float(v))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if v is None:
        return ("0",)
    return ("s", str(v))


def _key(row):
    return tuple(("~",) if x is None else (x[0], round(x[1], 6)) if x[0] == "f" else x for x in row)


def same_rows(got: list[tuple], want: list[tuple], rel: float = 1e-9) -> str | None:
    """None when the two multisets of rows agree (floats within ``rel``), else a message."""
    if len(got) != len(want):
        return f"row counts differ: {len(got)} vs {len(want)}"
    g = sorted((tuple(_norm(v) for v in r) for r in got), key=_key)
    w = sorted((tuple(_norm(v) for v in r) for r in want), key=_key)
    for a, b in zip(g, w):
        if len(a) != len(b):
            return f"column counts differ: {a} vs {b}"
        for x, y in zip(a, b):
            if x[0] == "f" and y[0] == "f":
                if not math.isclose(x[1], y[1], rel_tol=rel, abs_tol=1e-9) and not (
                    math.isinf(x[1]) and x[1] == y[1]
                ):
                    return f"value differs: {a} vs {b}"
            elif x != y:
                return f"value differs: {a} vs {b}"
    return None
