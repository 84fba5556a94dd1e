"""Compare a Spark job's rows with DuckDB's rows for equivalent SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["card_txn", "txn_export_raw", "generated_txn", "model_scores", "feature_catalog"]


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, "%.6e" % v if math.isfinite(v) else str(v)))
        elif isinstance(v, tuple):
            out.append((2, "nan"))
        else:
            out.append((3, str(v)))
    return out


def _close(a, b, rel: float, abs_tol: float) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, (float, int)):
        a, b = float(a), float(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same_rows(spark_df, data_dir: str, sql: str, rel: float = 1e-7, abs_tol: float = 1e-9,
                     check_names: bool = True) -> None:
    """The Spark DataFrame and the SQL return the same bag of rows, doubles within tolerance."""
    names, duck = duck_rows(data_dir, sql)
    if check_names:
        assert list(spark_df.columns) == names, (spark_df.columns, names)
    ours = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    theirs = [tuple(_norm(v) for v in r) for r in duck]
    assert len(ours) == len(theirs), (len(ours), len(theirs))
    ours.sort(key=_sort_key)
    theirs.sort(key=_sort_key)
    for a, b in zip(ours, theirs):
        assert len(a) == len(b)
        for x, y in zip(a, b):
            assert _close(x, y, rel, abs_tol), (a, b)
