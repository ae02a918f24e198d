"""Compare a Spark result with DuckDB DuckDB statements over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd


def duckdb_rows(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    try:
        return con.execute(sql).fetchdf()
    finally:
        con.close()


def _normal(value):
    if value is None or value is pd.NA or value is pd.NaT:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        value = value.item()
    if isinstance(value, pd.Timestamp):
        value = value.to_pydatetime()
    return value


def _sort_key(row):
    return tuple((True, "", 0) if v is None
                 else (False, type(v).__name__, round(v, 6) if isinstance(v, float) else v)
                 for v in row)


def rows_of(frame: pd.DataFrame) -> list[tuple]:
    out = []
    for record in frame.itertuples(index=False, name=None):
        out.append(tuple(_normal(v) for v in record))
    return sorted(out, key=_sort_key)


def same_value(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
        except (TypeError, ValueError):
            return False
    return a == b


def assert_same_rows(spark_df, folder: str, sql: str, columns: list[str] | None = None):
    """The Spark frame and the DuckDB statement return the same multiset of rows."""
    got = spark_df.toPandas()
    want = duckdb_rows(folder, sql)
    columns = columns or list(got.columns)
    assert list(got.columns) == columns, f"columns {list(got.columns)} != {columns}"
    want = want[columns]
    got_rows, want_rows = rows_of(got), rows_of(want)
    assert len(got_rows) == len(want_rows), f"{len(got_rows)} rows != {len(want_rows)} rows"
    for g, w in zip(got_rows, want_rows):
        assert all(same_value(a, b) for a, b in zip(g, w)), f"{g} != {w}"
    return len(got_rows)


def collected(df) -> list[tuple]:
    return rows_of(df.toPandas())


def assert_frames_equal(a, b):
    """Two Spark frames hold the same multiset of rows (floats compared closely)."""
    ra, rb = collected(a), collected(b)
    assert len(ra) == len(rb), f"{len(ra)} rows != {len(rb)} rows"
    for x, y in zip(ra, rb):
        assert all(same_value(p, q) for p, q in zip(x, y)), f"{x} != {y}"


def assert_subset(a, b):
    """Every row of frame ``a`` is a row of frame ``b``."""
    rb = collected(b)
    for x in collected(a):
        assert any(all(same_value(p, q) for p, q in zip(x, y)) for y in rb), f"{x} missing"
