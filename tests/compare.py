"""Compare a Spark DataFrame with DuckDB's answer to a SQL statement over the same tables."""

from __future__ import annotations

import os

import duckdb
import pandas as pd

TABLES = ("posts", "feed_lines", "socket_lines", "kafka_messages", "feed_filters")


def duckdb_result(sql: str, table_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = f"{table_dir}/{name}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _cell(v):
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if v is None or (not hasattr(v, "__len__") and pd.isna(v)):
        return None
    return str(v)


def _normalize(df: pd.DataFrame) -> pd.DataFrame:
    out = pd.DataFrame(index=range(len(df)))
    for c in df.columns:
        s = df[c].reset_index(drop=True)
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            s = s.astype("datetime64[us]").astype(str)
        elif pd.api.types.is_float_dtype(s):
            s = s.round(9).astype(str)
        else:
            s = s.map(_cell).astype(str)
        out[c] = s
    return out.sort_values(list(out.columns)).reset_index(drop=True)


def assert_same_rows(spark_df, expected: pd.DataFrame) -> None:
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    assert len(got) == len(expected), (len(got), len(expected))
    g, e = _normalize(got), _normalize(expected)
    diff = (g != e).any(axis=1)
    assert not diff.any(), f"{int(diff.sum())} differing rows, first:\n{g[diff].head(3)}\n{e[diff].head(3)}"
