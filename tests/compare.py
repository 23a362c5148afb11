"""Row comparison between a Spark DataFrame and a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math

import duckdb

TABLES = ["playlists", "playlist_pages", "playlist_refetches", "topic_messages", "landed_objects", "song_table", "song_versions",
          "consumer_offsets"]


def duckdb_rows(base_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def norm(v, json_cols=False):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return int(v) if v == v.to_integral_value() else float(v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def parsed(v):
    if v is None:
        return None
    if isinstance(v, (bytes, bytearray)):
        v = v.decode("utf-8")
    return json.dumps(json.loads(v), sort_keys=True)


def normalized(columns, rows, json_columns=()):
    idx = {c: i for i, c in enumerate(columns)}
    out = []
    for r in rows:
        vals = []
        for c in columns:
            v = r[idx[c]]
            vals.append(parsed(v) if c in json_columns else norm(v))
        out.append(tuple(vals))
    return sorted(out, key=repr)


def compare(df, base_dir: str, sql: str, json_columns=()):
    """Return None when the Spark rows equal the SQL rows (as multisets), else a short diff text."""
    cols, expected = duckdb_rows(base_dir, sql)
    spark_cols = df.columns
    if sorted(cols) != sorted(spark_cols):
        return f"columns differ: spark {spark_cols} vs sql {cols}"
    got = df.select(*cols).collect()
    a = normalized(cols, [tuple(r) for r in got], json_columns)
    b = normalized(cols, expected, json_columns)
    if a == b:
        return None
    sa, sb = set(map(repr, a)), set(map(repr, b))
    only_spark = [x for x in a if repr(x) not in sb][:3]
    only_sql = [x for x in b if repr(x) not in sa][:3]
    return (f"rows differ: spark {len(a)} vs sql {len(b)}; only spark: {only_spark}; only sql: {only_sql}")
