"""Helpers to compare a Spark result with a DuckDB result row for row."""

from __future__ import annotations

import math
import os
from collections import Counter
from datetime import datetime, timezone
from pathlib import Path

import duckdb

def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in Path(base_dir).glob("*.parquet"):
        con.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("num", round(v, 9))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", float(v)) if abs(v) < 2**53 else ("int", v)
    if isinstance(v, dict):
        return ("map", tuple(sorted((_norm(k), _norm(x)) for k, x in v.items())))
    if isinstance(v, (list, tuple)):
        return ("list", tuple(_norm(x) for x in v))
    if hasattr(v, "asDict"):
        return _norm(tuple(v))
    return ("v", v)


def _spark_flat(df):
    """Top-level timestamps as epoch microseconds, so far-future values survive collection."""
    from pyspark.sql import functions as F
    from pyspark.sql.types import TimestampNTZType, TimestampType

    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (TimestampType, TimestampNTZType)):
            cols.append(F.unix_micros(F.col(f.name).cast("timestamp")).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def spark_rows(df) -> list[tuple]:
    out = []
    for r in _spark_flat(df).collect():
        vals = []
        for v in r:
            if isinstance(v, list) and v and isinstance(v[0], tuple) and len(v[0]) == 2 and not hasattr(v[0], "asDict"):
                v = dict(v)
            vals.append(v)
        out.append(tuple(vals))
    return out


def duck_rows(con, sql: str) -> list[tuple]:
    desc = con.execute(f"DESCRIBE {sql}").fetchall()
    cols = []
    for name, dtype, *_ in desc:
        q = '"' + name.replace('"', '""') + '"'
        cols.append(f"epoch_us({q}) AS {q}" if dtype.startswith("TIMESTAMP") else q)
    return con.execute(f"SELECT {', '.join(cols)} FROM ({sql})").fetchall()


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    a = Counter(tuple(_norm(v) for v in r) for r in actual)
    e = Counter(tuple(_norm(v) for v in r) for r in expected)
    missing = e - a
    extra = a - e
    assert not missing and not extra, (
        f"{len(actual)} rows vs {len(expected)} expected; "
        f"missing {list(missing.items())[:5]}; extra {list(extra.items())[:5]}")
