"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def duckdb_rows(sf_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(sf_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _value(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v.isoformat())
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, float):
        return ("f", v)
    if isinstance(v, int):
        return ("i", v)
    if v is None:
        return ("n", None)
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_value(x) for x in v))
    return ("s", str(v))


def _key(row):
    return tuple((k, round(v, 6) if k == "f" and math.isfinite(v) else v) if k != "l" else (k, str(v))
                 for k, v in row)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    table = df.toArrow()
    return table.column_names, [tuple(r.values()) for r in table.to_pylist()]


def assert_same(spark_df, sf_dir: str, sql: str) -> None:
    gcols, grows = spark_rows(spark_df)
    wcols, wrows = duckdb_rows(sf_dir, sql)
    assert gcols == wcols, (gcols, wcols)
    g = sorted((tuple(_value(v) for v in r) for r in grows), key=lambda r: str(_key(r)))
    w = sorted((tuple(_value(v) for v in r) for r in wrows), key=lambda r: str(_key(r)))
    assert len(g) == len(w), f"row counts differ: spark {len(g)} duckdb {len(w)}"
    for a, b in zip(g, w):
        for (ka, va), (kb, vb), col in zip(a, b, gcols):
            if ka == "f" or kb == "f":
                assert va is not None and vb is not None and math.isclose(float(va), float(vb), rel_tol=1e-9,
                                                                          abs_tol=1e-9), (col, a, b)
            else:
                assert (ka, va) == (kb, vb), (col, a, b)
