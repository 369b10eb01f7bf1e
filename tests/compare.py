"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

import datetime
import decimal
import math
from pathlib import Path

import duckdb


def duckdb_rows(data_dir, sql):
    con = duckdb.connect()
    for table in Path(data_dir).glob("*.parquet"):
        con.execute(f"CREATE VIEW {table.stem} AS SELECT * FROM read_parquet('{table}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _value(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return (0, "")
    if isinstance(v, bool):
        return (1, str(int(v)))
    if isinstance(v, (float, decimal.Decimal)):
        return (1, f"{float(v):.9g}")
    if isinstance(v, (datetime.date, datetime.datetime)):
        return (1, v.isoformat())
    return (1, str(v))


def normalized(rows):
    """Rows as sorted tuples of comparable text; doubles to nine significant digits."""
    return sorted(tuple(_value(v) for v in r) for r in rows)


def assert_same(df, data_dir, sql):
    columns, expected = duckdb_rows(data_dir, sql)
    assert list(df.columns) == list(columns)
    got = normalized(tuple(r) for r in df.collect())
    want = normalized(expected)
    assert len(got) == len(want)
    assert got == want
