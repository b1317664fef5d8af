"""Comparison helpers shared by the tests."""

import collections
import datetime as dt
import decimal
import math
import os

import duckdb


def norm(value):
    """A comparable Python value: rounded floats, UTC-naive datetimes, tuples for lists."""
    if isinstance(value, bool) or value is None:
        return value
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 9)
    if isinstance(value, dt.datetime):
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None) if value.tzinfo else value
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(norm(v) for v in value)
    return value


def rows(df, columns=None):
    """Multiset of normalised rows of a Spark DataFrame."""
    cols = columns or df.columns
    return collections.Counter(tuple(norm(r[c]) for c in cols) for r in df.collect())


def duck_rows(rel):
    return collections.Counter(tuple(norm(v) for v in r) for r in rel.fetchall())


def diff(got, want, k=5):
    return {"only_spark": list((got - want))[:k], "only_reference": list((want - got))[:k]}


def tables(data_dir: str, scale: str) -> str:
    return os.path.join(data_dir, scale)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every Parquet table of ``root`` as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in os.listdir(root):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{root}/{name}')")
    return con
