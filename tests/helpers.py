"""Comparison helpers: DuckDB over the Parquet tables as an independent oracle."""

from __future__ import annotations

import datetime
import decimal
import glob
import os

import duckdb


def duck_rows(folder: str, sql: str, extra_views: dict | None = None):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    for name, path in (extra_views or {}).items():
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    result = con.execute(sql)
    columns = [d[0] for d in result.description]
    return columns, result.fetchall()


def _norm(value):
    if hasattr(value, "asDict"):
        value = value.asDict()
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, decimal.Decimal):
        return value.normalize()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None)
    return value


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def normalize(rows):
    out = [tuple(_norm(v) for v in row) for row in rows]
    return sorted(out, key=lambda r: tuple((v is None, str(v)) for v in r))


def spark_rows(df):
    return [tuple(row) for row in df.collect()]


def assert_same(df, folder: str, sql: str, ordered_by: list[str] | None = None):
    """The DataFrame equals the SQL result as a multiset, with the same column names.

    With ``ordered_by`` the Spark rows must also be sorted on those columns the
    way the SQL sorts them (checked on the key columns only, so ties may differ).
    """
    columns, expected = duck_rows(folder, sql)
    assert df.columns == columns, (df.columns, columns)
    actual = spark_rows(df)
    assert normalize(actual) == normalize(expected)
    if ordered_by:
        idx = [columns.index(c) for c in ordered_by]
        assert [tuple(_norm(r[i]) for i in idx) for r in actual] == \
            [tuple(_norm(r[i]) for i in idx) for r in expected]
    return actual
