"""Compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

TABLES = ("spend_files", "hmrc_lines", "home_office_lines", "dft_lines", "keyword_rules",
          "expense_type_rules", "payment_limits")


def duckdb_rows(folder: str, sql: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return ("", "")
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, (int, float, decimal.Decimal)):
        return ("n", float(v))
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return ("t", v.isoformat())
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    return ("s", str(v))


def _key(row):
    return tuple((k, str(x)) if k != "n" else (k, round(float(x), 6)) for k, x in row)


def _close(a, b):
    if a[0] == "n" and b[0] == "n":
        x, y = float(a[1]), float(b[1])
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(spark_rows, spark_cols, duck_cols, duck_rows, ordered=False):
    assert list(spark_cols) == list(duck_cols), f"columns differ: {spark_cols} vs {duck_cols}"
    left = [tuple(_norm(v) for v in r) for r in spark_rows]
    right = [tuple(_norm(v) for v in r) for r in duck_rows]
    assert len(left) == len(right), f"row counts differ: spark {len(left)} vs duckdb {len(right)}"
    if not ordered:
        left.sort(key=_key)
        right.sort(key=_key)
    for i, (a, b) in enumerate(zip(left, right)):
        same = len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
        assert same, f"row {i} differs:\n spark  {a}\n duckdb {b}"
