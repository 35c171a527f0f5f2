"""Operators against brute-force versions on small rows built here.

Amounts, dates and names are made up for the tests; the rows include
repeats, refunds, zeros, empty suppliers and hot groups.
"""

from __future__ import annotations

import datetime as dt
import math
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paytrail.functions import text as tx
from paytrail.operators import anomalies as an
from paytrail.operators import classify as cl

ROW_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("department", T.StringType()),
    T.StructField("supplier", T.StringType()),
    T.StructField("amount", T.DecimalType(18, 2)),
    T.StructField("date", T.DateType()),
])


def _rows(seed: int, n: int):
    rnd = random.Random(seed)
    start = dt.date(2024, 1, 1)
    out = []
    for i in range(n):
        dept = rnd.choice(["HMRC", "Home Office", "DfT"])
        # One hot supplier takes about a third of the rows.
        supplier = "HOT LTD" if rnd.random() < 0.33 else rnd.choice(["", "A", "B", "C", "D"])
        amount = Decimal(rnd.choice([30000, 30000, 0, -500, 45000, 123456]) + rnd.choice([0, 0, 0.5]))
        date = start + dt.timedelta(days=rnd.randrange(0, 60))
        out.append((1000 + i // 50, i % 50 + 1, dept, supplier, amount.quantize(Decimal("0.01")), date))
    return out


def _nearest(sorted_values, q):
    return sorted_values[math.floor((len(sorted_values) - 1) * q + 0.5)]


def _brute_pairs(rows, window=7):
    groups = {}
    for r in rows:
        groups.setdefault((r[2], r[3], r[4]), []).append(r)
    pairs = set()
    for key, items in groups.items():
        items.sort(key=lambda r: (r[5], r[0], r[1]))
        for a, b in zip(items, items[1:]):
            gap = (b[5] - a[5]).days
            if gap <= window:
                pairs.add((*key, a[0], a[1], b[0], b[1], gap))
    return pairs


@pytest.mark.parametrize("seed,n", [(11, 3), (12, 300), (13, 2000)])
def test_duplicate_pairs_match_brute_force(spark, seed, n):
    rows = _rows(seed, n)
    df = spark.createDataFrame(rows, ROW_SCHEMA)
    got = {tuple(r) for r in an.duplicate_payment_pairs(df).collect()}
    assert got == _brute_pairs(rows)


@pytest.mark.parametrize("block", [1, 3, 7])
def test_duplicate_pairs_split_into_small_blocks(spark, block):
    """Tiny line blocks force every segment and day boundary to be crossed."""
    rows = _rows(31, 900)
    df = spark.createDataFrame(rows, ROW_SCHEMA)
    got = {tuple(r) for r in an.duplicate_payment_pairs(df, block=block).collect()}
    assert got == _brute_pairs(rows)


@pytest.mark.parametrize("seed,n", [(21, 5), (22, 500)])
def test_duplicate_patterns_match_pairs(spark, seed, n):
    rows = _rows(seed, n)
    df = spark.createDataFrame(rows, ROW_SCHEMA)
    flagged = {(r["department"], r["supplier"], r["amount"]): r["count"]
               for r in an.duplicate_patterns(df).collect()}
    expect_groups = {p[:3] for p in _brute_pairs(rows)}
    assert set(flagged) == expect_groups
    for key, count in flagged.items():
        assert count == sum(1 for r in rows if (r[2], r[3], r[4]) == key)


def test_cleaning_functions(spark):
    # Made-up cells covering padding, no-break spaces and damaged values.
    cells = [
        ("  acme\tltd 　", "#Sundry#", "1/2/2025", " £30,000.00 "),
        (None, None, "31/02/2025", "(500.00)"),
        ("x", "  #a#b", "2025-01-02", "1e5"),
        ("", "", " 01/02/2025", "-26,000"),
        ("y", "ok", "01/02/25", "�30000"),
    ]
    schema = "supplier string, et string, d string, a string"
    df = spark.createDataFrame(cells, schema)
    out = df.select(
        tx.normalise_supplier(F.col("supplier")).alias("s"),
        tx.clean_label(F.col("et")).alias("e"),
        tx.parse_day_month_year(F.col("d")).alias("d"),
        tx.parse_amount(F.col("a")).alias("a"),
    ).collect()
    assert [r["s"] for r in out] == ["ACME\tLTD", "", "X", "", "Y"]
    assert [r["e"] for r in out] == ["Sundry#", "", "a#b", "", "ok"]
    assert [r["d"] for r in out] == [dt.date(2025, 2, 1), None, None, None, None]
    assert [r["a"] for r in out] == [Decimal("30000.00"), None, None, Decimal("-26000.00"), None]


def test_money_and_share_text(spark):
    df = spark.createDataFrame([(Decimal("934000.50"), Decimal("934001.50"), Decimal("-26000.00"))],
                               "a decimal(18,2), b decimal(18,2), c decimal(18,2)")
    r = df.select(tx.whole_pounds(F.col("a")), tx.whole_pounds(F.col("b")),
                  tx.whole_pounds(F.col("c")), tx.fixed_decimals(F.lit(1234.56), 1)).collect()[0]
    assert list(r) == ["934,000", "934,002", "-26,000", "1234.6"]


def test_keywords_match_inside_words_and_ignore_case(spark):
    rules_df = spark.createDataFrame(
        [(1, "IT", "it"), (2, "Legal", "Barrister"), (2, "Legal", "barrister"), (3, "Ops", "é")],
        "priority int, category string, keyword string")
    rules = cl.KeywordRules.from_table(rules_df)
    texts = ["Audit fees", "BARRISTER", "", None, "CAFÉ", "nothing"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(cl.keyword_category(F.col("t"), rules)).collect()]
    assert got == ["IT", "Legal", None, None, "Ops", None]


def test_shadowed_keywords_match_brute_force(spark):
    kw = [(1, "IT", "it"), (1, "IT", "data"), (2, "Consultancy", "audit"),
          (3, "Construction", "capital"), (3, "Construction", "repair"),
          (4, "Operations", "pr"), (5, "Legal", "expense claim"), (6, "Admin", "claim"),
          (6, "Admin", "printing")]
    df = spark.createDataFrame(kw, "priority int, category string, keyword string")
    got = {tuple(r) for r in cl.shadowed_keywords(df).collect()}
    expect = set()
    for p, c, k in kw:
        hits = sorted((p2, c2) for p2, c2, k2 in kw if k2 in k)
        if hits and hits[0][0] < p:
            expect.add((c, k, hits[0][1]))
    assert got == expect


def test_supplier_based_classification(spark):
    # Made-up payments: texts that match no keyword get a category from the supplier.
    rules_df = spark.createDataFrame(
        [(1, "IT", "software"), (4, "Operations", "rail"), (5, "Legal", "barrister")],
        "priority int, category string, keyword string")
    rows = [
        (1, 1, "HMRC", "SOFTWARE HOUSE LTD", "misc", "sundry"),   # name keyword
        (1, 2, "HMRC", "ACME", "rail fares", "sundry"),
        (1, 3, "HMRC", "ACME", "rail tickets", "sundry"),
        (1, 4, "HMRC", "ACME", "misc", "sundry"),                 # history: Operations 2/2
        (1, 5, "HMRC", "ZED", "rail fares", "sundry"),
        (1, 6, "HMRC", "ZED", "barrister fees", "sundry"),
        (1, 7, "HMRC", "ZED", "misc", "sundry"),                  # history split 1/2: none
        (1, 8, "DfT", "ACME", "misc", "sundry"),                  # other department: none
    ]
    df = spark.createDataFrame(
        rows, "file_id long, line_no long, department string, supplier string, "
              "description string, expense_type string")
    got = {(r["line_no"]): (r["category"], r["method"])
           for r in cl.supplier_based_classification(df, rules_df).collect()}
    assert got == {1: ("IT", "supplier_name"), 4: ("Operations", "supplier_history")}


def test_dates_and_amounts_must_fill_the_whole_cell(spark):
    from paytrail.functions.text import parse_amount, parse_day_month_year

    df = spark.createDataFrame([("01/02/0000", "30000\n"), ("01/02/2024", " 30000 ")], "d string, a string")
    rows = df.select(parse_day_month_year(F.col("d")), parse_amount(F.col("a"))).collect()
    assert tuple(rows[0]) == (None, None)
    assert None not in tuple(rows[1])
