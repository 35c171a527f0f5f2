"""Refunds against a settlement one by one, on made-up payments."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from paytrail.operators.refunds import refund_matches

SCHEMA = ("file_id long, line_no long, department string, supplier string, date date,"
          " amount decimal(18,2)")


def settle(rows: list[tuple]) -> dict[tuple, tuple]:
    """Each refund takes the latest open payment, by scanning all of them."""
    found, taken = {}, set()
    for file_id, line_no, dept, supplier, date, amount in sorted(
            (r for r in rows if r[5] < 0), key=lambda r: (r[4], r[0], r[1])):
        open_payments = [(r[4], r[0], r[1]) for r in rows
                         if r[2:4] == (dept, supplier) and r[5] == -amount and r[4] <= date
                         and supplier and (r[0], r[1]) not in taken]
        best = max(open_payments, default=None)
        if best:
            taken.add(best[1:])
        found[file_id, line_no] = (*best[1:], (date - best[0]).days) if best else (None, None, None)
    return found


def test_refunds_take_the_latest_open_payment(spark):
    rng = random.Random(4)
    rows = [(rng.randint(1, 3), n, rng.choice("XY"), rng.choice(["A", "B", ""]),
             dt.date(2025, 1, 1) + dt.timedelta(rng.randint(0, 9)),
             Decimal(rng.choice([5, 5, 5, -5, -5, -5, 7, -7, 0]))) for n in range(400)]
    expected = settle(rows)
    for block in (4096, 16):
        got = refund_matches(spark.createDataFrame(rows, SCHEMA), block).collect()
        assert {(r["file_id"], r["line_no"]): tuple(r[5:]) for r in got} == expected
        assert len(got) == len(expected)
    assert sum(v[0] is not None for v in expected.values()) > 50


def test_no_refunds(spark):
    rows = [(1, 1, "X", "A", dt.date(2025, 1, 1), Decimal(5))]
    assert refund_matches(spark.createDataFrame(rows, SCHEMA)).count() == 0
