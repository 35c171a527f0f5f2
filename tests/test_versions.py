"""Restated files, anomalies by month and ledger validation, against hand-worked rows.

All payments are made up for the tests.
"""

from __future__ import annotations

from decimal import Decimal

import builders

from paytrail.operators import anomalies as an
from paytrail.operators import standardise as st
from paytrail.operators.restatements import restatement_changes

HEADER = "Department,Entity,Date,Expense Type,Expense Area,Supplier,Transaction Number,Amount\n"


def _file(file_id: int, name: str, *payments: tuple[str, str, str, str]) -> dict:
    """An extract with (number, date, supplier, amount) payments."""
    lines = [f"HO,HO,{day},Fees,Area,{supplier},{number},{amount}\n"
             for number, day, supplier, amount in payments]
    return {"file_id": file_id, "path": f"data/Home Office/{name}", "text": HEADER + "".join(lines)}


def test_restatements_match_repeated_payments_once(spark):
    a, b = ("1", "01/02/2025", "A", "100"), ("2", "02/02/2025", "B", "50")
    src = builders.source_from_csv(spark, [
        _file(1, "x.csv", a, a, a, b),
        _file(2, "x.csv", a, a, ("3", "03/02/2025", "C", "7.50")),
        _file(3, "x.csv"),
        _file(4, "once.csv", a),
        # Lacks a required header, so it is no version of the path.
        {"file_id": 5, "path": "data/Home Office/x.csv", "text": "Date,Amount\n01/02/2025,5\n"},
    ])
    rows = {r["file_id"]: r[2:] for r in restatement_changes(src).collect()}
    assert rows == {
        2: (1, 2, 1, 2, Decimal("-142.50")),
        3: (2, 0, 0, 3, Decimal("-207.50")),
    }


def test_anomalies_count_in_the_month_they_show(spark):
    payments = [
        ("1", "01/01/2025", "A", "10"), ("2", "28/02/2025", "A", "10"),
        ("3", "03/03/2025", "A", "10"), ("4", "04/03/2025", "A", "10"),
        ("5", "05/05/2025", "B", "900"), ("6", "05/05/2025", "B", "900"),
    ]
    ledger = st.standardise(builders.source_from_csv(spark, [_file(1, "x.csv", *payments)]))
    limits = builders.rules(spark, {"IT": ["it"]}, [("HMRC", "a", "IT")],
                            {"Home Office": "500"}).payment_limits
    found = {r["month"]: r["anomalies"] for r in an.month_counts(ledger, limits).collect()}
    # March and May: a pattern each; May: two high payments; B has most of the spend,
    # and both suppliers have over a tenth of the payments.
    assert found == {"2025-03": 1, "2025-05": 3, None: 3}
    assert sum(found.values()) == an.anomaly_feed(ledger, limits).count()
