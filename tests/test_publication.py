"""What was known when: published months against rebuilding the ledger as of each month.

All payments are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace
from decimal import Decimal

import builders
from pyspark.sql import functions as F

from paytrail.operators import standardise as st
from paytrail.operators.publication import publication_coverage, spend_revisions
from paytrail.sources.tables import SpendSource

HEADER = "Department,Entity,Date,Expense Type,Expense Area,Supplier,Transaction Number,Amount\n"


def _file(file_id, name, published, *payments, header=HEADER):
    lines = [f"HO,HO,{day},Fees,Area,A,1,{amount}\n" for day, amount in payments]
    return {"file_id": file_id, "path": f"data/Home Office/{name}", "text": header + "".join(lines),
            "published_at": published}


def _source(spark):
    return builders.source_from_csv(spark, [
        _file(1, "HO Jan 2025.csv", dt.datetime(2025, 2, 5), ("01/01/2025", 100), ("02/01/2025", 50)),
        # Restated twice in March: only the later one was known when the month ended.
        _file(2, "HO Jan 2025.csv", dt.datetime(2025, 3, 1), ("01/01/2025", 999)),
        _file(3, "HO Jan 2025.csv", dt.datetime(2025, 3, 31, 23), ("01/01/2025", 100)),
        _file(4, "HO Mar 2025.csv", dt.datetime(2025, 4, 2), ("05/03/2025", 7), ("06/01/2025", 3)),
        # A version without a required header leaves nothing of the file.
        {"file_id": 5, "path": "data/Home Office/HO Mar 2025.csv", "text": "Date,Amount\n05/03/2025,7\n",
         "published_at": dt.datetime(2025, 6, 1)},
        _file(6, "notes.csv", dt.datetime(2025, 6, 2), ("05/03/2025", 1)),
    ])


def test_revisions_follow_what_was_published(spark):
    rows = [tuple(r)[1:] for r in spend_revisions(_source(spark)).orderBy("month", "published_month").collect()]
    assert rows == [
        ("2025-01", "2025-02", 2, Decimal(150), Decimal(150)),
        ("2025-01", "2025-03", 1, Decimal(100), Decimal(-50)),
        ("2025-01", "2025-04", 2, Decimal(103), Decimal(3)),
        ("2025-01", "2025-06", 1, Decimal(100), Decimal(-3)),
        ("2025-03", "2025-04", 1, Decimal(7), Decimal(7)),
        ("2025-03", "2025-06", 1, Decimal(1), Decimal(-6)),
    ]


def test_revisions_match_ledgers_rebuilt_as_of_a_month(spark, sf0001):
    source = SpendSource.from_dir(spark, sf0001)
    revisions = spend_revisions(source).cache()
    for month in ("2021-06", "2025-03", "2030-01"):
        files = source.files.where(F.date_format("published_at", "yyyy-MM") <= month)
        ledger = st.standardise(replace(source, files=files))
        expected = {(r[0], r[1]): (r[2], r[3]) for r in ledger.groupBy("department", "month").agg(
            F.count("*"), F.sum("amount")).collect()}
        last = F.max_by(F.struct("transactions", "spend"), "published_month")
        known = revisions.where(F.col("published_month") <= month).groupBy("department", "month").agg(
            last.alias("last"), F.sum("spend_change").alias("total")).collect()
        assert {(r[0], r[1]): tuple(r["last"]) for r in known if r["last"][0]} == expected
        assert all(r["total"] == r["last"]["spend"] for r in known)
    revisions.unpersist()


def test_coverage_shows_gaps(spark):
    rows = {tuple(r)[:2]: tuple(r)[2:] for r in publication_coverage(_source(spark)).collect()}
    assert len(rows) == 9  # three departments, January to March
    assert rows["Home Office", "2025-01"] == (1, 1, 1, dt.datetime(2025, 2, 5))
    assert rows["Home Office", "2025-02"] == (0, 0, 0, None)
    assert rows["Home Office", "2025-03"] == (1, 0, 0, dt.datetime(2025, 4, 2))
    assert rows["DfT", "2025-01"] == (0, 0, 0, None)
