"""End-to-end checks on a handful of hand-built extract lines with known answers.

All suppliers, amounts and dates below are made up for the test. The lines
cover the awkward cases: padded and lower-case suppliers, pound signs and
commas, single-digit days, an impossible date, a bracketed amount, a leading
'#', a blank description, refunds, zero amounts and repeated transaction
numbers, plus files that must not load.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from builders import rules, source_from_csv
from paytrail.operators import anomalies as an
from paytrail.operators import classify as cl
from paytrail.operators import standardise as st
from paytrail.operators import summary as sm
from paytrail.sources import manifest

HMRC_CSV = """Department family,Entity,Date,Expense type,Expense area,Supplier,Transaction number,Amount,Description,Supplier Postcode
HMRC,HMRC,02/01/2025,Desktop Services,Tech, acme ltd ,H1,"£30,000.00",Rail fares,AB1 2CD
HMRC,HMRC,9/1/2025,Desktop Services,Tech,ACME LTD,H2,30000,Rail fares,AB1 2CD
HMRC,HMRC,01/03/2025,Sundry,Tech,Acme Ltd,H3,30000,Audit fees,AB1 2CD
HMRC,HMRC,01/06/2025,Sundry,Tech,Acme Ltd,H3,30000,Barrister fees,AB1 2CD
HMRC,HMRC,10/01/2025,Travel,Estates,Bolt plc,H4,934000,Misc,
HMRC,HMRC,11/01/2025,#Sundry#,Estates,Bolt plc,H5,"934,000.50",,
HMRC,HMRC,31/02/2025,Sundry,Estates,Bolt plc,H6,50000,Misc,
HMRC,HMRC,12/01/2025,Sundry,Estates,Bolt plc,H7,(500),Misc,
"""

HOME_OFFICE_CSV = """Department,Entity,Date,Expense Type,Expense Area,Supplier,Transaction Number,Amount
Home Office,Core,01/02/2025,ADVICE,Borders,Crane LLP,1001,40000
Home Office,Core,09/02/2025,Advice,Borders,Crane LLP,1002,40000
Home Office,Core,03/02/2025,Training course,Borders,Delta Co,1003,900000
Home Office,Core,04/02/2025,Refund,Borders,,1004,-26000
"""

DFT_CSV = """Department Family,Entity,Date,Expense Type,Expense Area,Supplier,Transaction No, £ ,Item Text,Postal Code
DfT,Roads,05/03/2025,TA Cost AUC – Non SRN,Network,Echo Rail,T1,"£1,500,000.00",Stationery,ZZ1 1ZZ
DfT,Roads,06/03/2025,Sundry,Network,Fox Ltd,T2,0,Roof repair,
DfT,Roads,06/03/2025,Desktop Services,Network,Fox Ltd,T3,0,Misc,
"""

# An earlier delivery of the DfT path, restated by the file above.
DFT_OLD_CSV = """Department Family,Entity,Date,Expense Type,Expense Area,Supplier,Transaction No, £ ,Item Text,Postal Code
DfT,Roads,05/03/2025,Sundry,Network,Old Supplier,T0,99999999,Misc,
"""

# A file in a folder that is not a feed.
UNKNOWN_FOLDER_CSV = HMRC_CSV

# An HMRC file lacking the Entity column.
MISSING_HEADER_CSV = """Department family,Date,Expense type,Expense area,Supplier,Transaction number,Amount,Description,Supplier Postcode
HMRC,02/01/2025,Sundry,Tech,Lost Ltd,X1,30000,Misc,
"""

# A DfT file decoded with a damaged pound sign in its header (made up for the test).
DAMAGED_CSV = """Department Family,Entity,Date,Expense Type,Expense Area,Supplier,Transaction No, � ,Item Text,Postal Code
DfT,Roads,05/03/2025,Sundry,Network,Damaged Ltd,D1,�30000,Misc,
"""

KEYWORDS = {
    "IT": ["it", "software"],
    "Consultancy": ["audit", "advisory"],
    "Construction": ["repair", "capital"],
    "Operations": ["train", "rail", "travel", "pr"],
    "Legal": ["barrister"],
    "HR/Staffing": ["agency"],
    "Grants": ["fund", "grant"],
    "Administrative": ["stationery", "training"],
}
MAPPINGS = [
    ("HMRC", "Desktop Services", "IT"),
    ("Home Office", "ADVICE", "Consultancy"),
    ("DfT", "TA Cost AUC – Non SRN", "Construction"),
    ("DfT", "TA Cost AUC  Non SRN", "Construction"),
]
LIMITS = {"HMRC": "934000", "Home Office": "884000", "DfT": "1360000"}


@pytest.fixture(scope="module")
def golden(spark):
    t0 = dt.datetime(2025, 7, 1)
    src = source_from_csv(spark, [
        {"file_id": 1, "path": "data/HMRC/hmrc 2025.csv", "text": HMRC_CSV},
        {"file_id": 2, "path": "data/Home Office/home office 2025.csv", "text": HOME_OFFICE_CSV},
        {"file_id": 3, "path": "data/DfT/dft 2025.csv", "text": DFT_CSV,
         "published_at": t0 + dt.timedelta(days=2)},
        {"file_id": 4, "path": "data/DfT/dft 2025.csv", "text": DFT_OLD_CSV,
         "published_at": t0 + dt.timedelta(days=1)},
        {"file_id": 5, "path": "data/Cabinet Office/co 2025.csv", "text": UNKNOWN_FOLDER_CSV},
        {"file_id": 6, "path": "data/HMRC/broken 2025.csv", "text": MISSING_HEADER_CSV},
        {"file_id": 7, "path": "data/DfT/damaged 2025.csv", "text": DAMAGED_CSV,
         "encoding": "windows-1252"},
    ])
    rs = rules(spark, KEYWORDS, MAPPINGS, LIMITS)
    ledger = st.standardise(src).cache()
    classified = cl.classify(ledger, rs.keyword_rules, rs.expense_type_rules).cache()
    return src, rs, ledger, classified


def test_file_statuses(golden):
    src, *_ = golden
    status = {r["file_id"]: (r["status"], list(r["missing_headers"]))
              for r in manifest.file_status(src.files).collect()}
    assert status[1] == ("loaded", [])
    assert status[3] == ("loaded", [])
    assert status[4] == ("superseded", [])
    assert status[5] == ("unknown_folder", [])
    assert status[6] == ("missing_headers", ["Entity"])
    assert status[7] == ("missing_headers", [" £ "])


def test_ledger_rows(golden):
    _, _, ledger, _ = golden
    rows = {r["transaction_number"] + "/" + str(r["date"]): r for r in ledger.collect()}
    assert len(rows) == 13
    h1 = rows["H1/2025-01-02"]
    assert h1["supplier"] == "ACME LTD" and h1["amount"] == Decimal("30000.00")
    assert rows["H2/2025-01-09"]["date"] == dt.date(2025, 1, 9)
    h5 = rows["H5/2025-01-11"]
    assert h5["expense_type"] == "Sundry#" and h5["description"] == ""
    assert h5["amount"] == Decimal("934000.50")
    assert rows["1001/2025-02-01"]["description"] == "ADVICE"
    assert rows["1004/2025-02-04"]["supplier"] == ""
    assert rows["T1/2025-03-05"]["expense_type"] == "TA Cost AUC – Non SRN"
    assert rows["T1/2025-03-05"]["month"] == "2025-03"
    assert not any(k.startswith(("H6", "H7", "T0", "X1", "D1")) for k in rows)


def test_rejected_and_audit(golden):
    src, *_ = golden
    rejected = {r["raw_amount"]: r["reason"] for r in st.rejected_rows(src).collect()}
    assert rejected == {"50000": "date", "(500)": "amount"}
    audit = {r["file_id"]: (r["status"], r["lines"], r["kept"], r["dropped"])
             for r in st.load_audit(src).collect()}
    assert audit[1] == ("loaded", 8, 6, 2)
    assert audit[4] == ("superseded", 1, 0, 0)
    assert audit[7] == ("missing_headers", 1, 0, 0)


def test_classification(golden):
    _, _, _, classified = golden
    got = {(r["transaction_number"], str(r["date"])): (r["category"], r["tier"])
           for r in classified.collect()}
    assert got[("H1", "2025-01-02")] == ("IT", 0)
    assert got[("H2", "2025-01-09")] == ("IT", 0)
    assert got[("H3", "2025-03-01")] == ("IT", 1)
    assert got[("H3", "2025-06-01")] == ("Legal", 1)
    assert got[("H4", "2025-01-10")] == ("Operations", 2)
    assert got[("H5", "2025-01-11")] == ("Uncategorised", 3)
    assert got[("1001", "2025-02-01")] == ("Consultancy", 0)
    assert got[("1002", "2025-02-09")] == ("Uncategorised", 3)
    assert got[("1003", "2025-02-03")] == ("Operations", 1)
    assert got[("1004", "2025-02-04")] == ("Grants", 1)
    assert got[("T1", "2025-03-05")] == ("Construction", 0)
    assert got[("T2", "2025-03-06")] == ("Construction", 1)
    assert got[("T3", "2025-03-06")] == ("Uncategorised", 3)


def test_anomalies(golden):
    _, rs, ledger, _ = golden
    feed = an.anomaly_feed(ledger, rs.payment_limits).collect()
    by_type = {}
    for r in feed:
        by_type.setdefault(r["anomaly_type"], []).append(r)
    high = sorted(by_type["high_payment"], key=lambda r: r["amount"])
    assert [r["supplier"] for r in high] == ["DELTA CO", "BOLT PLC", "ECHO RAIL"]
    assert high[1]["details"] == "Payment of £934,000 exceeds £934,000 threshold"
    dup = {r["supplier"]: (r["count"], r["severity"]) for r in by_type["duplicate_pattern"]}
    assert dup == {"ACME LTD": (4, "high"), "FOX LTD": (2, "medium")}
    spend = {r["supplier"]: r["details"][:5] for r in by_type["supplier_concentration_spend"]}
    assert spend == {"BOLT PLC": "94.0%", "DELTA CO": "94.3%", "ECHO RAIL": "100.0"}
    assert len(by_type["supplier_concentration_txn"]) == 7
    assert len(feed) == 15


def test_empty_ledger_gives_typed_empty_anomalies(spark, golden):
    _, rs, ledger, _ = golden
    empty = ledger.where(F.lit(False))
    feed = an.anomaly_feed(empty, rs.payment_limits)
    assert feed.count() == 0
    assert feed.columns == an.ANOMALY_COLUMNS
    stats = sm.amount_statistics(empty).collect()
    assert len(stats) == 1 and stats[0]["median"] is None


@pytest.mark.parametrize("batch_size", [1, 2, 7])
def test_incremental_refresh_matches_batch(spark, golden, batch_size):
    """Deliveries one at a time, a restated DfT file among them: the same ledger and anomalies."""
    from paytrail.plans.incremental import DeliveryLog
    from paytrail.session import new_run_dir

    src, rs, ledger, _ = golden
    log = DeliveryLog(spark, new_run_dir(spark, "test_golden_incremental"))
    log.apply(src, batch_size=batch_size, payment_limits=rs.payment_limits)

    def bag(df):
        return sorted(tuple(str(v) for v in r) for r in df.collect())

    assert bag(log.ledger()) == bag(ledger)
    assert bag(log.anomalies()) == bag(an.anomaly_feed(ledger, rs.payment_limits))
