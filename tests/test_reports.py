"""Reports over five payments whose answers are worked out by hand.

The payments are made up for the test. They add up to 1,000, so shares are easy to
check; the Home Office's two payments cancel out.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from builders import CATEGORY_ORDER, rules, source_from_csv
from paytrail.plans import jobs
from paytrail.session import new_run_dir

HMRC = """Department family,Entity,Date,Expense type,Expense area,Supplier,Transaction number,Amount,Description,Supplier Postcode
HMRC,HMRC,05/03/2025,Desktop Services,Tech,A & B Ltd.,N1,600,Misc items one,
HMRC,HMRC,06/03/2025,Desktop services,Tech,a and b limited,N1,200,audit fees,
HMRC,HMRC,10/02/2025,Sundry,Tech,Bolt plc,N2,200,,
"""
HOME_OFFICE = """Department,Entity,Date,Expense Type,Expense Area,Supplier,Transaction Number,Amount
Home Office,Core,07/03/2025,Sundry,Borders,A&B LTD,9,1000
Home Office,Core,08/03/2025,Sundry,Borders,,10,-1000
"""
KEYWORDS = ["software", "audit", "repair", "rail", "barrister", "agency", "grant", "stationery"]

EXPECTED = {
    "tier_coverage": [(0, 1, 20.0, 1, 20.0), (1, 1, 20.0, 2, 40.0), (2, 0, 0.0, 2, 40.0), (3, 3, 60.0, 5, 100.0)],
    "category_spend": [("IT", 1, 600, 60.0), ("Consultancy", 1, 200, 20.0), ("Uncategorised", 3, 200, 20.0)],
    "category_distribution": [("Uncategorised", 3, 60.0), ("Consultancy", 1, 20.0), ("IT", 1, 20.0)],
    "top_categories": [(1, "IT", 1, 600, 60.0, 20.0), (2, "Consultancy", 1, 200, 20.0, 20.0),
                       (3, "Uncategorised", 3, 200, 20.0, 60.0)],
    "expense_type_catalogue": [
        ("HMRC", "Desktop Services", 1, 600, "IT", False), ("HMRC", "Desktop services", 1, 200, None, True),
        ("HMRC", "Sundry", 1, 200, None, False), ("Home Office", "Sundry", 2, 0, None, False)],
    "top_suppliers": [
        (1, "A&B LTD", 1, 1000, 100.0, 20.0), (2, "A & B LTD.", 1, 600, 60.0, 20.0),
        (3, "A AND B LIMITED", 1, 200, 20.0, 20.0), (4, "BOLT PLC", 1, 200, 20.0, 20.0),
        (5, "", 1, -1000, -100.0, 20.0)],
    "top_departments": [(1, "HMRC", 3, 1000, 3, 100.0, 60.0), (2, "Home Office", 2, 0, 2, 0.0, 40.0)],
    "top_suppliers_per_department": [
        ("HMRC", 1, "A & B LTD.", 1, 600, 60.0), ("HMRC", 2, "A AND B LIMITED", 1, 200, 20.0),
        ("HMRC", 3, "BOLT PLC", 1, 200, 20.0),
        ("Home Office", 1, "A&B LTD", 1, 1000, 0.0), ("Home Office", 2, "", 1, -1000, 0.0)],
    "monthly_trends": [("2025-02", 1, 200, 20.0, 20.0), ("2025-03", 4, 800, 80.0, 80.0)],
    "high_payment_rate_by_month": [
        ("HMRC", "2025-02", 1, 0, 0, 0.0), ("HMRC", "2025-03", 2, 1, 600, 0.5),
        ("Home Office", "2025-03", 2, 1, 1000, 0.5)],
    "department_supplier_shares": [
        ("HMRC", "A & B LTD.", 1, 600, 0.6, 1 / 3), ("HMRC", "A AND B LIMITED", 1, 200, 0.2, 1 / 3),
        ("HMRC", "BOLT PLC", 1, 200, 0.2, 1 / 3),
        ("Home Office", "A&B LTD", 1, 1000, None, 0.5), ("Home Office", "", 1, -1000, None, 0.5)],
    "quality_by_department": [("HMRC", 3, 0, 0, 0, 0, 1, 1, 3, 1, 2), ("Home Office", 2, 1, 0, 0, 1, 0, 2, 2, 0, 0)],
    "supplier_register": [
        ("A AND B LIMITED", ["A & B LTD.", "A AND B LIMITED", "A&B LTD"], ["HMRC", "Home Office"],
         dt.date(2025, 3, 5), dt.date(2025, 3, 7), 3, 1800),
        ("BOLT PLC", ["BOLT PLC"], ["HMRC"], dt.date(2025, 2, 10), dt.date(2025, 2, 10), 1, 200)],
    "classification_change_report": [("HMRC", "IT", "Uncategorised", 1, 600)],
    "threshold_drift": [("HMRC", 500, 600, 20.0, 1, 0), ("Home Office", 900, 1000, 100 / 9, 1, 0)],
    "department_profiles": [
        ("HMRC", 3, 1000, 1000 / 3, 3, dt.date(2025, 2, 10), dt.date(2025, 3, 6), 2, 0, 0, 1),
        ("Home Office", 2, 0, 0.0, 2, dt.date(2025, 3, 7), dt.date(2025, 3, 8), 1, 1, 0, 2)],
    "anomaly_breakdowns": [
        ("total", None, 10), ("type", "high_payment", 2), ("type", "supplier_concentration_spend", 3),
        ("type", "supplier_concentration_txn", 5), ("severity", "high", 5), ("severity", "medium", 5),
        ("department", "HMRC", 7), ("department", "Home Office", 3)],
    "severity_totals": [(5, 5, 0)],
}
ORDERED = {"tier_coverage", "category_spend", "category_distribution", "top_categories", "top_suppliers",
           "top_departments", "monthly_trends"}


def _write_tables(spark, files):
    folder = new_run_dir(spark, "test_reports")
    source = source_from_csv(spark, files)
    rule_set = rules(spark, {c: [k] for c, k in zip(CATEGORY_ORDER, KEYWORDS)},
                     [("HMRC", "Desktop Services", "IT")], {"HMRC": "500", "Home Office": "900"})
    frames = {"spend_files": source.files, "keyword_rules": rule_set.keyword_rules,
              "expense_type_rules": rule_set.expense_type_rules, "payment_limits": rule_set.payment_limits}
    frames |= {lay.lines_table: source.lines[lay.department] for lay in source.layouts}
    for name, frame in frames.items():
        frame.write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture(scope="module")
def tables(spark):
    return _write_tables(spark, [
        {"file_id": 1, "path": "data/HMRC/HMRC Mar 2025.csv", "text": HMRC},
        {"file_id": 2, "path": "data/Home Office/HO Mar 2025.csv", "text": HOME_OFFICE}])


def _plain(value):
    return round(float(value), 9) if isinstance(value, (float, Decimal)) else value


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_the_worked_answer(spark, tables, name):
    got = [tuple(map(_plain, row)) for row in getattr(jobs, name)(spark, tables).collect()]
    expected = [tuple(map(_plain, row)) for row in EXPECTED[name]]
    if name not in ORDERED:
        got, expected = sorted(got, key=repr), sorted(expected, key=repr)
    assert len(got) == len(expected)
    for row, wanted in zip(got, expected):
        assert row == wanted


def test_late_postings_are_counted_by_lag(spark, tables):
    rows = jobs.late_postings(spark, tables).collect()
    assert [(r["department"], r["lag_months"]) for r in rows] == [("HMRC", 1)]


# Made up for the tests: U+FFFD stands where bytes could not be decoded.
DAMAGED_CELLS = """Department family,Entity,Date,Expense type,Expense area,Supplier,Transaction number,Amount,Description,Supplier Postcode
HMRC,HMRC,05/01/2025,Sundry,Tech, acme ltd ,N1,30000,Caf�,
HMRC,HMRC,06/01/2025,Sundry,Tech,ACME LTD,N2,�30000,Misc,
HMRC,HMRC,07/01/2025,Sundry,Tech,Acme Ltd,N3,30000,Misc,
HMRC,HMRC,08/01/2025,Sundry,Tech,Bolt plc,N4,100000,Misc,
HMRC,HMRC,08/02/2025,Sundry,Tech,Bolt plc,N5,250000,Misc,
HMRC,HMRC,09/02/2025,Sundry,Tech,Bolt plc,N6,150000,Misc,
HMRC,HMRC,08/03/2025,Sundry,Tech,Bolt plc,N7,100000,Misc,
"""
DAMAGED_HEADER = """Department Family,Entity,Date,Expense Type,Expense Area,Supplier,Transaction No, � ,Item Text,Postal Code
DfT,Roads,05/03/2025,Sundry,Network,Crane LLP,T1,30000,Misc,
"""


@pytest.fixture(scope="module")
def damaged(spark):
    return _write_tables(spark, [
        {"file_id": 1, "path": "data/HMRC/HMRC Mar 2025.csv", "text": DAMAGED_CELLS, "encoding": "windows-1252"},
        {"file_id": 2, "path": "data/DfT/DfT Mar 2025.csv", "text": DAMAGED_HEADER, "encoding": "windows-1252"}])


def test_damage_is_counted_per_file(spark, damaged):
    rows = sorted(tuple(r) for r in jobs.encoding_damage_report(spark, damaged).collect())
    assert rows == [(1, "data/HMRC/HMRC Mar 2025.csv", "windows-1252", False, 2, 1),
                    (2, "data/DfT/DfT Mar 2025.csv", "windows-1252", True, 0, 0)]


def test_only_spellings_in_the_ledger_are_variants(spark, damaged):
    rows = [tuple(r) for r in jobs.supplier_name_variants(spark, damaged).collect()]
    assert rows == [("HMRC", "ACME LTD", 2, [" acme ltd ", "Acme Ltd"], 2)]


def test_a_month_of_high_spend_is_a_rise_and_a_fall(spark, damaged):
    """The supplier's change of 300,000 counts; for a whole department it is too small."""
    rows = jobs.temporal_trend_anomalies(spark, damaged).orderBy("month").select(
        "level", "supplier", "month", "trend", "severity", "transactions", "change_pct").collect()
    assert [tuple(r) for r in rows] == [
        ("supplier", "BOLT PLC", "2025-02", "sharp_increase", "high", 2, 300.0),
        ("supplier", "BOLT PLC", "2025-03", "sharp_decrease", "medium", 1, -75.0)]
