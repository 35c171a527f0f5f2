"""Reading a landing folder of CSV extracts: the same answers as the tables.

The extract lines are the made-up golden rows of test_golden.
"""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from test_golden import DFT_CSV, HMRC_CSV, HOME_OFFICE_CSV, MISSING_HEADER_CSV

from paytrail.operators import standardise as st
from paytrail.plans.jobs import ingest_extracts
from paytrail.session import new_run_dir
from paytrail.sources import manifest
from paytrail.sources.landing import read_landing

# The HMRC columns in another order, with an extra column: the same rows.
REORDERED_HMRC = """Amount,Supplier,Extra,Department family,Entity,Date,Expense type,Expense area,Transaction number,Description,Supplier Postcode
"£45,000.00",Reorder Ltd,x,HMRC,HMRC,07/01/2025,Sundry,Tech,R1,"Quoted, with comma",
"""


# Made-up damage: a byte-order mark, CRLF ends, a line break and doubled quotes in a cell,
# outer spaces, and a last line of commas only.
CRLF_DFT = (
    "\ufeff £ ,Department Family,Entity,Date,Expense Type,Expense Area,Supplier,"
    "Transaction No,Item Text,Postal Code\r\n"
    '"£1,000.50",DfT, Rail ,05/02/2025,Fees,Roads,Café Ltd,W1,"Said ""go""\r\nthen left",\r\n'
    ",,,,,,,,,\r\n"
)


def _write(folder: str, rel: str, text: str, encoding: str = "utf-8") -> None:
    path = os.path.join(folder, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(text.encode(encoding))


def test_landing_folder_gives_the_golden_ledger(spark):
    root = new_run_dir(spark, "test_landing")
    _write(root, "data/HMRC/hmrc 2025.csv", HMRC_CSV)
    _write(root, "data/HMRC/reordered.csv", REORDERED_HMRC)
    _write(root, "data/Home Office/home office 2025.csv", HOME_OFFICE_CSV)
    _write(root, "data/department=DfT/dft 2025.csv", DFT_CSV)
    _write(root, "data/Cabinet Office/co.csv", HMRC_CSV)
    _write(root, "data/HMRC/broken.csv", MISSING_HEADER_CSV)
    _write(root, "data/HMRC/notes.txt", "not an extract")

    src = read_landing(spark, root, new_run_dir(spark, "test_landing_lines"))
    status = {r["file_name"]: r["status"] for r in manifest.file_status(src.files).collect()}
    assert status == {"hmrc 2025.csv": "loaded", "reordered.csv": "loaded",
                      "home office 2025.csv": "loaded", "dft 2025.csv": "loaded",
                      "co.csv": "unknown_folder", "broken.csv": "missing_headers"}
    ledger = st.standardise(src).collect()
    assert len(ledger) == 14
    by_tx = {r["transaction_number"]: r for r in ledger}
    r1 = by_tx["R1"]
    assert r1["supplier"] == "REORDER LTD" and str(r1["amount"]) == "45000.00"
    assert r1["description"] == "Quoted, with comma" and r1["source_file"] == "reordered.csv"
    assert by_tx["T1"]["department"] == "DfT"
    lines = sorted(r["line_no"] for r in ledger if r["source_file"] == "hmrc 2025.csv")
    assert lines == [1, 2, 3, 4, 5, 6]


def test_each_file_is_read_in_its_own_encoding(spark):
    root = new_run_dir(spark, "test_landing")
    _write(root, "utf-8/DfT/a.csv", CRLF_DFT)
    _write(root, "western/DfT/b.csv", CRLF_DFT.removeprefix("\ufeff"), "windows-1252")
    _write(root, "utf-8/HMRC/empty.csv", "")
    encoding = F.when(F.col("path").contains("/western/"), "windows-1252").otherwise("utf-8")
    rows = ingest_extracts(spark, root, encoding).orderBy("source_file").collect()
    assert [r["source_file"] for r in rows] == ["a.csv", "b.csv"]
    for row in rows:
        assert (row["supplier"], str(row["amount"]), row["entity"]) == ("CAFÉ LTD", "1000.50", " Rail ")
        assert row["description"] == 'Said "go"\r\nthen left'
        assert row["postcode"] == ""


def test_a_folder_without_loadable_files_gives_an_empty_ledger(spark):
    root = new_run_dir(spark, "test_landing")
    _write(root, "Cabinet Office/a.csv", HMRC_CSV)
    assert ingest_extracts(spark, root).count() == 0
