"""Delivery streams arriving out of order: lines before their file, restated files later.

The extract lines are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from builders import source_from_csv
from paytrail.plans import jobs
from paytrail.session import new_run_dir
from paytrail.streaming import deliveries
from paytrail.streaming.deliveries import DeliveryStream

HMRC_V1 = """Department family,Entity,Date,Expense type,Expense area,Supplier,Transaction number,Amount,Description,Supplier Postcode
HMRC,HMRC,02/01/2025,Sundry,Tech,Acme Ltd,H1,30000,Misc,
HMRC,HMRC,03/01/2025,Sundry,Tech,Acme Ltd,H2,30000,Misc,
"""
HMRC_V2 = """Department family,Entity,Date,Expense type,Expense area,Supplier,Transaction number,Amount,Description,Supplier Postcode
HMRC,HMRC,02/01/2025,Sundry,Tech,Acme Ltd,H1,31000,Misc,
"""


def _append(df, folder: str, name: str) -> None:
    df.write.mode("append").parquet(f"{folder}/{name}.parquet")


def test_lines_wait_for_their_file_and_restatements_replace(spark):
    t0 = dt.datetime(2025, 7, 1)
    v1 = source_from_csv(spark, [{"file_id": 1, "path": "data/HMRC/a.csv", "text": HMRC_V1,
                                  "published_at": t0}])
    v2 = source_from_csv(spark, [{"file_id": 2, "path": "data/HMRC/a.csv", "text": HMRC_V2,
                                  "published_at": t0 + dt.timedelta(days=30)}])
    inbox = new_run_dir(spark, "test_inbox")
    # Empty tables first, so every stream knows its schema.
    _append(v1.files.limit(0), inbox, "spend_files")
    for lay in v1.layouts:
        _append(v1.lines[lay.department].limit(0), inbox, lay.lines_table)

    stream = DeliveryStream(spark, new_run_dir(spark, "test_stream"))

    def ledger_rows():
        return sorted((r["file_id"], r["line_no"], str(r["amount"])) for r in stream.current().collect())

    # The lines arrive before their file's row: they are held.
    _append(v1.lines["HMRC"], inbox, "hmrc_lines")
    stream.run(inbox)
    assert ledger_rows() == []

    # The file's row arrives: the held lines join the ledger.
    _append(v1.files, inbox, "spend_files")
    stream.run(inbox)
    assert ledger_rows() == [(1, 1, "30000.00"), (1, 2, "30000.00")]

    # A restated delivery of the same path replaces the older rows.
    _append(v2.files, inbox, "spend_files")
    _append(v2.lines["HMRC"], inbox, "hmrc_lines")
    stream.run(inbox)
    assert ledger_rows() == [(2, 1, "31000.00")]

    # Running again with nothing new changes nothing.
    stream.run(inbox)
    assert ledger_rows() == [(2, 1, "31000.00")]


@pytest.fixture(scope="module")
def arrivals(spark, sf0001):
    """The tables in several files each, so that lines come before, with and after their file."""
    folder = new_run_dir(spark, "test_arrivals")
    names = ["spend_files", "hmrc_lines", "home_office_lines", "dft_lines"]
    for shift, name in enumerate(names):
        rows = spark.read.parquet(f"{sf0001}/{name}.parquet")
        for part in range(3):
            _append(rows.where((F.col("file_id") + shift) % 3 == part).coalesce(1), folder, name)
    _append(spark.read.parquet(f"{sf0001}/payment_limits.parquet"), folder, "payment_limits")
    return folder


@pytest.mark.parametrize("streamed, whole", [
    (deliveries.streaming_ledger_ingest, jobs.standardise_ledger),
    (deliveries.streaming_quality_metrics, jobs.quality_metrics),
    (deliveries.streaming_monthly_trends,
     lambda spark, folder: jobs.ledger_of(spark, folder).groupBy("department", "month").agg(
         F.count("*"), F.sum("amount").cast("decimal(28,2)"))),
    (deliveries.streaming_high_payments, jobs.high_payments),
    (deliveries.streaming_duplicate_patterns, jobs.duplicate_patterns),
])
def test_many_batches_give_the_result_of_one_job(spark, sf0001, arrivals, streamed, whole):
    expected = sorted(map(repr, map(tuple, whole(spark, sf0001).collect())))
    assert sorted(map(repr, map(tuple, streamed(spark, arrivals).collect()))) == expected
    again = streamed(spark, arrivals)  # nothing new: the same result, no delivery counted twice
    assert sorted(map(repr, map(tuple, again.collect()))) == expected


STREAMED = [
    (deliveries.streaming_ledger_ingest, jobs.standardise_ledger),
    (deliveries.streaming_quality_metrics, jobs.quality_metrics),
    (deliveries.streaming_monthly_trends,
     lambda spark, folder: jobs.ledger_of(spark, folder).groupBy("department", "month").agg(
         F.count("*"), F.sum("amount").cast("decimal(28,2)"))),
    (deliveries.streaming_high_payments, jobs.high_payments),
    (deliveries.streaming_duplicate_patterns, jobs.duplicate_patterns),
]


@pytest.fixture(scope="module")
def stepwise(spark, sf0001):
    """What every job returns when the tables land in three steps, lines out of step with files."""
    folder = new_run_dir(spark, "test_steps")
    _append(spark.read.parquet(f"{sf0001}/payment_limits.parquet"), folder, "payment_limits")
    names = ["spend_files", "hmrc_lines", "home_office_lines", "dft_lines"]
    for part in range(3):
        for shift, name in enumerate(names):
            rows = spark.read.parquet(f"{sf0001}/{name}.parquet")
            _append(rows.where((F.col("file_id") + shift) % 3 == part).coalesce(1), folder, name)
        results = {streamed: streamed(spark, folder) for streamed, _ in STREAMED}
    return results


@pytest.mark.parametrize("streamed, whole", STREAMED)
def test_tables_landing_in_steps_give_the_result_of_one_job(spark, sf0001, stepwise, streamed, whole):
    expected = sorted(map(repr, map(tuple, whole(spark, sf0001).collect())))
    assert sorted(map(repr, map(tuple, stepwise[streamed].collect()))) == expected


def test_files_that_have_landed_are_taken_in_together(spark, arrivals):
    stream = DeliveryStream(spark, new_run_dir(spark, "test_backlog"))
    stream.run(arrivals)
    assert len(stream.commits()) == 1
