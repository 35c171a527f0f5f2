"""The incremental anomaly table against one computed at once."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from builders import source_from_csv
from paytrail.operators import anomalies as an
from paytrail.operators import standardise as st
from paytrail.plans.incremental import DeliveryLog
from paytrail.session import new_run_dir
from paytrail.sources.tables import RuleSet, SpendSource


def test_late_and_changed_limits_give_the_whole_anomaly_table(spark, sf0001):
    source = SpendSource.from_dir(spark, sf0001)
    limits = RuleSet.from_dir(spark, sf0001).payment_limits
    lower = limits.withColumn(
        "high_payment_limit", (F.col("high_payment_limit") / 2).cast("decimal(18,2)"))
    ledger = st.standardise(source).cache()
    log = DeliveryLog(spark, new_run_dir(spark, "test_incremental"))
    assert log.apply(source, batch_size=3, max_batches=1) == 1
    log.apply(source, batch_size=3, payment_limits=limits)
    assert Counter(log.anomalies().collect()) == Counter(an.anomaly_feed(ledger, limits).collect())
    assert log.apply(source, payment_limits=lower) == 0
    assert Counter(log.anomalies().collect()) == Counter(an.anomaly_feed(ledger, lower).collect())
    assert log.ledger().count() == ledger.count()
    ledger.unpersist()


def test_a_long_backlog_takes_few_batches(spark):
    """Forty extracts, made up for the test; the last ten restate the first ten."""
    text = ("Department family,Entity,Date,Expense type,Expense area,Supplier,Transaction number,"
            "Amount,Description,Supplier Postcode\nHMRC,HMRC,02/01/2025,Sundry,Tech,Acme Ltd,H{0},{0}00,Misc,\n")
    source = source_from_csv(spark, [
        {"file_id": i, "path": f"data/HMRC/{i % 30}.csv", "text": text.format(i),
         "published_at": dt.datetime(2025, 7, 1) + dt.timedelta(days=i)} for i in range(40)])
    log = DeliveryLog(spark, new_run_dir(spark, "test_backlog"))
    assert log.apply(source, max_batches=1) == 1
    assert log.apply(source) == 4
    assert Counter(log.ledger().collect()) == Counter(st.standardise(source).collect())
