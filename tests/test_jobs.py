"""Whole jobs over the shared test tables: estimates, incremental and streaming
loads, written outputs and the learned tier."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F
from paytrail.plans import incremental, jobs
from paytrail.session import new_run_dir
from paytrail.sources.tables import RuleSet, SpendSource
from paytrail.streaming import deliveries


def _bag(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


def test_approx_quantiles_rank_error(spark, sf001):
    ledger = jobs.ledger_of(spark, sf001)
    est = {r["department"]: r for r in jobs.approx_amount_quantiles(spark, sf001).collect()}
    for dept, e in est.items():
        values = sorted(r[0] for r in ledger.where(F.col("department") == dept)
                        .select("amount").collect())
        n = len(values)
        assert e["n"] == n
        for name, q in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75), ("q95", 0.95)):
            v = e[name]
            below = sum(1 for x in values if x < v)
            at_or_below = sum(1 for x in values if x <= v)
            assert v in values
            assert below <= q * n + 0.01 * n and at_or_below >= q * n - 0.01 * n


def test_estimated_limits_stay_near_their_rank(spark, sf001):
    amounts = {}
    for r in jobs.ledger_of(spark, sf001).select("department", "amount").collect():
        amounts.setdefault(r["department"], []).append(r["amount"])
    limits = {r["department"]: r for r in jobs.approx_threshold_calibration(spark, sf001).collect()}
    assert limits.keys() == amounts.keys()
    for department, values in amounts.items():
        n, limit = len(values), limits[department]["limit"]
        wanted = int((n - 1) * 0.95 + 0.5)
        assert limits[department]["sample_rows"] == n and limit in values
        assert sum(v < limit for v in values) <= wanted + 0.005 * n
        assert sum(v <= limit for v in values) - 1 >= wanted - 0.005 * n


def test_approx_top_suppliers_guarantees(spark, sf001):
    ledger = jobs.ledger_of(spark, sf001)
    exact = {(r["department"], r["supplier"]): r["count"]
             for r in ledger.groupBy("department", "supplier").count().collect()}
    totals = {r["department"]: r["count"] for r in ledger.groupBy("department").count().collect()}
    got = {(r["department"], r["supplier"]): r["est_transactions"]
           for r in jobs.approx_top_suppliers(spark, sf001).collect()}
    for key, count in exact.items():
        n = totals[key[0]]
        if count > 0.02 * n:
            assert key in got
        if key in got:
            assert count > 0.01 * n
            assert count - 0.01 * n <= got[key] <= count


def test_approx_supplier_counts_close(spark, sf001):
    ledger = jobs.ledger_of(spark, sf001)
    exact = {(r["department"], r["month"]): r["n"] for r in
             ledger.groupBy("department", "month").agg(F.count_distinct("supplier").alias("n")).collect()}
    for r in jobs.approx_supplier_counts(spark, sf001).collect():
        true = exact[(r["department"], r["month"])]
        assert abs(r["approx_suppliers"] - true) <= 0.05 * true


def test_incremental_upsert_any_batch_size_and_restart(spark, sf0001):
    expect = _bag(jobs.ledger_of(spark, sf0001))
    src = SpendSource.from_dir(spark, sf0001)
    limits = RuleSet.from_dir(spark, sf0001).payment_limits
    log = incremental.DeliveryLog(spark, new_run_dir(spark, "test_incremental"))
    assert log.apply(src, batch_size=1, max_batches=3, payment_limits=limits) == 3
    log.apply(src, batch_size=2, payment_limits=limits)
    assert log.apply(src, batch_size=2, payment_limits=limits) == 0
    assert _bag(log.ledger()) == expect
    assert _bag(log.anomalies()) == _bag(jobs.anomalies_of(spark, sf0001))


def test_streaming_results_equal_batch(spark, sf0001):
    assert _bag(deliveries.streaming_ledger_ingest(spark, sf0001)) == _bag(jobs.ledger_of(spark, sf0001))
    # A second run resumes from the saved progress and gives the same rows.
    assert _bag(deliveries.streaming_ledger_ingest(spark, sf0001)) == _bag(jobs.ledger_of(spark, sf0001))
    assert _bag(deliveries.streaming_duplicate_patterns(spark, sf0001)) == \
        _bag(jobs.duplicate_patterns(spark, sf0001))
    assert _bag(deliveries.streaming_high_payments(spark, sf0001)) == \
        _bag(jobs.high_payments(spark, sf0001))
    assert _bag(deliveries.streaming_quality_metrics(spark, sf0001)) == \
        _bag(jobs.quality_metrics(spark, sf0001))
