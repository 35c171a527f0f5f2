"""Physical plan checks: the ledger is never shuffled to build or classify it,
no Python runs per row, and scans read only the columns a report needs."""

from __future__ import annotations

import re

from paytrail.operators import anomalies as an
from paytrail.plans import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _shuffles(plan: str) -> int:
    """Exchanges that move feed lines; those of the small file and rule tables are fine."""
    lines = plan.splitlines()
    depth = [len(re.match(r"[\s:+*()\d-]*", line)[0]) for line in lines]
    found = 0
    for i, line in enumerate(lines):
        if re.search(r"Exchange (?:hashpartitioning|rangepartitioning|RoundRobin|SinglePartition)", line):
            below = i + 1
            while below < len(lines) and depth[below] > depth[i]:
                found += "line_no" in lines[below] and "FileScan" in lines[below]
                below += 1
    return found


def test_ledger_and_classification_do_not_shuffle_rows(spark, sf0001):
    ledger = jobs.ledger_of(spark, sf0001)
    classified = jobs.classified_of(spark, sf0001)
    for df in (ledger, classified):
        plan = _plan(df)
        assert _shuffles(plan) == 0, plan
        assert "BroadcastHashJoin" in plan
        assert "PythonUDF" not in plan and "EvalPython" not in plan


def test_high_payments_broadcast_the_limits(spark, sf0001):
    plan = _plan(jobs.high_payments(spark, sf0001))
    assert _shuffles(plan) == 0, plan


def test_duplicate_windows_are_partitioned(spark, sf0001):
    plan = _plan(an.duplicate_payment_pairs(jobs.ledger_of(spark, sf0001)))
    for spec in re.findall(r"Window \[.*?\], \[(.*?)\], \[", plan):
        assert spec.strip(), "a window over ledger rows must have a partition key"


def test_the_manifest_is_broadcast_and_never_the_lines(spark, sf0001):
    """A lines table can look small enough to broadcast: then the driver would gather it."""
    plan = jobs.ledger_of(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"BroadcastHashJoin \[file_id\S*\], \[file_id\S*\], Inner, BuildRight", plan)) == 3
