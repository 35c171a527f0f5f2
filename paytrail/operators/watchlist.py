"""Every warning sign about a supplier in one row."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paytrail.operators import anomalies as an
from paytrail.operators.trends import temporal_trend_anomalies

COUNTS = ["high_payments", "duplicate_patterns", "spend_concentration", "txn_concentration",
          "flagged_months"]


def _signs(found: DataFrame, sign: str, amount: Column | None = None) -> DataFrame:
    """One row per finding, with 1 in its own column and 0 in the others."""
    counts = [F.lit(int(name == sign)).alias(name) for name in COUNTS]
    paid_twice = F.lit(0) if amount is None else amount
    return found.select("department", "supplier", *counts, paid_twice.cast(an.MONEY).alias("paid_twice"))


def supplier_watchlist(ledger: DataFrame, payment_limits: DataFrame) -> DataFrame:
    """One row per department and supplier with an anomaly or an unusual month.

    ``possible_overpayment`` adds up the later payment of every pair of equal payments
    at most a week apart. ``ledger`` is read several times, so pass a written table.
    """
    totals = an.supplier_totals(ledger)
    trends = temporal_trend_anomalies(ledger).where("level = 'supplier'")
    pairs = an.duplicate_payment_pairs(ledger).where("amount > 0")
    signs = [
        _signs(an.high_payments(ledger, payment_limits), "high_payments"),
        _signs(an.duplicate_patterns(ledger), "duplicate_patterns"),
        _signs(an.concentration_spend(ledger, totals=totals), "spend_concentration"),
        _signs(an.concentration_txn(ledger, totals=totals), "txn_concentration"),
        _signs(trends, "flagged_months"),
        _signs(pairs, "", F.col("amount")),
    ]
    flagged = reduce(DataFrame.unionByName, signs).groupBy("department", "supplier").agg(
        *[F.sum(name).alias(name) for name in COUNTS],
        F.sum("paid_twice").cast(an.MONEY).alias("possible_overpayment"))
    return an.supplier_aggregate(ledger).join(flagged, ["department", "supplier"]).select(
        "department", "supplier", "transactions", "spend", "high_payments", "duplicate_patterns",
        *[(F.col(name) > 0).alias(name) for name in ("spend_concentration", "txn_concentration")],
        "flagged_months", "possible_overpayment")
