"""Anomaly detectors over the payment ledger.

Every detector returns the anomaly schema: anomaly_type, severity, department,
supplier, details, amount decimal(28,2), count bigint.

* High payments: a row per payment strictly above its department's limit.
  The limit table has one row per department and is broadcast; no shuffle.
* Duplicate patterns: (department, supplier, amount) groups with two payments
  at most seven days apart. The ledger is pre-aggregated to the set of
  distinct payment dates per group, so a hot group costs at most one entry
  per calendar day, never one per payment.
* Supplier concentration: a supplier's share of its department's net spend
  (> 15%) or payments (> 10%). One partial/final aggregate per
  (department, supplier); department totals come from that small aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paytrail.functions.text import fixed_decimals, month_key, share, whole_pounds

ANOMALY_COLUMNS = ["anomaly_type", "severity", "department", "supplier", "details",
                   "amount", "count"]

ANOMALY_SCHEMA = T.StructType([
    T.StructField("anomaly_type", T.StringType()),
    T.StructField("severity", T.StringType()),
    T.StructField("department", T.StringType()),
    T.StructField("supplier", T.StringType()),
    T.StructField("details", T.StringType()),
    T.StructField("amount", T.DecimalType(28, 2)),
    T.StructField("count", T.LongType()),
])

DUPLICATE_WINDOW_DAYS = 7
DUPLICATE_HIGH_COUNT = 4
SPEND_SHARE_LIMIT = 0.15
TXN_SHARE_LIMIT = 0.10

MONEY = T.DecimalType(28, 2)


def _anomaly(anomaly_type: str, severity: Column, details: Column, amount: Column,
             count: Column) -> list[Column]:
    return [
        F.lit(anomaly_type).alias("anomaly_type"),
        severity.alias("severity"),
        F.col("department"),
        F.col("supplier"),
        details.alias("details"),
        amount.cast(MONEY).alias("amount"),
        count.cast("long").alias("count"),
    ]


def high_payments(ledger: DataFrame, payment_limits: DataFrame) -> DataFrame:
    """Payments strictly above their department's limit, with the row key.

    Departments without a limit are never flagged.
    """
    limits = payment_limits.select("department", F.col("high_payment_limit").alias("_limit"))
    details = F.concat(
        F.lit("Payment of £"), whole_pounds(F.col("amount")),
        F.lit(" exceeds £"), whole_pounds(F.col("_limit")), F.lit(" threshold"))
    return (
        ledger.join(limits, "department")
        .where(F.col("amount") > F.col("_limit"))
        .select("file_id", "line_no",
                *_anomaly("high_payment", F.lit("high"), details, F.col("amount"), F.lit(1)))
    )


def _adjacent_within(dates: Column, days: int) -> Column:
    """True when two neighbours of a sorted date array are at most ``days`` apart."""
    gaps = F.zip_with(F.slice(dates, 2, F.size(dates)), dates,
                      lambda later, earlier: F.datediff(later, earlier))
    return F.coalesce(F.array_min(gaps) <= days, F.lit(False))


def duplicate_groups(ledger: DataFrame) -> DataFrame:
    """Per (department, supplier, amount): payment count and sorted distinct dates."""
    return ledger.groupBy("department", "supplier", "amount").agg(
        F.count(F.lit(1)).alias("payments"),
        F.array_sort(F.collect_set("date")).alias("dates"),
    )


GROUP_KEYS = ["department", "supplier", "amount"]


def payment_days(ledger: DataFrame) -> DataFrame:
    """Payments per (department, supplier, amount) and date: counts that can be added up."""
    return ledger.groupBy(*GROUP_KEYS, "date").agg(F.count(F.lit(1)).alias("payments"))


def groups_of_days(days: DataFrame) -> DataFrame:
    """``duplicate_groups`` from payments per group and date."""
    return days.groupBy(*GROUP_KEYS).agg(
        F.sum("payments").alias("payments"), F.array_sort(F.collect_set("date")).alias("dates"))


def duplicate_patterns(ledger: DataFrame, window_days: int = DUPLICATE_WINDOW_DAYS,
                       high_count: int = DUPLICATE_HIGH_COUNT) -> DataFrame:
    """Groups of equal (department, supplier, amount) paid twice within ``window_days``.

    Same-day payments count (gap 0); zero and negative amounts and the empty
    supplier are groups like any other. ``count`` is every payment of the
    group at any date, so "paid C times within 7 days" describes the whole
    group, however spread out. A group has two payments at most
    ``window_days`` apart exactly when it has more payments than distinct
    dates (a shared day) or two neighbouring distinct dates that close.
    """
    return duplicate_patterns_from_groups(duplicate_groups(ledger), window_days, high_count)


def duplicate_patterns_from_groups(groups: DataFrame, window_days: int = DUPLICATE_WINDOW_DAYS,
                                   high_count: int = DUPLICATE_HIGH_COUNT) -> DataFrame:
    """Flag groups from their (payments, sorted distinct dates) state."""
    flagged = (F.col("payments") > F.size("dates")) | _adjacent_within(F.col("dates"), window_days)
    severity = F.when(F.col("payments") >= high_count, F.lit("high")).otherwise(F.lit("medium"))
    details = F.concat(F.lit("£"), whole_pounds(F.col("amount")), F.lit(" paid "),
                       F.col("payments").cast("string"),
                       F.lit(f" times within {window_days} days"))
    return groups.where(flagged).select(
        *_anomaly("duplicate_pattern", severity, details, F.col("amount"), F.col("payments")))


LINE_BLOCK = 4096


def duplicate_payment_pairs(ledger: DataFrame, window_days: int = DUPLICATE_WINDOW_DAYS,
                            block: int = LINE_BLOCK) -> DataFrame:
    """Adjacent payments of one (department, supplier, amount) at most ``window_days`` apart.

    Rows are ordered by date, file_id, line_no within the group. That order is
    cut into three levels so no window partition grows with the data, even
    for a group holding a third of all payments:

    * segments: (group, date, file_id, block of ``block`` line numbers); pairs
      inside a segment come from ``lag`` ordered by line_no;
    * segments of one (group, date), ordered by (file_id, block): each
      segment's first row pairs with the previous segment's last row (gap 0);
    * days of one group, ordered by date: each day's first row pairs with the
      previous day's last row when they are at most ``window_days`` apart.

    Each level's windows hold at most ``block`` rows, the segments of one
    day, or one row per calendar day.
    """
    keys = ["department", "supplier", "amount"]
    rows = ledger.select(*keys, "date", "file_id", "line_no").withColumn(
        "_blk", F.floor(F.col("line_no") / F.lit(block)))

    def pair(first: Column, second: Column, gap: Column) -> list[Column]:
        return [*[F.col(k) for k in keys],
                first["file_id"].alias("first_file_id"), first["line_no"].alias("first_line_no"),
                second["file_id"].alias("second_file_id"), second["line_no"].alias("second_line_no"),
                gap.cast("int").alias("gap_days")]

    row_key = F.struct("file_id", "line_no")
    in_segment = Window.partitionBy(*keys, "date", "file_id", "_blk").orderBy("line_no")
    within_segment = (
        rows.withColumn("_prev", F.lag(row_key).over(in_segment))
        .where(F.col("_prev").isNotNull())
        .select(*pair(F.col("_prev"), row_key, F.lit(0)))
    )

    segments = rows.groupBy(*keys, "date", "file_id", "_blk").agg(
        F.min(row_key).alias("_first"), F.max(row_key).alias("_last"))
    in_day = Window.partitionBy(*keys, "date").orderBy("file_id", "_blk")
    across_segments = (
        segments.withColumn("_prev_last", F.lag("_last").over(in_day))
        .where(F.col("_prev_last").isNotNull())
        .select(*pair(F.col("_prev_last"), F.col("_first"), F.lit(0)))
    )

    days = segments.groupBy(*keys, "date").agg(
        F.min("_first").alias("_first"), F.max("_last").alias("_last"))
    by_day = Window.partitionBy(*keys).orderBy("date")
    across_days = (
        days.withColumn("_prev_last", F.lag("_last").over(by_day))
        .withColumn("_gap", F.datediff("date", F.lag("date").over(by_day)))
        .where(F.col("_gap") <= window_days)
        .select(*pair(F.col("_prev_last"), F.col("_first"), F.col("_gap")))
    )
    return within_segment.unionByName(across_segments).unionByName(across_days)


def supplier_aggregate(ledger: DataFrame) -> DataFrame:
    """Per (department, supplier): rows and net spend."""
    return ledger.groupBy("department", "supplier").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("amount").cast(MONEY).alias("spend"),
    )


def with_department_totals(per_supplier: DataFrame) -> DataFrame:
    """Add each department's rows and net spend to a supplier aggregate.

    The totals are summed from the supplier aggregate in parts and broadcast as one
    row per department, so no task gathers a department's suppliers.
    """
    totals = per_supplier.groupBy("department").agg(
        F.sum("transactions").alias("dept_transactions"),
        F.sum("spend").cast(MONEY).alias("dept_spend"),
    )
    columns = per_supplier.columns
    return per_supplier.join(F.broadcast(totals), "department").select(*columns, "dept_transactions", "dept_spend")


def supplier_totals(ledger: DataFrame) -> DataFrame:
    """Per (department, supplier): rows, net spend, and the department's totals."""
    return with_department_totals(supplier_aggregate(ledger))


def _share_details(ratio: Column, what: str, limit: float) -> Column:
    return F.concat(fixed_decimals(ratio * F.lit(100.0), 1),
                    F.lit(f"% of department {what} (>{limit * 100:.1f}% threshold)"))


def concentration_spend(ledger: DataFrame, limit: float = SPEND_SHARE_LIMIT,
                        totals: DataFrame | None = None) -> DataFrame:
    """Suppliers whose net spend is more than ``limit`` of their department's.

    A department whose net spend is 0 flags nothing; a negative total keeps
    its sign.
    """
    totals = supplier_totals(ledger) if totals is None else totals
    ratio = share(F.col("spend"), F.col("dept_spend"))
    return (
        totals.withColumn("_ratio", ratio)
        .where(F.col("_ratio") > limit)
        .select(*_anomaly("supplier_concentration_spend", F.lit("high"),
                          _share_details(F.col("_ratio"), "total spend", limit),
                          F.col("spend"), F.col("transactions")))
    )


def concentration_txn(ledger: DataFrame, limit: float = TXN_SHARE_LIMIT,
                      totals: DataFrame | None = None) -> DataFrame:
    """Suppliers with more than ``limit`` of their department's payments."""
    totals = supplier_totals(ledger) if totals is None else totals
    ratio = share(F.col("transactions"), F.col("dept_transactions"))
    return (
        totals.withColumn("_ratio", ratio)
        .where(F.col("_ratio") > limit)
        .select(*_anomaly("supplier_concentration_txn", F.lit("medium"),
                          _share_details(F.col("_ratio"), "transactions", limit),
                          F.col("spend"), F.col("transactions")))
    )


def department_supplier_shares(ledger: DataFrame) -> DataFrame:
    """Every supplier's share (a fraction) of its department's spend and payments."""
    return supplier_totals(ledger).select(
        "department", "supplier", "transactions", "spend",
        share(F.col("spend"), F.col("dept_spend")).alias("spend_share"),
        share(F.col("transactions"), F.col("dept_transactions")).alias("txn_share"),
    )


def anomaly_feed(ledger: DataFrame, payment_limits: DataFrame) -> DataFrame:
    """All detector findings in one table; duplicates kept; typed even when empty."""
    totals = supplier_totals(ledger)
    parts = [
        high_payments(ledger, payment_limits).select(*ANOMALY_COLUMNS),
        duplicate_patterns(ledger),
        concentration_spend(ledger, totals=totals),
        concentration_txn(ledger, totals=totals),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def type_severity_counts(anomalies: DataFrame) -> DataFrame:
    """Anomaly rows per (type, severity), largest first."""
    return (
        anomalies.groupBy("anomaly_type", "severity")
        .agg(F.count(F.lit(1)).alias("anomalies"))
        .orderBy(F.desc("anomalies"), "anomaly_type", "severity")
    )


def high_payment_rate_by_month(ledger: DataFrame, payment_limits: DataFrame) -> DataFrame:
    """Per (department, month): payments, high payments, their spend and rate."""
    limits = payment_limits.select("department", F.col("high_payment_limit").alias("_limit"))
    high = F.coalesce(F.col("amount") > F.col("_limit"), F.lit(False))
    return (
        ledger.join(limits, "department", "left")
        .groupBy("department", "month")
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            F.count_if(high).alias("high_payments"),
            F.coalesce(F.sum(F.when(high, F.col("amount"))), F.lit(0)).cast(MONEY).alias("high_spend"),
        )
        .withColumn("high_rate", share(F.col("high_payments"), F.col("transactions")))
    )


def pattern_months(ledger: DataFrame, window_days: int = DUPLICATE_WINDOW_DAYS) -> DataFrame:
    """Per duplicate pattern, the month in which it first shows.

    That is the first date with a payment at most ``window_days`` after the one before
    it. Windows run over one row per group and calendar day.
    """
    keys = ["department", "supplier", "amount"]
    days = ledger.groupBy(*keys, "date").agg(F.count(F.lit(1)).alias("_payments"))
    gap = F.datediff("date", F.lag("date").over(Window.partitionBy(*keys).orderBy("date")))
    return (
        days.withColumn("_gap", gap)
        .where((F.col("_payments") > 1) | (F.col("_gap") <= window_days))
        .groupBy(*keys).agg(month_key(F.min("date")).alias("month"))
    )


def month_counts(ledger: DataFrame, payment_limits: DataFrame) -> DataFrame:
    """Anomalies per department and month; together as many as ``anomaly_feed`` has rows.

    High payments count in the month of the payment and duplicate patterns in the month
    in which they first show. Supplier concentrations judge all months together, so
    their month is null.
    """
    one = F.lit(1).cast("long").alias("anomalies")
    high = high_payment_rate_by_month(ledger, payment_limits).where("high_payments > 0")
    patterns = pattern_months(ledger).select("department", "month", one)
    totals = supplier_totals(ledger)
    shares = concentration_spend(ledger, totals=totals).unionByName(
        concentration_txn(ledger, totals=totals))
    return (
        high.select("department", "month", F.col("high_payments").alias("anomalies"))
        .unionByName(patterns)
        .unionByName(shares.select("department", F.lit(None).cast("string").alias("month"), one))
        .groupBy("department", "month").agg(F.sum("anomalies").alias("anomalies"))
    )
