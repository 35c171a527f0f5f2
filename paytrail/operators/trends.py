"""Month-on-month spending changes that deserve a look.

Monthly net spend is aggregated per department and per (department, supplier);
each month is compared with the key's previous month present and with the
mean and spread of its six months before. Windows run over the monthly
aggregates (one row per key and month), never over payment rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paytrail.operators.anomalies import MONEY

BASELINE_MONTHS = 6
CHANGE_PCT = 50.0
Z_LIMIT = 3.0
# Smallest absolute monthly change worth a flag, per level, in pounds.
MIN_CHANGE = {"department": 1_000_000, "supplier": 250_000}


def _monthly(ledger: DataFrame, keys: list[str]) -> DataFrame:
    return ledger.groupBy(*keys, "month").agg(
        F.sum("amount").cast(MONEY).alias("spend"), F.count(F.lit(1)).alias("transactions"))


def _flags(monthly: DataFrame, keys: list[str], level: str) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy("month")
    past = order.rowsBetween(-BASELINE_MONTHS, -1)
    spend = F.col("spend").cast("double")
    df = (
        monthly
        .withColumn("previous_month", F.lag("month").over(order))
        .withColumn("previous_spend", F.lag("spend").over(order))
        .withColumn("_mean", F.avg(spend).over(past))
        .withColumn("_std", F.stddev_samp(spend).over(past))
        .withColumn("_history", F.count(F.lit(1)).over(past))
    )
    change = spend - F.col("previous_spend").cast("double")
    change_pct = F.try_divide(change, F.abs(F.col("previous_spend").cast("double"))) * F.lit(100.0)
    z = F.try_divide(spend - F.col("_mean"), F.col("_std"))
    big_jump = (F.abs(change_pct) >= CHANGE_PCT) & (F.abs(change) >= MIN_CHANGE[level])
    outlier = (F.col("_history") >= 3) & (F.abs(z) >= Z_LIMIT) & (F.abs(change) >= MIN_CHANGE[level])
    kind = (F.when(big_jump & (change > 0), F.lit("sharp_increase"))
            .when(big_jump, F.lit("sharp_decrease"))
            .when(outlier, F.lit("unusual_month")))
    severity = F.when(F.coalesce(F.abs(z) >= 2 * Z_LIMIT, F.lit(False))
                      | F.coalesce(F.abs(change_pct) >= 4 * CHANGE_PCT, F.lit(False)),
                      F.lit("high")).otherwise(F.lit("medium"))
    supplier = F.col("supplier") if "supplier" in keys else F.lit(None).cast("string")
    return (
        df.withColumn("trend", kind)
        .where(F.col("trend").isNotNull())
        .select(
            F.lit(level).alias("level"), "department", supplier.alias("supplier"), "month",
            "trend", severity.alias("severity"), "transactions", "spend", "previous_month",
            "previous_spend", change_pct.alias("change_pct"),
            F.col("_mean").alias("baseline_mean"), z.alias("z_score"),
        )
    )


def temporal_trend_anomalies(ledger: DataFrame) -> DataFrame:
    """Sharp month-on-month increases, decreases and unusual months per department and supplier."""
    by_department = _flags(_monthly(ledger, ["department"]), ["department"], "department")
    by_supplier = _flags(_monthly(ledger, ["department", "supplier"]), ["department", "supplier"],
                         "supplier")
    return by_department.unionByName(by_supplier)
