"""Which payment each refund reverses.

A refund takes back the latest payment of the same supplier and amount that is still
open, so payments and refunds of one group pair up like brackets: every payment raises
the number of open payments by one and every refund takes the topmost away. Two rows
belong together when they reach the same level one after the other.

Levels are worked out in steps that stay bounded even if one group holds a large part
of the ledger: places within a block of lines, blocks within a day, days within a group.
A level is reached at most twice a day, so the last window holds two rows per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paytrail.operators.anomalies import LINE_BLOCK

GROUP = ["department", "supplier", "value"]


def _levels(rows: DataFrame, block: int) -> DataFrame:
    """``rows`` with ``level``: open payments once a payment is made or before a refund."""
    rows = rows.withColumn("block", F.floor(F.col("line_no") / F.lit(block)))
    part = [*GROUP, "date", "is_refund", "file_id", "block"]
    blocks = rows.groupBy(*part).agg(F.count(F.lit(1)).alias("n"))

    paid = F.coalesce(F.sum(F.when(~F.col("is_refund"), F.col("n"))), F.lit(0))
    by_day = Window.partitionBy(*GROUP).orderBy("date")
    lowest = F.least(F.min("balance").over(by_day), F.lit(0))
    days = (
        blocks.groupBy(*GROUP, "date").agg(paid.alias("paid"), F.sum("n").alias("rows"))
        .withColumn("balance", F.sum(F.col("paid") * 2 - F.col("rows")).over(by_day))
        .withColumn("open", F.col("balance") - lowest)
        .select(*GROUP, "date", "paid", F.lag("open", 1, 0).over(by_day).alias("open_before"))
    )
    earlier = Window.partitionBy(*GROUP, "date", "is_refund").orderBy("file_id", "block")
    before = F.sum("n").over(earlier) - F.col("n")
    starts = blocks.withColumn("before", before).join(days, [*GROUP, "date"]).drop("n")
    place = F.col("before") + F.row_number().over(Window.partitionBy(*part).orderBy("line_no"))
    level = F.when(F.col("is_refund"), F.col("open_before") + F.col("paid") + 1 - place).otherwise(
        F.col("open_before") + place)
    return rows.join(starts, part).withColumn("level", level)


def refund_matches(ledger: DataFrame, block: int = LINE_BLOCK) -> DataFrame:
    """One row per refund (an amount below 0) with the payment it reverses.

    Refunds are settled by date, file and line. Each takes the latest payment, on or
    before its date, of the same department and supplier and the opposite amount that no
    earlier refund took. The payment's key and ``days`` between them are null if none is
    left or the supplier is unknown ('').
    """
    rows = ledger.where("amount < 0 or (amount > 0 and supplier <> '')").select(
        "file_id", "line_no", "department", "supplier", "date", "amount",
        F.abs("amount").alias("value"), (F.col("amount") < 0).alias("is_refund"))
    refunded = rows.where("is_refund").select(*GROUP).distinct()
    levels = _levels(rows.join(refunded, GROUP, "left_semi"), block)
    at_level = Window.partitionBy(*GROUP, "level").orderBy("date", "is_refund")
    payment = F.lag(F.struct("file_id", "line_no", "date")).over(at_level)
    taken = F.when(F.col("level") > 0, payment)
    return levels.withColumn("payment", taken).where("is_refund").select(
        "file_id", "line_no", "department", "supplier", "amount",
        F.col("payment.file_id").alias("payment_file_id"),
        F.col("payment.line_no").alias("payment_line_no"),
        F.datediff("date", "payment.date").alias("days"))
