"""What a restated file changed against the delivery it replaced."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paytrail.operators.standardise import keep_valid, parsed_lines
from paytrail.sources import manifest
from paytrail.sources.tables import SpendSource

PAYMENT = ["transaction_number", "date", "supplier", "amount"]


def restated_files(source: SpendSource) -> DataFrame:
    """Loadable deliveries of a path that has an earlier loadable one, with that one's id."""
    loadable = manifest.loadable_files(source.files, source.layouts).select("file_id")
    earlier = Window.partitionBy("path").orderBy("published_at", "file_id")
    return (
        source.files.join(loadable, "file_id", "left_semi")
        .select("file_id", "path", F.lag("file_id").over(earlier).alias("previous_file_id"))
        .where("previous_file_id is not null")
    )


def restatement_changes(source: SpendSource) -> DataFrame:
    """Payments added, removed and unchanged per restated file, and the change in spend.

    Payments match on number, date, supplier and amount, each at most once. They are
    counted per file before versions are compared, so repeats cost one row.
    """
    restated = restated_files(source)
    payments = keep_valid(
        parsed_lines(source, manifest.loadable_files(source.files, source.layouts)))
    counts = payments.groupBy("file_id", *PAYMENT).agg(F.count(F.lit(1)).alias("n"))
    # A delivery is compared with the one before it and with the one after it.
    sides = restated.select("file_id", F.explode(F.array(
        F.struct(F.col("file_id").alias("counted_id"), F.lit(True).alias("is_new")),
        F.struct(F.col("previous_file_id").alias("counted_id"), F.lit(False).alias("is_new")),
    )).alias("side")).select("file_id", "side.*")
    new = F.coalesce(F.sum(F.when(F.col("is_new"), F.col("n"))), F.lit(0))
    old = F.coalesce(F.sum(F.when(~F.col("is_new"), F.col("n"))), F.lit(0))
    matched = (
        counts.withColumnRenamed("file_id", "counted_id").join(sides, "counted_id")
        .groupBy("file_id", *PAYMENT).agg(new.alias("new"), old.alias("old"))
    )
    same = F.least("new", "old")
    changes = matched.groupBy("file_id").agg(
        F.sum(same).alias("unchanged"),
        F.sum(F.col("new") - same).alias("added"),
        F.sum(F.col("old") - same).alias("removed"),
        F.sum(F.col("amount") * (F.col("new") - F.col("old"))).alias("spend_change"),
    )
    filled = [F.coalesce(name, F.lit(0)).cast(kind).alias(name) for name, kind in (
        ("unchanged", "long"), ("added", "long"), ("removed", "long"),
        ("spend_change", "decimal(28,2)"))]
    return restated.join(changes, "file_id", "left").select(
        "file_id", "path", "previous_file_id", *filled)
