"""When files were published, and how that changes what is known about a month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paytrail.functions.text import file_month, month_key, parent_folder
from paytrail.operators.anomalies import MONEY
from paytrail.operators.standardise import keep_valid, load_audit, parsed_lines
from paytrail.sources import manifest
from paytrail.sources.tables import SpendSource


def publication_coverage(source: SpendSource) -> DataFrame:
    """For every department and month, the current files that report it.

    Months run from the first to the last that any department's file reports, without
    gaps, so a month with no usable file stands out. Files whose name gives no month are
    left out. ``transactions`` are the files' ledger rows, whatever month they are dated in;
    ``first_published`` looks at all deliveries of the files' paths.
    """
    departments = [lay.department for lay in source.layouts]
    first = source.files.groupBy("path").agg(F.min("published_at").alias("first_published"))
    files = (
        load_audit(source).where(F.col("status") != manifest.SUPERSEDED)
        .join(source.files.select("file_id", "file_name"), "file_id")
        .join(first, "path")
        .withColumn("department", parent_folder(F.col("path")))
        .withColumn("month", file_month(F.col("file_name")))
        .where(F.col("department").isin(departments) & F.col("month").isNotNull())
    )
    found = files.groupBy("department", "month").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(F.col("status") == manifest.LOADED).alias("usable_files"),
        F.sum("kept").alias("transactions"),
        F.min("first_published").alias("first_published"))
    months = found.agg(F.min("month").alias("first"), F.max("month").alias("last")).select(
        F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("month"))
    every = months.select(F.explode(F.array(*map(F.lit, departments))).alias("department"), "month")
    counts = [F.coalesce(name, F.lit(0)).cast("long").alias(name)
              for name in ("files", "usable_files", "transactions")]
    return every.join(found, ["department", "month"], "left").select(
        "department", month_key(F.col("month")).alias("month"), *counts, "first_published")


def _utc_month(moment: Column) -> Column:
    return F.date_format(F.to_utc_timestamp(moment, F.current_timezone()), "yyyy-MM")


def versions_by_month(files: DataFrame) -> DataFrame:
    """Deliveries that were their path's latest at the end of some calendar month (UTC).

    ``published_month`` is the first such month; in ``replaced_month`` another took over.
    """
    latest = F.max_by("file_id", F.struct("published_at", "file_id")).alias("file_id")
    following = Window.partitionBy("path").orderBy("published_month")
    return (
        files.groupBy("path", _utc_month(F.col("published_at")).alias("published_month")).agg(latest)
        .select("file_id", "published_month",
                F.lead("published_month").over(following).alias("replaced_month"))
    )


def spend_revisions(source: SpendSource) -> DataFrame:
    """How each month's known payments and spend changed with every month of publishing.

    A file adds its payments when it is published and takes them away when a later
    delivery of its path replaces it, so the lines are summed once per file and the
    ledger is never rebuilt for each month. Only months with a change have a row.
    """
    versions = versions_by_month(source.files)
    files = manifest.loadable_files(source.files, source.layouts).join(versions, "file_id", "left_semi")
    per_file = keep_valid(parsed_lines(source, files)).groupBy("file_id", "department", "month").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").cast(MONEY).alias("spend"))
    steps = F.array(
        F.struct(F.col("published_month"), F.col("n"), F.col("spend")),
        F.struct(F.col("replaced_month").alias("published_month"), (-F.col("n")).alias("n"),
                 (-F.col("spend")).alias("spend")))
    known = Window.partitionBy("department", "month").orderBy("published_month")
    return (
        per_file.join(versions, "file_id").select("department", "month", F.inline(steps))
        .where("published_month is not null")
        .groupBy("department", "month", "published_month")
        .agg(F.sum("n").alias("added"), F.sum("spend").cast(MONEY).alias("spend_change"))
        .where("added <> 0 or spend_change <> 0")
        .select("department", "month", "published_month",
                F.sum("added").over(known).alias("transactions"),
                F.sum("spend_change").over(known).cast(MONEY).alias("spend"), "spend_change")
    )
