"""Summary analytics: headline figures, rankings, trends and anomaly summaries.

Rankings aggregate first and rank the small aggregate. Global top-N uses
``orderBy().limit()`` (a distributed top-k, never a single-task sort);
per-group top-N uses ``row_number() <= N``, which Spark turns into a partial
group limit ahead of the shuffle. Shares divide by whole-ledger totals held in
a one-row frame joined on a constant key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paytrail.functions.text import company_name, pct_or_zero, share
from paytrail.operators.anomalies import MONEY
from paytrail.operators.classify import UNCATEGORISED
from paytrail.operators.quantiles import exact_quantiles

TOP_N = 5

_K = "_one"


def _with_totals(agg: DataFrame, rows: str = "transactions", spend: str | None = "spend") -> DataFrame:
    """Add whole-ledger totals (``_all_rows``, ``_all_spend``) to every row of a grouped aggregate.

    The totals are scalar subqueries over the aggregate: they are summed in
    parts, so no task gathers all groups.
    """
    total = agg.agg(F.coalesce(F.sum(rows), F.lit(0)).cast("long")).scalar()
    out = agg.withColumn("_all_rows", total)
    if spend is not None:
        total = agg.agg(F.coalesce(F.sum(spend), F.lit(0)).cast(MONEY)).scalar()
        out = out.withColumn("_all_spend", total)
    return out


def _shares() -> list[Column]:
    return [
        pct_or_zero(F.col("spend"), F.col("_all_spend")).alias("pct_of_total_spend"),
        pct_or_zero(F.col("transactions"), F.col("_all_rows")).alias("pct_of_total_transactions"),
    ]


def spend_by(ledger: DataFrame, keys: list[str], extra: list[Column] | None = None) -> DataFrame:
    """Rows and net spend per ``keys``."""
    return ledger.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("amount").cast(MONEY).alias("spend"),
        *(extra or []),
    )


def top_by_spend(ledger: DataFrame, key: str, n: int = TOP_N,
                 extra: list[Column] | None = None, extra_names: list[str] | None = None) -> DataFrame:
    """The first ``n`` values of ``key`` by net spend (ties by key), ranked 1..n, with shares."""
    order = [F.desc("spend"), F.asc(key)]
    top = _with_totals(spend_by(ledger, [key], extra)).orderBy(*order).limit(n)
    out = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return out.select("rank", key, "transactions", "spend", *(extra_names or []), *_shares())


def top_departments(ledger: DataFrame, n: int = TOP_N) -> DataFrame:
    return top_by_spend(ledger, "department", n,
                        [F.count_distinct("supplier").alias("unique_suppliers")],
                        ["unique_suppliers"])


def top_categories(classified: DataFrame, n: int = TOP_N) -> DataFrame:
    return top_by_spend(classified, "category", n)


def top_suppliers(ledger: DataFrame, n: int = TOP_N) -> DataFrame:
    return top_by_spend(ledger, "supplier", n)


def largest_supplier_share(ledger: DataFrame) -> DataFrame:
    """The rank-1 supplier and its share of all spend; null and 0.0 on an empty ledger."""
    top = top_suppliers(ledger, 1)
    # A global aggregate over the (at most one) top row always yields one row.
    return top.agg(F.max("supplier").alias("supplier"),
                   F.coalesce(F.max("pct_of_total_spend"), F.lit(0.0)).alias("pct_of_total_spend"))


def top_per_group(df: DataFrame, group: str, key: str, n: int = TOP_N) -> DataFrame:
    """Per ``group``, the first ``n`` values of ``key`` by net spend, ranked 1..n."""
    agg = spend_by(df, [group, key])
    w = Window.partitionBy(group).orderBy(F.desc("spend"), F.asc(key))
    return agg.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)


def top_suppliers_per_department(ledger: DataFrame, n: int = TOP_N) -> DataFrame:
    agg = spend_by(ledger, ["department", "supplier"])
    w = Window.partitionBy("department").orderBy(F.desc("spend"), F.asc("supplier"))
    totals = agg.groupBy("department").agg(F.sum("spend").cast(MONEY).alias("_dept_spend"))
    top = agg.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)
    top = top.join(totals, "department")
    return top.select(
        "department", "rank", "supplier", "transactions", "spend",
        pct_or_zero(F.col("spend"), F.col("_dept_spend")).alias("pct_of_department_spend"))


def top_suppliers_per_category(classified: DataFrame, n: int = TOP_N) -> DataFrame:
    return top_per_group(classified, "category", "supplier", n).select(
        "category", "rank", "supplier", "transactions", "spend")


def monthly_trends(ledger: DataFrame) -> DataFrame:
    """Rows, net spend and shares per month present, in time order."""
    agg = spend_by(ledger, ["month"]).withColumnRenamed("month", "period")
    return _with_totals(agg).select(
        "period", "transactions", "spend", *_shares()).orderBy("period")


def months_covered(start: Column, end: Column) -> Column:
    """Inclusive calendar months from start to end, empty months counted."""
    return ((F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start) + 1).cast("int")


AMOUNT_QUANTILES = {"q25": 0.25, "q75": 0.75, "q95": 0.95}


def amount_statistics(ledger: DataFrame) -> DataFrame:
    """min, q25, median, q75, q95, max, total of all amounts; null on an empty ledger."""
    q = exact_quantiles(ledger, [], "amount", AMOUNT_QUANTILES)
    base = ledger.agg(F.min("amount").alias("min"), F.max("amount").alias("max"),
                      F.sum("amount").cast(MONEY).alias("total"))
    out = base.withColumn(_K, F.lit(0)).join(q.withColumn(_K, F.lit(0)), _K)
    return out.select("min", "q25", "median", "q75", "q95", "max", "total")


def amount_distribution(ledger: DataFrame) -> DataFrame:
    s = amount_statistics(ledger)
    return s.select("min", F.col("q25").alias("quartile_25"), "median",
                    F.col("q75").alias("quartile_75"), F.col("q95").alias("percentile_95"), "max")


def overview(ledger: DataFrame) -> DataFrame:
    """Headline figures of the ledger in one row."""
    base = ledger.agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.sum("amount").cast(MONEY).alias("total_spend_gbp"),
        F.count_distinct("supplier").alias("unique_suppliers"),
        F.count_distinct("department").alias("unique_departments"),
        F.min("date").alias("_start"),
        F.max("date").alias("_end"),
        F.count_if(F.col("amount") < 0).alias("negative_transactions"),
        F.count_if(F.col("amount") == 0).alias("zero_value_transactions"),
    )
    med = exact_quantiles(ledger, [], "amount", {}).select("median")
    top = largest_supplier_share(ledger).select(
        F.col("pct_of_total_spend").alias("largest_supplier_share_pct"))
    out = base.withColumn(_K, F.lit(0))
    for f in (med, top):
        out = out.join(f.withColumn(_K, F.lit(0)), _K)
    span = months_covered(F.col("_start"), F.col("_end"))
    return out.select(
        "total_transactions",
        "total_spend_gbp",
        share(F.col("total_spend_gbp"), F.col("total_transactions")).alias("average_transaction_value"),
        F.col("median").alias("median_transaction_value"),
        "unique_suppliers",
        "unique_departments",
        F.date_format("_start", "yyyy-MM-dd").alias("start_date"),
        F.date_format("_end", "yyyy-MM-dd").alias("end_date"),
        span.alias("months_covered"),
        share(F.col("total_spend_gbp"), span).alias("average_monthly_spend_gbp"),
        "negative_transactions",
        "zero_value_transactions",
        "largest_supplier_share_pct",
    )


def department_profiles(classified: DataFrame) -> DataFrame:
    """Overview figures per department, with its uncategorised payments."""
    agg = classified.groupBy("department").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("amount").cast(MONEY).alias("spend"),
        F.count_distinct("supplier").alias("unique_suppliers"),
        F.min("date").alias("start_date"),
        F.max("date").alias("end_date"),
        F.count_if(F.col("amount") < 0).alias("negative_transactions"),
        F.count_if(F.col("amount") == 0).alias("zero_value_transactions"),
        F.count_if(F.col("category") == UNCATEGORISED).alias("uncategorised_transactions"),
    )
    return agg.select(
        "department", "transactions", "spend",
        share(F.col("spend"), F.col("transactions")).alias("average_value"),
        "unique_suppliers", "start_date", "end_date",
        months_covered(F.col("start_date"), F.col("end_date")).alias("months_covered"),
        "negative_transactions", "zero_value_transactions", "uncategorised_transactions",
    )


def monthly_department_category_spend(classified: DataFrame) -> DataFrame:
    """Net spend and rows per (department, month, category), with share of the department-month."""
    agg = spend_by(classified, ["department", "month", "category"])
    dm = F.sum("spend").over(Window.partitionBy("department", "month")).cast(MONEY)
    return agg.withColumn("_dm_spend", dm).select(
        "department", "month", "category", "transactions", "spend",
        (share(F.col("spend"), F.col("_dm_spend")) * F.lit(100.0)).alias("pct_of_department_month"))


# -- classification summaries -------------------------------------------------

def tier_coverage(classified: DataFrame) -> DataFrame:
    """Rows settled per tier 0-3 with running coverage; always four rows."""
    spark = classified.sparkSession
    tiers = spark.range(4).select(F.col("id").cast("int").alias("tier"))
    counts = classified.groupBy("tier").agg(F.count(F.lit(1)).alias("rows"))
    n_all = counts.agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("_n"))
    filled = (
        tiers.join(counts, "tier", "left")
        .withColumn("rows", F.coalesce("rows", F.lit(0)).cast("long"))
        .withColumn(_K, F.lit(0))
        .join(F.broadcast(n_all.withColumn(_K, F.lit(0))), _K)
    )
    # Four rows in one partition: the running sum needs no grouping key.
    running = Window.partitionBy(_K).orderBy("tier").rowsBetween(Window.unboundedPreceding, 0)
    cum = F.sum("rows").over(running)
    return filled.select(
        "tier", "rows",
        pct_or_zero(F.col("rows"), F.col("_n")).alias("pct"),
        cum.cast("long").alias("cumulative_rows"),
        pct_or_zero(cum, F.col("_n")).alias("cumulative_pct"),
    ).orderBy("tier")


def category_distribution(classified: DataFrame) -> DataFrame:
    counts = classified.groupBy("category").agg(F.count(F.lit(1)).alias("rows"))
    out = _with_totals(counts, rows="rows", spend=None)
    return out.select("category", "rows", pct_or_zero(F.col("rows"), F.col("_all_rows")).alias("pct")) \
        .orderBy(F.desc("rows"), "category")


def category_spend(classified: DataFrame) -> DataFrame:
    """Payments, net spend and share of all spend per category, by spend descending."""
    out = _with_totals(spend_by(classified, ["category"]))
    return out.select(
        "category", "transactions", F.col("spend").alias("total_spend"),
        pct_or_zero(F.col("spend"), F.col("_all_spend")).alias("pct_of_spend"),
    ).orderBy(F.desc("total_spend"), "category")


def uncategorised_rate(classified: DataFrame) -> DataFrame:
    base = classified.agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col("category") == UNCATEGORISED).alias("uncategorised_transactions"),
    )
    return base.select("uncategorised_transactions",
                       pct_or_zero(F.col("uncategorised_transactions"), F.col("_n"))
                       .alias("uncategorised_pct"))


def uncategorised_expense_types(classified: DataFrame) -> DataFrame:
    """Expense types of uncategorised payments ranked by spend: rule candidates."""
    return (
        classified.where(F.col("category") == UNCATEGORISED)
        .groupBy("department", "expense_type")
        .agg(F.count(F.lit(1)).alias("transactions"),
             F.sum("amount").cast(MONEY).alias("total_spend"),
             F.count_distinct("description").alias("distinct_descriptions"))
        .orderBy(F.desc("total_spend"), "department", "expense_type")
    )


# -- anomaly summaries --------------------------------------------------------

def anomaly_breakdowns(anomalies: DataFrame) -> DataFrame:
    """Rows per type, severity and department, plus the grand total (always present)."""
    total = anomalies.agg(F.count(F.lit(1)).alias("anomalies")).select(
        F.lit("total").alias("dimension"), F.lit(None).cast("string").alias("value"), "anomalies")
    parts = [total]
    for dim, col in (("type", "anomaly_type"), ("severity", "severity"), ("department", "department")):
        parts.append(anomalies.groupBy(col).agg(F.count(F.lit(1)).alias("anomalies"))
                     .select(F.lit(dim).alias("dimension"), F.col(col).alias("value"), "anomalies"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def severity_totals(anomalies: DataFrame) -> DataFrame:
    return anomalies.agg(
        F.count_if(F.col("severity") == "high").alias("high_severity"),
        F.count_if(F.col("severity") == "medium").alias("medium_severity"),
        F.count_if(F.col("severity") == "info").alias("info_severity"),
    )


def top_anomalies(anomalies: DataFrame, n: int = TOP_N) -> DataFrame:
    """The ``n`` anomalies with the largest amount, ranked; the count column dropped."""
    order = [F.desc("amount"), "anomaly_type", "severity", "department", "supplier", "details"]
    top = anomalies.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")).select(
        "rank", "anomaly_type", "severity", "department", "supplier", "amount", "details")


def supplier_register(ledger: DataFrame) -> DataFrame:
    """One row per company across departments, with the spellings and departments it appears under.

    The sets hold distinct names and are built before the shuffle, so a company with a
    third of all payments sends no more rows than any other.
    """
    return (
        ledger.withColumn("company", company_name(F.col("supplier")))
        .where(F.col("company") != "")
        .groupBy("company")
        .agg(
            F.array_sort(F.collect_set("supplier")).alias("suppliers"),
            F.array_sort(F.collect_set("department")).alias("departments"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.count(F.lit(1)).alias("transactions"),
            F.sum("amount").cast(MONEY).alias("spend"),
        )
    )
