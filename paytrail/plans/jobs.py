"""One job per report, each taking a SparkSession and the folder of input tables.

Each job reads the tables it needs from ``source_dir`` (Parquet files named
after the tables), builds the ledger or classified ledger lazily and returns
the report as a DataFrame. Jobs whose purpose includes a written table write it
into a fresh run folder under the shared checkpoint folder and return the
table read back.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paytrail.operators import anomalies as an
from paytrail.operators import approx, model_tier, trends
from paytrail.operators import classify as cl
from paytrail.operators import quality as qa
from paytrail.operators import restatements as rs
from paytrail.operators import standardise as st
from paytrail.operators import summary as sm
from paytrail.operators.quantiles import exact_quantiles
from paytrail.operators.model_requests import classification_requests as requests_for
from paytrail.operators import publication as pb
from paytrail.operators.refunds import refund_matches as match_refunds
from paytrail.operators.watchlist import supplier_watchlist as watch_suppliers
from paytrail.functions.text import file_month, share, strip_unicode
from paytrail.sources.sinks import write_csv
from paytrail.session import materialise, new_run_dir
from paytrail.sources import manifest
from paytrail.sources.landing import read_landing
from paytrail.sources.tables import RuleSet, SpendSource, read_table


class RuleViolation(RuntimeError):
    """The rule tables contradict each other or the ledger."""


# -- building blocks shared by the jobs ----------------------------------------

def source(spark: SparkSession, source_dir: str) -> SpendSource:
    return SpendSource.from_dir(spark, source_dir)


def ledger_of(spark: SparkSession, source_dir: str) -> DataFrame:
    return st.standardise(source(spark, source_dir))


def staged_ledger(spark: SparkSession, source_dir: str, job: str, columns: list[str]) -> DataFrame:
    """The given ledger columns written once as Parquet in a fresh run folder, read back.

    Jobs that pass over the ledger several times (detectors, quantiles,
    profiles) read this columnar table instead of re-parsing the feed lines
    on every pass. Columns that the job never reads are neither parsed nor written.
    """
    ledger = ledger_of(spark, source_dir).select(*columns)
    return materialise(ledger, f"{new_run_dir(spark, job)}/ledger")


PAYMENT_COLUMNS = ["file_id", "line_no", "department", "supplier", "date", "amount"]
QUALITY_COLUMNS = ["department", "date", "amount", "supplier", "expense_type",
                   "transaction_number", "description"]


def rules_of(spark: SparkSession, source_dir: str) -> RuleSet:
    return RuleSet.from_dir(spark, source_dir)


def check_rules(spark: SparkSession, ledger: DataFrame, rules: RuleSet) -> None:
    """Raise ``RuleViolation`` when the rule tables fail their integrity checks."""
    found = qa.rule_integrity(spark, ledger, rules.keyword_rules, rules.expense_type_rules,
                              rules.payment_limits).collect()
    if found:
        listed = ", ".join(f"{r['violation']}: {r['subject']}" for r in found)
        raise RuleViolation(f"rule tables fail integrity checks: {listed}")


def classified_of(spark: SparkSession, source_dir: str, exact_tier: bool = True) -> DataFrame:
    rules = rules_of(spark, source_dir)
    return cl.classify(ledger_of(spark, source_dir), rules.keyword_rules,
                       rules.expense_type_rules if exact_tier else None)


def anomalies_of(spark: SparkSession, source_dir: str) -> DataFrame:
    rules = rules_of(spark, source_dir)
    ledger = staged_ledger(spark, source_dir, "anomalies", PAYMENT_COLUMNS)
    return an.anomaly_feed(ledger, rules.payment_limits)


# -- ingest --------------------------------------------------------------------

def standardise_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    """The payment ledger of the current feed files, written as a table."""
    ledger = ledger_of(spark, source_dir)
    return materialise(ledger, f"{new_run_dir(spark, 'ledger')}/ledger")


def current_file_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    return manifest.current_file_versions(read_table(spark, source_dir, "spend_files"))


def header_contract_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return manifest.header_contract_check(read_table(spark, source_dir, "spend_files"))


def load_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Status and line counts of every delivery, written next to the ledger."""
    audit = st.load_audit(source(spark, source_dir))
    return materialise(audit, f"{new_run_dir(spark, 'ledger')}/load_audit")


def rejected_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines of loaded files the ledger drops, written to a quarantine table."""
    rejected = st.rejected_rows(source(spark, source_dir))
    return materialise(rejected, f"{new_run_dir(spark, 'ledger')}/quarantine")


def restatement_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each restated file changed against the version it replaced."""
    return rs.restatement_changes(source(spark, source_dir))


def ingest_extracts(spark: SparkSession, root: str, encoding: str | Column = "utf-8") -> DataFrame:
    """Load the CSV extracts below the folder ``root`` and write them as one ledger.

    ``encoding`` is one name for all files, or a column that tells it from a file's
    ``path``. Repeated payments are kept.
    """
    folder = new_run_dir(spark, "extracts")
    landed = read_landing(spark, root, f"{folder}/lines", encoding=encoding)
    ledger = st.standardise(landed).drop("file_id", "line_no")
    return materialise(ledger, f"{folder}/ledger")


def publication_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """For which months each department has published usable files."""
    return pb.publication_coverage(source(spark, source_dir))


def spend_revisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """How each month's known spend changed as files and restatements came out."""
    return pb.spend_revisions(source(spark, source_dir))


def encoding_damage_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return st.encoding_damage_report(source(spark, source_dir))


def supplier_name_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw supplier spellings that fold into one normalised supplier, per department."""
    parsed = st.keep_valid(st.parsed_lines(source(spark, source_dir)))
    return (
        parsed.groupBy("department", "supplier")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct("raw_supplier").alias("_non_null"),
            F.max(F.col("raw_supplier").isNull().cast("int")).alias("_has_null"),
            F.sort_array(F.collect_set("raw_supplier")).alias("variants"),
        )
        .withColumn("raw_values", (F.col("_non_null") + F.col("_has_null")).cast("long"))
        .where(F.col("raw_values") >= 2)
        .select("department", "supplier", "raw_values", "variants", "lines")
    )


def supplier_register(spark: SparkSession, source_dir: str) -> DataFrame:
    """The register of companies across departments, written as a table."""
    register = sm.supplier_register(ledger_of(spark, source_dir))
    return materialise(register, f"{new_run_dir(spark, 'supplier_register')}/register")


def late_postings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ledger rows dated before the month their file reports, per department and lag.

    The file's month is read from its name ('... <Mon> <yyyy> ...'); lag_months
    is file month minus payment month. Only rows with a positive lag count.
    """
    ledger = ledger_of(spark, source_dir)
    reported = file_month(F.col("source_file"))
    lag = (F.year(reported) - F.year("date")) * 12 + F.month(reported) - F.month("date")
    return (
        ledger.withColumn("lag_months", lag.cast("int"))
        .where(F.col("lag_months") > 0)
        .groupBy("department", "lag_months")
        .agg(F.count(F.lit(1)).alias("rows"), F.sum("amount").cast(an.MONEY).alias("spend"))
        .orderBy("department", "lag_months")
    )


# -- classification --------------------------------------------------------------

def classify_cascade(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every ledger row with category and tier, after the rule integrity check; written."""
    rules = rules_of(spark, source_dir)
    ledger = ledger_of(spark, source_dir)
    check_rules(spark, ledger, rules)
    classified = cl.classify(ledger, rules.keyword_rules, rules.expense_type_rules)
    return materialise(classified, f"{new_run_dir(spark, 'classified')}/classified_ledger")


def classify_keywords_only(spark: SparkSession, source_dir: str) -> DataFrame:
    return classified_of(spark, source_dir, exact_tier=False).select(
        "file_id", "line_no", "category", "tier")


def exact_lookup_tier(spark: SparkSession, source_dir: str) -> DataFrame:
    rules = rules_of(spark, source_dir)
    return cl.exact_lookup_tier(ledger_of(spark, source_dir), rules.expense_type_rules)


def description_keyword_tier(spark: SparkSession, source_dir: str) -> DataFrame:
    rules = rules_of(spark, source_dir)
    return cl.description_keyword_tier(ledger_of(spark, source_dir), rules.keyword_rules)


def expense_type_keyword_tier(spark: SparkSession, source_dir: str) -> DataFrame:
    rules = rules_of(spark, source_dir)
    return cl.expense_type_keyword_tier(ledger_of(spark, source_dir), rules.keyword_rules)


def tier_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    return sm.tier_coverage(classified_of(spark, source_dir))


def category_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return sm.category_distribution(classified_of(spark, source_dir))


def category_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which categories take the money: payments, net spend and share per category."""
    return sm.category_spend(classified_of(spark, source_dir))


def shadowed_keywords(spark: SparkSession, source_dir: str) -> DataFrame:
    return cl.shadowed_keywords(read_table(spark, source_dir, "keyword_rules"))


def uncategorised_expense_types(spark: SparkSession, source_dir: str) -> DataFrame:
    return sm.uncategorised_expense_types(classified_of(spark, source_dir))


def expense_type_catalogue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each department's expense types with volume, spend and exact-rule mapping."""
    rules = rules_of(spark, source_dir)
    ledger = ledger_of(spark, source_dir)
    types = sm.spend_by(ledger, ["department", "expense_type"]).withColumnRenamed(
        "spend", "total_spend")
    exact = cl.exact_rules(rules.expense_type_rules).withColumnRenamed("category", "mapped_category")
    folded = (
        rules.expense_type_rules
        .select("department", F.lower(strip_unicode(F.col("expense_type"))).alias("_folded"))
        .distinct()
        .withColumn("_near", F.lit(True))
    )
    out = (
        types.join(exact, ["department", "expense_type"], "left")
        .withColumn("_folded", F.lower(strip_unicode(F.col("expense_type"))))
        .join(folded, ["department", "_folded"], "left")
    )
    near = F.col("mapped_category").isNull() & F.coalesce(F.col("_near"), F.lit(False))
    return out.select("department", "expense_type", "transactions", "total_spend",
                      "mapped_category", near.alias("near_miss"))


def classification_change_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """How categories change when the exact-mapping tier is switched off."""
    rules = rules_of(spark, source_dir)
    ledger = ledger_of(spark, source_dir)
    with_map = cl.classify(ledger, rules.keyword_rules, rules.expense_type_rules)
    keyword_only = cl.KeywordRules.from_table(rules.keyword_rules)
    without = F.coalesce(
        cl.keyword_category(F.col("description"), keyword_only),
        cl.keyword_category(F.col("expense_type"), keyword_only),
        F.lit(cl.UNCATEGORISED),
    )
    return (
        with_map.select("department", "amount", F.col("category").alias("with_map"),
                        without.alias("without_map"))
        .where(F.col("with_map") != F.col("without_map"))
        .groupBy("department", "with_map", "without_map")
        .agg(F.count(F.lit(1)).alias("transactions"),
             F.sum("amount").cast(an.MONEY).alias("spend"))
    )


def classification_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Requests for a category where the rules find none, also written as JSON lines to send."""
    folder = new_run_dir(spark, "classification_requests")
    requests = materialise(requests_for(classified_of(spark, source_dir)), f"{folder}/requests")
    requests.write.json(f"{folder}/requests_json")
    return requests


# -- anomalies -----------------------------------------------------------------

def high_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    rules = rules_of(spark, source_dir)
    return an.high_payments(ledger_of(spark, source_dir), rules.payment_limits)


def duplicate_patterns(spark: SparkSession, source_dir: str) -> DataFrame:
    return an.duplicate_patterns(ledger_of(spark, source_dir))


def concentration_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    return an.concentration_spend(ledger_of(spark, source_dir))


def concentration_txn(spark: SparkSession, source_dir: str) -> DataFrame:
    return an.concentration_txn(ledger_of(spark, source_dir))


def anomaly_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """All findings in one table, also written as a CSV folder (even when empty)."""
    folder = new_run_dir(spark, "anomalies")
    feed = materialise(anomalies_of(spark, source_dir), f"{folder}/anomalies")
    write_csv(feed, f"{folder}/anomalies_csv")
    return feed


def anomaly_type_severity(spark: SparkSession, source_dir: str) -> DataFrame:
    return an.type_severity_counts(anomalies_of(spark, source_dir))


def department_month_anomaly_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Anomalies per department and month, to chart alerts over time."""
    ledger = staged_ledger(spark, source_dir, "anomaly_months",
                           ["department", "supplier", "date", "month", "amount"])
    return an.month_counts(ledger, rules_of(spark, source_dir).payment_limits)


def threshold_calibration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each department's 95th-percentile payment (nearest rank) and its sample."""
    ledger = staged_ledger(spark, source_dir, "calibration", ["department", "date", "amount"])
    q = exact_quantiles(ledger, ["department"], "amount", {"limit": 0.95}, median=False)
    span = ledger.groupBy("department").agg(F.min("date").alias("first_date"),
                                            F.max("date").alias("last_date"))
    return q.join(span, "department").select(
        "department", "limit", F.col("n").alias("sample_rows"), "first_date", "last_date")


def department_supplier_shares(spark: SparkSession, source_dir: str) -> DataFrame:
    return an.department_supplier_shares(ledger_of(spark, source_dir))


def duplicate_payment_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    return an.duplicate_payment_pairs(
        staged_ledger(spark, source_dir, "payment_pairs", PAYMENT_COLUMNS))


def refund_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """The payment that each refund reverses, if one is open."""
    return match_refunds(staged_ledger(spark, source_dir, "refunds", PAYMENT_COLUMNS))


def supplier_watchlist(spark: SparkSession, source_dir: str) -> DataFrame:
    """Suppliers with any warning sign, one row each, written as a table."""
    folder = new_run_dir(spark, "supplier_watchlist")
    ledger = materialise(ledger_of(spark, source_dir).select(*PAYMENT_COLUMNS, "month"),
                         f"{folder}/ledger")
    return materialise(watch_suppliers(ledger, rules_of(spark, source_dir).payment_limits),
                       f"{folder}/watchlist")


def high_payment_rate_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    rules = rules_of(spark, source_dir)
    return an.high_payment_rate_by_month(ledger_of(spark, source_dir), rules.payment_limits)


def threshold_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored limits against limits recalibrated from the ledger, with the flags of each."""
    rules = rules_of(spark, source_dir)
    ledger = staged_ledger(spark, source_dir, "calibration", ["department", "amount"])
    calib = exact_quantiles(ledger, ["department"], "amount", {"limit": 0.95}, median=False).select(
        "department", F.col("limit").alias("recalibrated_limit"))
    limits = rules.payment_limits.select(
        "department", F.col("high_payment_limit").alias("current_limit"))
    both = limits.join(calib, "department")
    # One row per department: broadcast, so that no task gathers a department's payments.
    counts = ledger.join(F.broadcast(both), "department").groupBy("department").agg(
        F.count_if(F.col("amount") > F.col("current_limit")).alias("flagged_now"),
        F.count_if(F.col("amount") > F.col("recalibrated_limit")).alias("flagged_recalibrated"),
    )
    change = share(F.col("recalibrated_limit") - F.col("current_limit"),
                   F.col("current_limit")) * F.lit(100.0)
    return both.join(counts, "department").select(
        "department", "current_limit", "recalibrated_limit", change.alias("change_pct"),
        "flagged_now", "flagged_recalibrated")


# -- quality -------------------------------------------------------------------

def quality_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    return qa.quality_metrics(staged_ledger(spark, source_dir, "quality", QUALITY_COLUMNS))


def quality_findings(spark: SparkSession, source_dir: str) -> DataFrame:
    return qa.quality_findings(staged_ledger(spark, source_dir, "quality", QUALITY_COLUMNS))


def ledger_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate the ledger and the raw lines tables as if each were offered as a ledger.

    ``offered`` names the table; level and message are those of ``validate_ledger``.
    """
    src = source(spark, source_dir)
    offered = {"standardise_ledger": materialise(
        st.standardise(src), f"{new_run_dir(spark, 'validation')}/ledger")}
    offered |= {lay.lines_table: src.lines[lay.department] for lay in src.layouts}
    found = [qa.validate_ledger(table).select(F.lit(name).alias("offered"), "level", "message")
             for name, table in offered.items()]
    return reduce(DataFrame.unionByName, found)


def null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return qa.null_profile(ledger_of(spark, source_dir))


def empty_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return qa.empty_profile(ledger_of(spark, source_dir))


def department_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return qa.department_counts(ledger_of(spark, source_dir))


def repeated_transaction_numbers(spark: SparkSession, source_dir: str) -> DataFrame:
    return qa.repeated_transaction_numbers(ledger_of(spark, source_dir))


def description_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    return qa.description_quality(ledger_of(spark, source_dir))


def amount_statistics(spark: SparkSession, source_dir: str) -> DataFrame:
    return sm.amount_statistics(staged_ledger(spark, source_dir, "amounts", ["amount"]))


def supplier_cardinality(spark: SparkSession, source_dir: str) -> DataFrame:
    return qa.supplier_cardinality(ledger_of(spark, source_dir))


def rule_integrity(spark: SparkSession, source_dir: str) -> DataFrame:
    rules = rules_of(spark, source_dir)
    return qa.rule_integrity(spark, ledger_of(spark, source_dir), rules.keyword_rules,
                             rules.expense_type_rules, rules.payment_limits)


def ledger_overview_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return qa.ledger_overview_counts(ledger_of(spark, source_dir))


def quality_by_department(spark: SparkSession, source_dir: str) -> DataFrame:
    return qa.quality_by_department(staged_ledger(spark, source_dir, "quality", QUALITY_COLUMNS))


# -- summaries -----------------------------------------------------------------

def overview(spark: SparkSession, source_dir: str) -> DataFrame:
    columns = ["department", "supplier", "date", "amount"]
    return sm.overview(staged_ledger(spark, source_dir, "overview", columns))


def amount_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return sm.amount_distribution(staged_ledger(spark, source_dir, "amounts", ["amount"]))


def top_departments(spark: SparkSession, source_dir: str) -> DataFrame:
    return sm.top_departments(ledger_of(spark, source_dir))


def top_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    return sm.top_categories(classified_of(spark, source_dir))


def top_suppliers(spark: SparkSession, source_dir: str) -> DataFrame:
    return sm.top_suppliers(ledger_of(spark, source_dir))


def largest_supplier_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return sm.largest_supplier_share(ledger_of(spark, source_dir))


def monthly_trends(spark: SparkSession, source_dir: str) -> DataFrame:
    return sm.monthly_trends(ledger_of(spark, source_dir))


def uncategorised_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return sm.uncategorised_rate(classified_of(spark, source_dir))


def anomaly_breakdowns(spark: SparkSession, source_dir: str) -> DataFrame:
    return sm.anomaly_breakdowns(anomalies_of(spark, source_dir))


def severity_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return sm.severity_totals(anomalies_of(spark, source_dir))


def top_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    return sm.top_anomalies(anomalies_of(spark, source_dir))


def department_profiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return sm.department_profiles(classified_of(spark, source_dir))


def monthly_department_category_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    return sm.monthly_department_category_spend(classified_of(spark, source_dir))


def top_suppliers_per_department(spark: SparkSession, source_dir: str) -> DataFrame:
    return sm.top_suppliers_per_department(ledger_of(spark, source_dir))


def top_suppliers_per_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return sm.top_suppliers_per_category(classified_of(spark, source_dir))


# -- estimates for very large ledgers ---------------------------------------------

def approx_amount_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per department, amount quartiles and 95th percentile from one bounded-error pass."""
    q = approx.approx_quantiles(ledger_of(spark, source_dir), ["department"], "amount",
                                {"q25": 0.25, "q50": 0.5, "q75": 0.75, "q95": 0.95})
    return q.select("department", "n", *[F.col(c).cast("decimal(18,2)").alias(c)
                                         for c in ("q25", "q50", "q75", "q95")])


def approx_threshold_calibration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per department, an estimated 95th-percentile limit from one bounded-error pass."""
    q = approx.approx_quantiles(ledger_of(spark, source_dir), ["department"], "amount",
                                {"limit": 0.95})
    return q.select("department", F.col("limit").cast("decimal(18,2)").alias("limit"),
                    F.col("n").alias("sample_rows"))


def approx_supplier_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct suppliers per department and month, with exact row counts."""
    d = approx.approx_distinct(ledger_of(spark, source_dir), ["department", "month"], "supplier")
    return d.select("department", "month", F.col("approx_distinct").alias("approx_suppliers"),
                    F.col("rows").alias("transactions"))


def approx_top_suppliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Suppliers with more than 1% of their department's payments, from Misra-Gries summaries."""
    return approx.approx_top_suppliers(ledger_of(spark, source_dir))


# -- beyond the rules -----------------------------------------------------------------

def uncategorised_model_tier(spark: SparkSession, source_dir: str) -> DataFrame:
    """A text classifier trained on rule-classified payments, scoring every payment.

    The fitted model is saved in the run folder for reuse.
    """
    folder = new_run_dir(spark, "model_tier")
    rules = rules_of(spark, source_dir)
    classified = materialise(
        cl.classify(ledger_of(spark, source_dir), rules.keyword_rules, rules.expense_type_rules),
        f"{folder}/classified")
    return model_tier.model_tier(classified, f"{folder}/model")


def temporal_trend_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.temporal_trend_anomalies(ledger_of(spark, source_dir))


def supplier_based_classification(spark: SparkSession, source_dir: str) -> DataFrame:
    return cl.supplier_based_classification(ledger_of(spark, source_dir),
                                            read_table(spark, source_dir, "keyword_rules"))
