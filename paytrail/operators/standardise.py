"""Standardise the current feed files into one payment ledger.

Each feed's lines are joined to the manifest of loadable files (always the
broadcast side: one row per file), cleaned with column expressions and unioned. No ledger row
is shuffled: the whole ledger is a scan, a broadcast hash join, a projection
and a filter per feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paytrail.functions.text import (
    REPLACEMENT_CHAR,
    clean_label,
    month_key,
    normalise_supplier,
    parse_amount,
    parse_day_month_year,
    text_or_empty,
)
from paytrail.sources import manifest
from paytrail.sources.tables import SpendSource

LEDGER_COLUMNS = [
    "file_id", "line_no", "department", "entity", "expense_area", "transaction_number",
    "date", "amount", "expense_type", "supplier", "description", "postcode",
    "source_file", "month",
]

LEDGER_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("department", T.StringType()),
    T.StructField("entity", T.StringType()),
    T.StructField("expense_area", T.StringType()),
    T.StructField("transaction_number", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("amount", T.DecimalType(18, 2)),
    T.StructField("expense_type", T.StringType()),
    T.StructField("supplier", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("postcode", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("month", T.StringType()),
])


def _cell(lines: DataFrame, layout, field: str):
    column = layout.columns.get(field)
    return F.col(column) if column else F.lit(None).cast("string")


def feed_lines(lines: DataFrame, files: DataFrame, layout) -> DataFrame:
    """One feed's lines of loadable files, parsed but not yet filtered.

    ``files`` holds (file_id, department, file_name) of loadable files. Keeps
    the raw date and amount cells beside the parsed values so rejected lines
    can be quarantined with their reason.
    """
    mine = files.where(F.col("department") == layout.department).select("file_id", "file_name")
    raw_date = _cell(lines, layout, "date")
    raw_amount = _cell(lines, layout, "amount")
    expense_type = clean_label(_cell(lines, layout, "expense_type"))
    if "description" in layout.columns:
        description = clean_label(_cell(lines, layout, "description"))
    else:
        description = expense_type
    parsed_date = parse_day_month_year(raw_date)
    return (
        lines.join(F.broadcast(mine), "file_id")
        .select(
            F.col("file_id").cast("long").alias("file_id"),
            F.col("line_no").cast("long").alias("line_no"),
            F.lit(layout.department).alias("department"),
            text_or_empty(_cell(lines, layout, "entity")).alias("entity"),
            text_or_empty(_cell(lines, layout, "expense_area")).alias("expense_area"),
            text_or_empty(_cell(lines, layout, "transaction_number")).alias("transaction_number"),
            parsed_date.alias("date"),
            parse_amount(raw_amount).alias("amount"),
            expense_type.alias("expense_type"),
            normalise_supplier(_cell(lines, layout, "supplier")).alias("supplier"),
            description.alias("description"),
            text_or_empty(_cell(lines, layout, "postcode")).alias("postcode"),
            F.col("file_name").alias("source_file"),
            month_key(parsed_date).alias("month"),
            raw_date.alias("raw_date"),
            raw_amount.alias("raw_amount"),
            _cell(lines, layout, "supplier").alias("raw_supplier"),
        )
    )


def parsed_lines(source: SpendSource, files: DataFrame | None = None) -> DataFrame:
    """All lines of loadable files, parsed, with their raw cells; nothing dropped."""
    if files is None:
        files = manifest.loaded_files(source.files, source.layouts)
    parts = [feed_lines(source.lines[lay.department], files, lay) for lay in source.layouts]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def keep_valid(parsed: DataFrame) -> DataFrame:
    """Ledger rows: lines with both a date and an amount."""
    return parsed.where(F.col("date").isNotNull() & F.col("amount").isNotNull())


def standardise(source: SpendSource) -> DataFrame:
    """The payment ledger: one row per usable line of a current, loadable file.

    Repeated lines are kept. Columns as ``LEDGER_COLUMNS``; key (file_id, line_no).
    """
    return keep_valid(parsed_lines(source)).select(*LEDGER_COLUMNS)


def rejected_rows(source: SpendSource) -> DataFrame:
    """Lines of loaded files that the ledger drops, with the reason.

    reason: 'date', 'amount' or 'date_and_amount'. Kept plus rejected lines
    equal all lines of loaded files.
    """
    parsed = parsed_lines(source)
    no_date = F.col("date").isNull()
    no_amount = F.col("amount").isNull()
    reason = (F.when(no_date & no_amount, F.lit("date_and_amount"))
              .when(no_date, F.lit("date"))
              .otherwise(F.lit("amount")))
    return parsed.where(no_date | no_amount).select(
        "file_id", "line_no", "department", reason.alias("reason"), "raw_date", "raw_amount")


def load_audit(source: SpendSource) -> DataFrame:
    """Every delivery with its status and line counts.

    lines: the file's lines in its department's lines table, or in whichever
    lines table holds it when its folder is not a feed (0 if none); kept:
    lines reaching the ledger; dropped = lines - kept. kept and dropped are 0
    unless the file loaded. Line counts are aggregated per file_id on the
    executors and joined back to the (small) manifest.
    """
    status = manifest.file_status(source.files, source.layouts)
    counts = []
    for lay in source.layouts:
        lines = source.lines[lay.department]
        date_ok = parse_day_month_year(_cell(lines, lay, "date")).isNotNull()
        amount_ok = parse_amount(_cell(lines, lay, "amount")).isNotNull()
        counts.append(
            lines.groupBy("file_id").agg(
                F.count(F.lit(1)).alias("lines"),
                F.count_if(date_ok & amount_ok).alias("valid"),
            ).withColumn("feed", F.lit(lay.department))
        )
    per_feed = counts[0]
    for c in counts[1:]:
        per_feed = per_feed.unionByName(c)
    per_file = per_feed.groupBy("file_id").agg(
        F.map_from_entries(F.collect_list(F.struct("feed", "lines"))).alias("lines_by_feed"),
        F.map_from_entries(F.collect_list(F.struct("feed", "valid"))).alias("valid_by_feed"),
        F.sum("lines").alias("lines_any"),
    )
    loaded = F.col("status") == manifest.LOADED
    lines_col = F.coalesce(
        F.col("lines_by_feed")[F.col("department")], F.col("lines_any"), F.lit(0)).cast("long")
    kept = F.when(loaded, F.coalesce(F.col("valid_by_feed")[F.col("department")], F.lit(0)))
    kept = kept.otherwise(F.lit(0)).cast("long")
    return status.join(per_file, "file_id", "left").select(
        "file_id",
        "path",
        "status",
        "missing_headers",
        lines_col.alias("lines"),
        kept.alias("kept"),
        F.when(loaded, lines_col - kept).otherwise(F.lit(0)).cast("long").alias("dropped"),
    )


def encoding_damage_report(source: SpendSource) -> DataFrame:
    """Per current file in a known folder: header and cell damage from UTF-8 decoding.

    damaged_lines: lines with U+FFFD in any text cell; amount_lost: lines whose
    amount cell holds U+FFFD (they never reach the ledger).
    """
    status = manifest.file_status(source.files, source.layouts)
    known = [lay.department for lay in source.layouts]
    current = status.where(
        (F.col("status") != manifest.SUPERSEDED) & F.col("department").isin(known))
    counts = []
    for lay in source.layouts:
        lines = source.lines[lay.department]
        text_cols = [c for c in lines.columns if c not in ("file_id", "line_no")]
        damaged = F.lit(False)
        for c in text_cols:
            damaged = damaged | F.coalesce(F.instr(F.col(c), REPLACEMENT_CHAR) > 0, F.lit(False))
        lost = F.coalesce(F.instr(_cell(lines, lay, "amount"), REPLACEMENT_CHAR) > 0, F.lit(False))
        counts.append(
            lines.groupBy("file_id").agg(
                F.count_if(damaged).alias("damaged_lines"),
                F.count_if(lost).alias("amount_lost"),
            ).withColumn("_feed", F.lit(lay.department))
        )
    per_file = counts[0]
    for c in counts[1:]:
        per_file = per_file.unionByName(c)
    joined = current.join(
        per_file,
        (current["file_id"] == per_file["file_id"]) & (current["department"] == per_file["_feed"]),
        "left",
    )
    return joined.select(
        current["file_id"],
        current["path"],
        current["encoding"],
        manifest.header_damaged(current["header"]).alias("header_damaged"),
        F.coalesce(per_file["damaged_lines"], F.lit(0)).cast("long").alias("damaged_lines"),
        F.coalesce(per_file["amount_lost"], F.lit(0)).cast("long").alias("amount_lost"),
    )
