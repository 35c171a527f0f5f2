"""Readers for the input tables.

The landing area is described by ``spend_files`` (one row per delivered file)
and one lines table per feed layout. Rule tables (``keyword_rules``,
``expense_type_rules``, ``payment_limits``) are small and fixed in size.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from paytrail.sources.layouts import DEFAULT_LAYOUTS, FeedLayout

SPEND_TABLES = (
    "spend_files",
    "hmrc_lines",
    "home_office_lines",
    "dft_lines",
    "keyword_rules",
    "expense_type_rules",
    "payment_limits",
)


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<source_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


@dataclass
class SpendSource:
    """The landing history and feed lines, as DataFrames.

    ``lines`` maps a department to its feed's lines table.
    """

    files: DataFrame
    lines: dict
    layouts: tuple = DEFAULT_LAYOUTS

    @classmethod
    def from_dir(cls, spark: SparkSession, source_dir: str,
                 layouts: tuple[FeedLayout, ...] = DEFAULT_LAYOUTS) -> "SpendSource":
        files = read_table(spark, source_dir, "spend_files")
        lines = {lay.department: read_table(spark, source_dir, lay.lines_table) for lay in layouts}
        return cls(files=files, lines=lines, layouts=layouts)


@dataclass
class RuleSet:
    """Classification and anomaly rules as DataFrames."""

    keyword_rules: DataFrame
    expense_type_rules: DataFrame
    payment_limits: DataFrame

    @classmethod
    def from_dir(cls, spark: SparkSession, source_dir: str) -> "RuleSet":
        return cls(
            keyword_rules=read_table(spark, source_dir, "keyword_rules"),
            expense_type_rules=read_table(spark, source_dir, "expense_type_rules"),
            payment_limits=read_table(spark, source_dir, "payment_limits"),
        )
