"""Build small input tables inside tests.

The rows imitate the three departments' CSV extracts. They are made up for
the tests: suppliers, amounts and dates are invented.
"""

from __future__ import annotations

import csv
import datetime as dt
import io

from pyspark.sql import SparkSession
from pyspark.sql import types as T

from paytrail.sources.layouts import DEFAULT_LAYOUTS
from paytrail.sources.tables import RuleSet, SpendSource

FILES_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("header", T.ArrayType(T.StringType())),
    T.StructField("encoding", T.StringType()),
    T.StructField("published_at", T.TimestampType()),
])


def lines_schema(layout) -> T.StructType:
    fields = [T.StructField("file_id", T.LongType()), T.StructField("line_no", T.LongType())]
    fields += [T.StructField(c, T.StringType()) for c in layout.columns.values()]
    return T.StructType(fields)


def source_from_csv(spark: SparkSession, files: list[dict]) -> SpendSource:
    """files: dicts with file_id, path, text (CSV with header) and optional published_at/encoding.

    Each data line goes to the lines table of the layout its header follows
    (matched on the layout's headers); missing headers leave the column null.
    """
    file_rows = []
    lines = {lay.department: [] for lay in DEFAULT_LAYOUTS}
    for i, f in enumerate(files):
        reader = csv.reader(io.StringIO(f["text"]))
        header = next(reader)
        published = f.get("published_at", dt.datetime(2025, 7, 1) + dt.timedelta(hours=i))
        name = f["path"].rsplit("/", 1)[-1]
        file_rows.append((f["file_id"], f["path"], name, header, f.get("encoding", "utf-8"),
                          published))
        layout = f.get("layout") or _layout_of(header)
        for n, cells in enumerate(reader, start=1):
            by_header = dict(zip(header, cells))
            row = [f["file_id"], n]
            for field_name, column in layout.columns.items():
                row.append(by_header.get(layout.headers[field_name]))
            lines[layout.department].append(tuple(row))
    files_df = spark.createDataFrame(file_rows, FILES_SCHEMA)
    lines_df = {lay.department: spark.createDataFrame(lines[lay.department], lines_schema(lay))
                for lay in DEFAULT_LAYOUTS}
    return SpendSource(files=files_df, lines=lines_df)


def _layout_of(header: list[str]):
    best = max(DEFAULT_LAYOUTS, key=lambda lay: len(set(lay.required_headers()) & set(header)))
    return best


KEYWORD_SCHEMA = T.StructType([
    T.StructField("priority", T.IntegerType()),
    T.StructField("category", T.StringType()),
    T.StructField("keyword", T.StringType()),
])
MAPPING_SCHEMA = T.StructType([
    T.StructField("department", T.StringType()),
    T.StructField("expense_type", T.StringType()),
    T.StructField("category", T.StringType()),
])
LIMIT_SCHEMA = T.StructType([
    T.StructField("department", T.StringType()),
    T.StructField("high_payment_limit", T.DecimalType(18, 2)),
])

CATEGORY_ORDER = ["IT", "Consultancy", "Construction", "Operations", "Legal", "HR/Staffing",
                  "Grants", "Administrative"]


def rules(spark: SparkSession, keywords: dict[str, list[str]], mappings: list[tuple],
          limits: dict[str, str]) -> RuleSet:
    from decimal import Decimal

    kw_rows = [(CATEGORY_ORDER.index(c) + 1, c, k) for c, words in keywords.items() for k in words]
    return RuleSet(
        keyword_rules=spark.createDataFrame(kw_rows, KEYWORD_SCHEMA),
        expense_type_rules=spark.createDataFrame(mappings, MAPPING_SCHEMA),
        payment_limits=spark.createDataFrame(
            [(d, Decimal(v)) for d, v in limits.items()], LIMIT_SCHEMA),
    )
