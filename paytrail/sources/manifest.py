"""The landing history: which delivered files are current, routed and loadable.

``spend_files`` holds one row per delivery. A path can be delivered again with
restated content; only the latest delivery of a path is the file on disk. A
file's department is its immediate parent folder, and the file loads only when
its header carries every header of that department's layout.

The manifest is one row per delivery, so it is tiny next to the lines it
describes (hundreds of files for millions of lines); joins against the lines
tables broadcast it after checking its size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paytrail.functions.text import REPLACEMENT_CHAR, parent_folder
from paytrail.sources.layouts import DEFAULT_LAYOUTS

SUPERSEDED = "superseded"
UNKNOWN_FOLDER = "unknown_folder"
MISSING_HEADERS = "missing_headers"
LOADED = "loaded"


def _layout_map(layouts) -> Column:
    """department -> required headers, as a literal map column."""
    entries = []
    for lay in layouts:
        entries += [F.lit(lay.department),
                    F.array(*[F.lit(h) for h in lay.required_headers()])]
    return F.create_map(*entries)


def current_file_versions(files: DataFrame) -> DataFrame:
    """One row per path: the latest delivery (ties to the larger file_id).

    ``versions`` counts the path's deliveries and ``superseded_ids`` lists the
    other deliveries' ids ascending. One aggregate keyed by path; the latest
    delivery is picked with ``max_by`` rather than a window, so no delivery
    list is sorted.
    """
    latest = F.max_by(F.col("file_id"), F.struct("published_at", "file_id"))
    return (
        files.groupBy("path")
        .agg(
            latest.alias("file_id"),
            F.max("published_at").alias("published_at"),
            F.count(F.lit(1)).alias("versions"),
            F.sort_array(F.collect_list("file_id")).alias("_ids"),
        )
        .select(
            "path",
            "file_id",
            "published_at",
            "versions",
            F.filter("_ids", lambda i: i != F.col("file_id")).alias("superseded_ids"),
        )
    )


def file_status(files: DataFrame, layouts=DEFAULT_LAYOUTS) -> DataFrame:
    """Every delivery with its department and load status.

    Columns: file_id, path, file_name, header, encoding, published_at,
    department (the parent folder), status, missing_headers.
    Status checks apply in order: superseded, unknown_folder, missing_headers,
    loaded. ``missing_headers`` lists the absent layout headers in layout
    order and is empty unless the status is missing_headers.
    """
    newest = current_file_versions(files).select(
        "path", F.col("file_id").alias("_current_id"))
    known = [lay.department for lay in layouts]
    folder = parent_folder(F.col("path"))
    required = _layout_map(layouts)[folder]
    absent = F.filter(required, lambda h: ~F.array_contains(F.col("header"), h))
    status = (
        F.when(F.col("file_id") != F.col("_current_id"), F.lit(SUPERSEDED))
        .when(~folder.isin(known), F.lit(UNKNOWN_FOLDER))
        .when(F.size(absent) > 0, F.lit(MISSING_HEADERS))
        .otherwise(F.lit(LOADED))
    )
    empty = F.array().cast(T.ArrayType(T.StringType()))
    return (
        files.join(newest, "path")
        .withColumn("department", folder)
        .withColumn("status", status)
        .withColumn("missing_headers",
                    F.when(F.col("status") == MISSING_HEADERS, absent).otherwise(empty))
        .drop("_current_id")
    )


def loaded_files(files: DataFrame, layouts=DEFAULT_LAYOUTS) -> DataFrame:
    """The current files that pass routing and the header contract."""
    return (
        file_status(files, layouts)
        .where(F.col("status") == LOADED)
        .select("file_id", "department", "file_name")
    )


def loadable_files(files: DataFrame, layouts=DEFAULT_LAYOUTS) -> DataFrame:
    """Files that pass routing and the header contract, whether or not superseded.

    Incremental loads standardise every delivery as it lands and decide which
    version of a path is current when the ledger is read.
    """
    known = [lay.department for lay in layouts]
    folder = parent_folder(F.col("path"))
    absent = F.filter(_layout_map(layouts)[folder], lambda h: ~F.array_contains(F.col("header"), h))
    return (
        files.withColumn("department", folder)
        .where(F.col("department").isin(known) & (F.size(absent) == 0))
        .select("file_id", "department", "file_name")
    )


def header_contract_check(files: DataFrame, layouts=DEFAULT_LAYOUTS) -> DataFrame:
    """One row per current file in a known folder and per layout header it lacks."""
    status = file_status(files, layouts)
    return (
        status.where(F.col("status") == MISSING_HEADERS)
        .select("file_id", "path", "department",
                F.explode("missing_headers").alias("missing_header"))
    )


def header_damaged(header: Column) -> Column:
    """True when any header entry holds the UTF-8 replacement character."""
    return F.exists(header, lambda h: F.instr(h, REPLACEMENT_CHAR) > 0)
