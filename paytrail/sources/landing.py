"""Read a landing folder of CSV extracts into the manifest and feed lines tables.

Extracts lie at any depth below the landing root; a file's department is its
immediate parent folder (``HMRC/x.csv``, or Hive-style ``department=HMRC/x.csv``).
Headers differ from file to file in order and in extra columns, and so do encodings.
Spark's CSV reader binds columns by position and takes one encoding, so each file is
parsed by itself, in the task that reads it, and its cells are bound by header name.

Files are parsed once, into a Parquet table that everything later reads. Every cell is
kept as text, exactly as written; empty cells are null. ``line_no`` counts data lines
from 1 within each file. The result has the same shape as the ``spend_files`` and
lines tables, so every job runs on it unchanged.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator
from itertools import batched

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paytrail.functions.text import parent_folder
from paytrail.session import materialise
from paytrail.sources.layouts import DEFAULT_LAYOUTS, LAYOUT_FIELDS
from paytrail.sources.tables import SpendSource

ROWS_PER_BATCH = 10_000
# Cells may be longer than the csv module's default limit.
LONGEST_CELL = 2**31 - 1


def _layout_for(folder: str, header: list[str], layouts):
    """The folder's layout; for other folders the one whose headers the file has most of."""
    for layout in layouts:
        if layout.department == folder:
            return layout
    return max(layouts, key=lambda layout: len(set(layout.required_headers()) & set(header)))


def _records(content: bytes, encoding: str) -> Iterator[list[str]]:
    text = content.decode(encoding, errors="replace").removeprefix("\ufeff")
    return (cells for cells in csv.reader(io.StringIO(text, newline="")) if cells)


def _parser(layouts):
    """A function for ``mapInPandas``: files in; one row per header and per data line out."""
    columns = ["file_id", "line_no", "feed", "header", *LAYOUT_FIELDS]

    def parse_file(file_id: int, folder: str, encoding: str, content: bytes) -> Iterator[tuple]:
        records = _records(content, encoding)
        header = next(records, [])
        layout = _layout_for(folder, header, layouts)
        yield (file_id, 0, layout.department, header, *[None] * len(LAYOUT_FIELDS))
        places = [header.index(name) if (name := layout.headers.get(field)) in header else None
                  for field in LAYOUT_FIELDS]
        for line_no, cells in enumerate(records, start=1):
            fields = [cells[at] or None if at is not None and at < len(cells) else None
                      for at in places]
            yield (file_id, line_no, layout.department, None, *fields)

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        csv.field_size_limit(LONGEST_CELL)
        for batch in batches:
            for file in batch.itertuples(index=False):
                for rows in batched(parse_file(*file), ROWS_PER_BATCH):
                    yield pd.DataFrame(rows, columns=columns)

    return parse


def landing_files(spark: SparkSession, root: str, encoding: str | Column = "utf-8") -> DataFrame:
    """One row per CSV file below ``root``, with its bytes in ``content``.

    ``path`` is the file's full path, ``published_at`` its modification time and
    ``file_id`` a stable 64-bit hash of the path.
    """
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.csv").load(root)
    )
    encoding = F.lit(encoding) if isinstance(encoding, str) else encoding
    # A Hive-style parent folder (key=value) is reduced to its value so that the
    # folder still names the department.
    path = F.regexp_replace("path", r"/[^/=]*=([^/]*)/([^/]*)$", "/$1/$2")
    return files.select(
        F.xxhash64("path").alias("file_id"),
        path.alias("path"),
        F.regexp_extract("path", r"[^/]*$", 0).alias("file_name"),
        encoding.alias("encoding"),
        F.col("modificationTime").alias("published_at"),
        "content",
    )


def read_landing(spark: SparkSession, root: str, table: str, layouts=DEFAULT_LAYOUTS,
                 encoding: str | Column = "utf-8") -> SpendSource:
    """The manifest and one lines table per feed layout, from the CSV files below ``root``.

    ``table`` is a new folder for the parsed lines. ``encoding`` is one name for all
    files, or a column that tells it from the file's ``path``; bytes invalid in it read
    as U+FFFD, and a leading byte-order mark is dropped. A file goes to the lines table
    of its folder's layout; a file outside the feed folders goes to the layout whose
    headers it carries most of. A file is parsed whole by one task, and a task holds at most
    ``spark.sql.files.maxPartitionBytes`` of files at once, or one larger file.
    """
    files = landing_files(spark, root, encoding)
    schema = ("file_id long, line_no long, feed string, header array<string>, "
              + ", ".join(f"{field} string" for field in LAYOUT_FIELDS))
    parsed = files.select("file_id", parent_folder(F.col("path")), "encoding", "content").mapInPandas(
        _parser(layouts), schema)
    landed = materialise(parsed, table)
    headers = landed.where("line_no = 0").select("file_id", "header")
    lines = {
        layout.department: landed.where((F.col("line_no") > 0) & (F.col("feed") == layout.department))
        .select("file_id", "line_no",
                *[F.col(field).alias(column) for field, column in layout.columns.items()])
        for layout in layouts
    }
    manifest = files.drop("content").join(headers, "file_id").select(
        "file_id", "path", "file_name", "header", "encoding", "published_at")
    return SpendSource(files=manifest, lines=lines, layouts=layouts)
