"""Structured Streaming ingest of feed deliveries.

The manifest (``spend_files``) and each feed's lines arrive as streams, in any
order: a line may land before the row of its file. The four streams are
unioned into one stream of delivery events with a common envelope and
processed by a single ``foreachBatch`` query, so every micro-batch sees files
and lines in one consistent step:

1. the batch's events are written to a new folder (one per attempt);
2. lines whose file is known become ledger rows, and what the job keeps of them
   is written beside the events; the other lines are written as waiting and are
   tried again with the next batch;
3. a commit record named by the batch id is written last.

A micro-batch reads its own lines, those still waiting and the manifest, never the
lines of earlier batches. What a job keeps carries the file id, so a superseded
delivery's rows drop out when the job's table is read, and nothing is rewritten.

A replayed batch whose commit exists is skipped, and folders without a commit
are never read, so a restart from the streaming checkpoint neither loses nor
double counts a delivery.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paytrail.operators import anomalies as an
from paytrail.operators import quality as qa
from paytrail.operators import standardise as st
from paytrail.operators.summary import spend_by
from paytrail.plans.incremental import log_root
from paytrail.sources import manifest
from paytrail.sources.layouts import DEFAULT_LAYOUTS, LAYOUT_FIELDS
from paytrail.sources.tables import SpendSource, read_table

MANIFEST = "spend_files"
FILE_KIND = "file"

ENVELOPE = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("file_id", T.LongType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("header", T.ArrayType(T.StringType())),
        T.StructField("encoding", T.StringType()),
        T.StructField("published_at", T.TimestampType()),
    ]
    + [T.StructField(f"c_{f}", T.StringType()) for f in LAYOUT_FIELDS]
)

COMMIT = T.StructType([T.StructField("batch_id", T.LongType()),
                       T.StructField("folder", T.StringType())])


def table_stream(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """A file stream over table ``name`` of ``source_dir``.

    The table may be a folder of Parquet files or a single file; the pattern
    matches either, and new files landing in a folder arrive as new batches. A batch
    takes all files that have landed: one for each file would read the manifest and
    the earlier commits once for every file, which grows with the square of the input.
    """
    schema = read_table(spark, source_dir, name).schema
    pattern = f"{source_dir.rstrip('/')}/{name}.parque[t]"
    return spark.readStream.schema(schema).parquet(pattern)


def _nulls(names) -> list:
    return [F.lit(None).cast(ENVELOPE[n].dataType).alias(n) for n in names]


def file_events(files: DataFrame) -> DataFrame:
    cells = [f"c_{f}" for f in LAYOUT_FIELDS]
    return files.select(F.lit(FILE_KIND).alias("kind"), F.col("file_id").cast("long").alias("file_id"),
                        F.lit(None).cast("long").alias("line_no"), "path", "file_name", "header",
                        "encoding", "published_at", *_nulls(cells))


def line_events(lines: DataFrame, layout) -> DataFrame:
    cells = [(F.col(layout.columns[f]) if f in layout.columns else F.lit(None).cast("string"))
             .alias(f"c_{f}") for f in LAYOUT_FIELDS]
    return lines.select(F.lit(layout.department).alias("kind"),
                        F.col("file_id").cast("long").alias("file_id"),
                        F.col("line_no").cast("long").alias("line_no"),
                        *_nulls(["path", "file_name", "header", "encoding", "published_at"]), *cells)


def events_to_source(events: DataFrame, layouts=DEFAULT_LAYOUTS) -> SpendSource:
    """The manifest and feed lines held in a set of delivery events."""
    files = events.where(F.col("kind") == FILE_KIND).select(
        "file_id", "path", "file_name", "header", "encoding", "published_at")
    lines = {}
    for lay in layouts:
        cols = [F.col(f"c_{f}").alias(lay.columns[f]) for f in LAYOUT_FIELDS if f in lay.columns]
        lines[lay.department] = events.where(F.col("kind") == lay.department).select(
            "file_id", "line_no", *cols)
    return SpendSource(files=files, lines=lines, layouts=layouts)


@dataclass(frozen=True)
class KeptTable:
    """What a job keeps of the ledger rows that a micro-batch adds.

    ``keep(ledger)`` returns rows of ``schema``, which includes ``file_id``.
    """

    name: str
    schema: T.StructType | str
    keep: Callable[[DataFrame], DataFrame]


LEDGER = KeptTable("ledger", st.LEDGER_SCHEMA, lambda ledger: ledger)


class DeliveryStream:
    """One streaming query over all delivery events that adds to ``table``."""

    def __init__(self, spark: SparkSession, root: str, table: KeptTable = LEDGER,
                 layouts=DEFAULT_LAYOUTS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.table = table
        self.layouts = layouts

    def events(self, source_dir: str) -> DataFrame:
        parts = [file_events(table_stream(self.spark, source_dir, MANIFEST))]
        parts += [line_events(table_stream(self.spark, source_dir, lay.lines_table), lay)
                  for lay in self.layouts]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def commits(self) -> list:
        """Committed micro-batches in order (one small record each)."""
        try:
            df = self.spark.read.schema(COMMIT).json(f"{self.root}/commits/*")
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return []
            raise
        return sorted(df.collect(), key=lambda r: r["batch_id"])

    def _read(self, folders: list[str], name: str, schema: T.StructType | str) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{f}/{name}" for f in folders])

    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        commits = self.commits()
        if any(c["batch_id"] == batch_id for c in commits):
            return
        earlier = [c["folder"] for c in commits]
        folder = f"{self.root}/batches/{batch_id:09d}-{uuid.uuid4().hex[:8]}"
        batch.write.parquet(f"{folder}/events")
        arrived = self._read([folder], "events", ENVELOPE)
        arrived.where(F.col("kind") == FILE_KIND).write.parquet(f"{folder}/files")

        files = self._read([*earlier, folder], "files", ENVELOPE)
        lines = arrived.where(F.col("kind") != FILE_KIND).unionByName(
            self._read(earlier[-1:], "waiting", ENVELOPE))
        ledger = st.standardise(events_to_source(files.unionByName(lines), self.layouts))
        self.table.keep(ledger).write.parquet(f"{folder}/{self.table.name}")
        unknown = lines.select("file_id").distinct().join(files, "file_id", "left_anti")
        lines.join(F.broadcast(unknown.select("file_id")), "file_id", "left_semi").write.parquet(
            f"{folder}/waiting")

        record = self.spark.createDataFrame([(batch_id, folder)], COMMIT)
        record.coalesce(1).write.mode("errorifexists").json(f"{self.root}/commits/{batch_id:09d}")

    def run(self, source_dir: str, processing_time: str | None = None):
        """Process the delivery streams; with no ``processing_time``, all available data, then stop."""
        writer = (self.events(source_dir).writeStream
                  .foreachBatch(self._on_batch)
                  .option("checkpointLocation", f"{self.root}/checkpoint"))
        if processing_time:
            return writer.trigger(processingTime=processing_time).start()
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query

    def current(self) -> DataFrame:
        """The kept rows of the newest delivery of every path."""
        folders = [c["folder"] for c in self.commits()]
        newest = manifest.current_file_versions(self._read(folders, "files", ENVELOPE))
        rows = self._read(folders, self.table.name, self.table.schema)
        return rows.join(F.broadcast(newest.select("file_id")), "file_id", "left_semi")


def _streamed(spark: SparkSession, source_dir: str, job: str, table: KeptTable) -> DataFrame:
    """Take in all deliveries that ``job`` has not seen yet; returns its current rows."""
    stream = DeliveryStream(spark, log_root(spark, source_dir, job), table)
    stream.run(source_dir)
    return stream.current()


QUALITY_COLUMNS = ["file_id", "date", "amount", "supplier", "transaction_number", "description"]
MONTHLY_SCHEMA = ("file_id long, department string, month string, transactions long,"
                  " spend decimal(28,2)")
GROUP_DAYS_SCHEMA = ("file_id long, department string, supplier string, amount decimal(18,2),"
                     " date date, payments long")
HIGH_SCHEMA = T.StructType([T.StructField("file_id", T.LongType()),
                            T.StructField("line_no", T.LongType())] + list(an.ANOMALY_SCHEMA.fields))


def streaming_ledger_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Standardise the delivery streams into the ledger, micro-batch by micro-batch."""
    return _streamed(spark, source_dir, "stream_ledger", LEDGER)


def streaming_quality_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ledger's quality profile over the current deliveries.

    Distinct suppliers and repeated numbers cannot be added up from batches, so
    the columns they need are kept and profiled when the result is read.
    """
    schema = T.StructType([st.LEDGER_SCHEMA[c] for c in QUALITY_COLUMNS])
    table = KeptTable("profiled", schema, lambda ledger: ledger.select(*QUALITY_COLUMNS))
    return qa.quality_metrics(_streamed(spark, source_dir, "stream_quality", table))


def streaming_monthly_trends(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly payments and net spend per department, late rows in their own month.

    Kept as sums per file, so a restated file takes its old sums with it.
    """
    table = KeptTable("monthly", MONTHLY_SCHEMA,
                      lambda ledger: spend_by(ledger, ["file_id", "department", "month"]))
    return (_streamed(spark, source_dir, "stream_monthly", table)
            .groupBy("department", "month")
            .agg(F.sum("transactions").alias("transactions"),
                 F.sum("spend").cast("decimal(28,2)").alias("spend")))


def streaming_high_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """High-payment alerts of the current deliveries; alerts of superseded files drop out.

    A payment is judged once, by the limits in force when it arrives.
    """
    limits = read_table(spark, source_dir, "payment_limits")
    table = KeptTable("alerts", HIGH_SCHEMA, lambda ledger: an.high_payments(ledger, limits))
    return _streamed(spark, source_dir, "stream_high", table)


def streaming_duplicate_patterns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Duplicate groups over deliveries arriving in any order.

    Kept as payments per file, group and day. Flags are read from all of a group's
    days, so a late payment can create or change one.
    """
    table = KeptTable("group_days", GROUP_DAYS_SCHEMA,
                      lambda ledger: ledger.groupBy("file_id", *an.GROUP_KEYS, "date").agg(
                          F.count(F.lit(1)).alias("payments")))
    days = _streamed(spark, source_dir, "stream_duplicates", table)
    return an.duplicate_patterns_from_groups(an.groups_of_days(days))
