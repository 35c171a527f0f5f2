"""Keep the ledger and anomaly table current as deliveries arrive.

Deliveries (rows of ``spend_files``) are applied in publication order, in
batches of any size, by default growing ones. Storage is append-only and read merge-on-read:

* each batch writes the manifest rows of its deliveries and their
  standardised ledger rows into a new folder;
* a commit record, written last, names the folder and the deliveries it
  applied; folders without a commit record are never read, so a batch that
  stopped half way is simply redone under a new folder;
* the ledger is every committed row whose file is the latest applied delivery
  of its path, so a newer delivery replaces an older one and an older one
  arriving late changes nothing.

Restarting reads the commit records and continues with the first delivery not
yet applied, so no delivery is applied twice. Nothing is ever deleted.

The anomaly table is rewritten after every batch as a new version, recorded
in the same commit, from small state tables kept beside it (high alerts with
their row keys, supplier totals, payments per group and day). A batch changes
only the rows of files it makes current or supersedes, and only what those
rows touch is recomputed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paytrail.operators import anomalies as an
from paytrail.operators import standardise as st
from paytrail.session import checkpoint_root
from paytrail.sources import manifest
from paytrail.sources.tables import RuleSet, SpendSource

COMMIT_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("folder", T.StringType()),
    T.StructField("file_ids", T.ArrayType(T.LongType())),
    T.StructField("anomalies", T.StringType()),
])

SMALLEST_BATCH = 4


def planned_batches(pending: list[int], applied: int, size: int | None = None) -> list[list[int]]:
    """Cut ``pending`` into batches of ``size``, or else of as many deliveries as came before.

    Every batch rewrites the anomaly table and reads the ledger so far. As each batch
    doubles what is applied, all that rewriting stays in proportion to the deliveries.
    """
    batches = []
    while pending:
        take = size or max(SMALLEST_BATCH, applied)
        batches.append(pending[:take])
        applied += len(batches[-1])
        pending = pending[take:]
    return batches


class DeliveryLog:
    """An append-only store of applied deliveries under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- commits ---------------------------------------------------------------

    def _commits_path(self) -> str:
        return f"{self.root}/commits"

    def commits(self) -> list:
        """Committed batches in order (small: one row per batch)."""
        path = self._commits_path()
        try:
            df = self.spark.read.schema(COMMIT_SCHEMA).json(f"{path}/*")
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return []
            raise
        return sorted(df.collect(), key=lambda r: r["seq"])

    def _commit(self, seq: int, folder: str, file_ids: list[int], anomalies: str | None) -> None:
        record = self.spark.createDataFrame([(seq, folder, file_ids, anomalies)], COMMIT_SCHEMA)
        record.coalesce(1).write.mode("errorifexists").json(f"{self._commits_path()}/{seq:09d}")

    # -- reads -----------------------------------------------------------------

    def applied_files(self, commits: list | None = None) -> DataFrame | None:
        commits = self.commits() if commits is None else commits
        if not commits:
            return None
        return self.spark.read.parquet(*[f"{c['folder']}/files" for c in commits])

    def ledger(self, commits: list | None = None) -> DataFrame | None:
        """Committed ledger rows of the latest applied delivery of each path."""
        commits = self.commits() if commits is None else commits
        if not commits:
            return None
        files = self.applied_files(commits)
        current = manifest.current_file_versions(
            files.select("file_id", "path", "published_at")).select("file_id")
        rows = self.spark.read.parquet(*[f"{c['folder']}/ledger" for c in commits])
        return rows.join(F.broadcast(current), "file_id", "left_semi")

    def anomalies(self, commits: list | None = None) -> DataFrame | None:
        commits = self.commits() if commits is None else commits
        if not commits or not commits[-1]["anomalies"]:
            return None
        return self.spark.read.parquet(commits[-1]["anomalies"])

    # -- writes ----------------------------------------------------------------

    def apply(self, source: SpendSource, batch_size: int | None = None,
              payment_limits: DataFrame | None = None, max_batches: int | None = None) -> int:
        """Apply pending deliveries of ``source`` in batches; returns batches applied.

        Without a ``batch_size`` batches grow with what is applied already (see
        ``planned_batches``). ``payment_limits`` switches on the anomaly table.
        ``max_batches`` stops early (as a stop would), leaving the rest for the next call.
        """
        commits = self.commits()
        done = set()
        for c in commits:
            done.update(c["file_ids"])
        # The delivery manifest is one row per file: small enough to plan on the driver.
        pending = [
            r["file_id"] for r in
            source.files.select("file_id", "published_at").orderBy("published_at", "file_id").collect()
            if r["file_id"] not in done
        ]
        seq = commits[-1]["seq"] + 1 if commits else 0
        if not pending and commits and payment_limits is not None:
            if not self._anomaly_state(commits, payment_limits):
                self._apply_batch(self._split(source, [[]])[0], [], seq, commits, payment_limits)
        batches = planned_batches(pending, len(done), batch_size)[:max_batches]
        for ids, part in zip(batches, self._split(source, batches)):
            self._apply_batch(part, ids, seq, commits, payment_limits)
            commits = self.commits()
            seq += 1
        return len(batches)

    def _split(self, source: SpendSource, batches: list[list[int]]) -> list[SpendSource]:
        """The deliveries of each batch; lines of several batches are first written by batch.

        So every line is read once to sort it out and once by its own batch.
        """
        numbers = [(file_id, number) for number, ids in enumerate(batches) for file_id in ids]
        batch_of = F.broadcast(self.spark.createDataFrame(numbers, "file_id long, _batch int"))
        files = source.files.join(batch_of, "file_id")
        lines = {department: table.join(batch_of, "file_id")
                 for department, table in source.lines.items()}
        if len(batches) > 1:
            folder = f"{self.root}/landed/{uuid.uuid4().hex}"
            for department, table in lines.items():
                path = f"{folder}/{department}"
                table.write.partitionBy("_batch").parquet(path)
                lines[department] = self.spark.read.schema(table.schema).parquet(path)

        def of(table: DataFrame, number: int) -> DataFrame:
            return table.where(F.col("_batch") == number).drop("_batch")

        return [SpendSource(files=of(files, number),
                            lines={department: of(table, number) for department, table in lines.items()},
                            layouts=source.layouts)
                for number in range(len(batches))]

    def _anomaly_state(self, commits: list, payment_limits: DataFrame) -> str | None:
        """Folder of the last batch's anomaly state, if that was built with these limits."""
        if not commits or not commits[-1]["anomalies"]:
            return None
        state = f"{commits[-1]['folder']}/state"
        stored = self.spark.read.parquet(f"{state}/limits")
        limits = payment_limits.select(stored.columns)
        changed = stored.exceptAll(limits).union(limits.exceptAll(stored))
        return state if changed.isEmpty() else None

    def _apply_batch(self, source: SpendSource, ids: list[int], seq: int, commits: list,
                     payment_limits: DataFrame | None) -> None:
        folder = f"{self.root}/batches/{seq:09d}-{uuid.uuid4().hex[:8]}"
        source.files.write.parquet(f"{folder}/files")
        files = self.spark.read.parquet(f"{folder}/files")
        loadable = manifest.loadable_files(files, source.layouts)
        rows = st.keep_valid(st.parsed_lines(source, loadable))
        rows.select(*st.LEDGER_COLUMNS).write.parquet(f"{folder}/ledger")
        anomalies_path = None
        if payment_limits is not None:
            anomalies_path = f"{folder}/anomalies"
            self._refresh_anomalies(files, commits, folder, payment_limits, anomalies_path)
        self._commit(seq, folder, ids, anomalies_path)

    def _refresh_anomalies(self, batch_files: DataFrame, commits: list, folder: str,
                           payment_limits: DataFrame, out: str) -> None:
        """Rewrite the anomaly table, recomputing only what the batch changes.

        Rows enter the ledger when their file becomes the current delivery of
        its path and leave when a newer delivery supersedes it. From those
        rows alone: high-payment alerts are dropped by file or added by row;
        supplier totals and the payments per day of a (department, supplier, amount)
        group are updated by signed sums, so the ledger itself is not read again.
        Concentration flags are read from the supplier totals, a table of one
        row per supplier. Without a state built with the same limits, everything
        is computed anew.
        """
        pending = {"seq": -1, "folder": folder, "file_ids": [], "anomalies": None}
        previous = self._anomaly_state(commits, payment_limits)
        before = self._current_ids(commits if previous else [])
        after = self._current_ids(commits + [pending])
        all_rows = self._rows(commits + [pending])
        entered_ids = F.broadcast(after.join(before, "file_id", "left_anti"))
        left_ids = F.broadcast(before.join(after, "file_id", "left_anti"))
        entered = all_rows.join(entered_ids, "file_id", "left_semi")
        left = all_rows.join(left_ids, "file_id", "left_semi")
        payment_limits.select("department", "high_payment_limit").write.parquet(
            f"{folder}/state/limits")

        high = an.high_payments(entered, payment_limits)
        if previous:
            kept = self.spark.read.parquet(f"{previous}/high").join(left_ids, "file_id", "left_anti")
            high = kept.unionByName(high)
        high.write.parquet(f"{folder}/state/high")

        delta = an.supplier_aggregate(entered).unionByName(
            an.supplier_aggregate(left).select(
                "department", "supplier", (-F.col("transactions")).alias("transactions"),
                (-F.col("spend")).cast(an.MONEY).alias("spend")))
        if previous:
            delta = delta.unionByName(self.spark.read.parquet(f"{previous}/suppliers"))
        suppliers = (delta.groupBy("department", "supplier")
                     .agg(F.sum("transactions").alias("transactions"),
                          F.sum("spend").cast(an.MONEY).alias("spend"))
                     .where(F.col("transactions") != 0))
        suppliers.write.parquet(f"{folder}/state/suppliers")

        days = an.payment_days(entered).unionByName(
            an.payment_days(left).withColumn("payments", -F.col("payments")))
        if previous:
            days = days.unionByName(self.spark.read.parquet(f"{previous}/days"))
        days.groupBy(*an.GROUP_KEYS, "date").agg(F.sum("payments").alias("payments")).where(
            F.col("payments") != 0).write.parquet(f"{folder}/state/days")

        state = f"{folder}/state"
        totals = an.with_department_totals(self.spark.read.parquet(f"{state}/suppliers"))
        feed = (
            self.spark.read.parquet(f"{state}/high").select(*an.ANOMALY_COLUMNS)
            .unionByName(an.duplicate_patterns_from_groups(
                an.groups_of_days(self.spark.read.parquet(f"{state}/days"))))
            .unionByName(an.concentration_spend(None, totals=totals))
            .unionByName(an.concentration_txn(None, totals=totals))
        )
        feed.write.parquet(out)

    def _current_ids(self, commits: list) -> DataFrame:
        if not commits:
            return self.spark.createDataFrame([], "file_id bigint")
        files = self.applied_files(commits)
        return manifest.current_file_versions(files.select("file_id", "path", "published_at")) \
            .select("file_id")

    def _rows(self, commits: list) -> DataFrame:
        return self.spark.read.parquet(*[f"{c['folder']}/ledger" for c in commits])


def log_root(spark: SparkSession, source_dir: str, job: str) -> str:
    """A stable folder per job and input, so a rerun resumes where the last stopped."""
    key = uuid.uuid5(uuid.NAMESPACE_URL, source_dir.rstrip("/")).hex[:16]
    return f"{checkpoint_root(spark)}/paytrail/{job}/{key}"


def incremental_ledger_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply every delivery in publication order, batch by batch; return the ledger."""
    log = DeliveryLog(spark, log_root(spark, source_dir, "incremental_ledger"))
    log.apply(SpendSource.from_dir(spark, source_dir))
    ledger = log.ledger()
    return ledger if ledger is not None else spark.createDataFrame([], st.LEDGER_SCHEMA)


def incremental_anomaly_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply every delivery, rewriting the anomaly table after each batch; return it."""
    rules = RuleSet.from_dir(spark, source_dir)
    log = DeliveryLog(spark, log_root(spark, source_dir, "incremental_anomalies"))
    log.apply(SpendSource.from_dir(spark, source_dir), payment_limits=rules.payment_limits)
    table = log.anomalies()
    return table if table is not None else spark.createDataFrame([], an.ANOMALY_SCHEMA)
