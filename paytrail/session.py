"""Session settings and the shared work folder.

Jobs that persist intermediate tables or write outputs put them under the
cluster's shared checkpoint folder (``spark.checkpoint.dir``), which every
executor can reach, so a lost executor never loses a written table.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: ANSI semantics with try_* functions for dirty
# input, a fixed time zone so dates never shift, and adaptive execution so
# shuffle partition counts and join strategies follow the real data sizes.
RECOMMENDED_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the runtime SQL settings the jobs expect."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the setting is absent: a job must never fall back to a
    machine-local folder, which other executors cannot read.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared checkpoint folder.

    Each run writes into its own folder, so a run never deletes anything it did
    not create and a failed run never leaves half-replaced outputs behind.
    """
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{checkpoint_root(spark)}/paytrail/{job}/run-{stamp}-{uuid.uuid4().hex[:8]}"


def materialise(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the table read back.

    This cuts the lineage: later stages read the written table instead of
    recomputing it, and a lost executor costs at most a re-read.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
