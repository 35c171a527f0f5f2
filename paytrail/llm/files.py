"""Binary files in a folder that all executors share, and rows as large as files."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import fs
from pyspark.sql import SparkSession


def write_file(path: str, content: bytes) -> None:
    """Write a file so that readers see either nothing or all of it.

    A task that runs again writes the same path; the last complete copy stays.
    """
    store, name = fs.FileSystem.from_uri(path)
    folder, _, base = name.rpartition("/")
    store.create_dir(folder, recursive=True)
    draft = f"{folder}/.{base}.{uuid.uuid4().hex}"
    with store.open_output_stream(draft) as out:
        out.write(content)
    store.move(draft, name)


def open_file(path: str):
    """Open a file for reading at any place."""
    store, name = fs.FileSystem.from_uri(path)
    return store.open_input_file(name)


@contextmanager
def few_rows_per_batch(spark: SparkSession) -> Iterator[None]:
    """Arrow batches hold few rows in jobs that run inside, for rows of several megabytes."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    usual = spark.conf.get(name)
    spark.conf.set(name, "8")
    try:
        yield
    finally:
        spark.conf.set(name, usual)
