"""Connected components of an edge table, by alternating star contractions.

Each round points every node at the smallest neighbour it can see, which shortens
paths geometrically, and writes its edges to the shared work folder. Work per round
is linear in the edges; nothing but two counts reaches the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EDGES_PER_TASK = 100_000


@contextmanager
def _tasks_for(spark: SparkSession, edges: int) -> Iterator[None]:
    """Shuffles inside have as many partitions as the edges need, the usual number at most."""
    name = "spark.sql.shuffle.partitions"
    usual = spark.conf.get(name)
    spark.conf.set(name, str(min(int(usual), edges // EDGES_PER_TASK + 1)))
    try:
        yield
    finally:
        spark.conf.set(name, usual)


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node around it."""
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least)


def connected_components(links: DataFrame, work_dir: str) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node that has a link.

    ``links`` has two columns of one type; links of a node to itself, repeated links
    and links with a null are ignored. Every round is written below ``work_dir``.
    """
    spark = links.sparkSession
    a, b = links.columns
    edges = (
        links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"), F.col(a).alias("x"))
        .where("a > b and x is not null")
        .select("a", "b")
        .distinct()
    )
    edges.write.parquet(f"{work_dir}/0")
    state, step = None, 0
    while True:
        edges = spark.read.parquet(f"{work_dir}/{step}")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct()
            )
        state, step = now, step + 1
        # Rounds are many and their edges few beside the documents: small shuffles keep them short.
        with _tasks_for(spark, now[0]):
            _small_star(_large_star(edges).distinct()).distinct().write.parquet(f"{work_dir}/{step}")
