"""One-pass, bounded-memory estimates for very large ledgers.

* Quantiles: Spark's ``percentile_approx`` (a Greenwald-Khanna summary per
  group, merged across tasks); rank error at most n / accuracy.
* Distinct counts: HyperLogLog++ (``approx_count_distinct``).
* Frequent items: Misra-Gries summaries built per task over Arrow batches and
  merged by summing. Each task keeps at most ``k`` counters per group, every
  estimate is at most the true count and at least the true count minus
  n / (k + 1), so all items above a share threshold are found without
  counting every item exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

QUANTILE_ACCURACY = 10_000


def approx_quantiles(ledger: DataFrame, keys: list[str], value: str,
                     quantiles: dict[str, float], accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per group: exact n and one estimated quantile column per name (rank error <= n/accuracy)."""
    names = list(quantiles)
    probs = [quantiles[n] for n in names]
    est = F.percentile_approx(value, probs, accuracy)
    out = ledger.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), est.alias("_q"))
    return out.select(*keys, "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(names)])


def approx_distinct(ledger: DataFrame, keys: list[str], value: str, rsd: float = 0.01) -> DataFrame:
    """Per group: estimated distinct values of ``value`` (as double) and exact rows."""
    return ledger.groupBy(*keys).agg(
        F.approx_count_distinct(value, rsd).cast("double").alias("approx_distinct"),
        F.count(F.lit(1)).alias("rows"),
    )


def _misra_gries(group: str, item: str, k: int):
    import pandas as pd

    def reduce(counts: "pd.Series") -> "pd.Series":
        if len(counts) <= k:
            return counts
        cut = counts.nlargest(k + 1).iloc[-1]
        kept = counts - cut
        return kept[kept > 0]

    def summarise(batches):
        state: dict = {}
        for pdf in batches:
            if pdf.empty:
                continue
            sizes = pdf.groupby([group, item], sort=False, dropna=False).size()
            for g, counts in sizes.groupby(level=0, sort=False):
                counts = counts.droplevel(0)
                prev = state.get(g)
                merged = counts if prev is None else prev.add(counts, fill_value=0)
                state[g] = reduce(merged)
        rows = [(g, i, int(c)) for g, counts in state.items() for i, c in counts.items()]
        yield pd.DataFrame(rows, columns=[group, item, "est"])

    return summarise


def frequent_items(df: DataFrame, group: str, item: str, k: int = 200) -> DataFrame:
    """Per group, Misra-Gries estimates of item counts: (group, item, est).

    est <= exact and est >= exact - n / (k + 1), n being the group's rows.
    Items absent from the result have exact count at most n / (k + 1).
    """
    schema = T.StructType([
        T.StructField(group, df.schema[group].dataType),
        T.StructField(item, df.schema[item].dataType),
        T.StructField("est", T.LongType()),
    ])
    partial = df.select(group, item).mapInPandas(_misra_gries(group, item, k), schema)
    return partial.groupBy(group, item).agg(F.sum("est").alias("est"))


def approx_top_suppliers(ledger: DataFrame, share: float = 0.01, k: int = 200) -> DataFrame:
    """Suppliers with more than ``share`` of their department's rows, found with bounded memory.

    Returns every supplier above 2 x share (with k >= 1/share, estimates are
    within share/2 of the truth), none at or below share.
    """
    counts = frequent_items(ledger, "department", "supplier", k)
    totals = ledger.groupBy("department").agg(F.count(F.lit(1)).alias("_n"))
    return (
        counts.join(F.broadcast(totals), "department")
        .where(F.col("est") > F.col("_n") * F.lit(share))
        .select("department", "supplier", F.col("est").alias("est_transactions"))
    )
