"""Requests that ask a language model for the category of payments no rule classifies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytrail.operators.anomalies import MONEY
from paytrail.operators.classify import CATEGORIES, UNCATEGORISED

WORDING = ["supplier", "expense_type", "description"]
QUESTION = (
    "Which spending category fits this payment of a government department? Answer with "
    f"exactly one of these names and nothing else: {', '.join(CATEGORIES)}."
)


def classification_requests(classified: DataFrame) -> DataFrame:
    """One request per distinct wording of the payments that no rule classified.

    Supplier, expense type and description are compared and quoted as they stand, so an
    answer can be joined back to all its payments. Payments without any text are left out.
    """
    text = F.concat(
        F.lit(f"{QUESTION}\n\nSupplier: "), "supplier",
        F.lit("\nExpense type: "), "expense_type",
        F.lit("\nDescription: "), "description")
    return (
        classified.where(F.col("category") == UNCATEGORISED)
        .where("supplier <> '' or expense_type <> '' or description <> ''")
        .groupBy(*WORDING)
        .agg(F.count(F.lit(1)).alias("transactions"), F.sum("amount").cast(MONEY).alias("spend"))
        .select(*WORDING, "transactions", "spend", text.alias("request"))
    )
