"""paytrail: payment-ledger analytics on Spark.

Departmental "spend over £25,000" extracts arrive as monthly CSV files with
different layouts. paytrail turns the current version of every file into one
typed payment ledger, profiles its quality, classifies each payment with exact
and keyword rules, flags unusually high payments, possible duplicates and
supplier concentration, and summarises the result.

Every operator is a plain ``DataFrame -> DataFrame`` function; the rule tables,
limits and layouts are arguments, so the same code runs on a laptop and on a
cluster. ``paytrail.plans.jobs`` exposes one job per report, each taking a
``SparkSession`` and the folder that holds the input tables.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
