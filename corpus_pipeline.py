"""From raw documents to packed training sequences.

``STAGES`` names the steps in order. Each takes the session, the documents its
predecessor kept and the folder of input tables, and returns a DataFrame; ``run``
writes every result as Parquet and reads it again for the next step. All steps but the
last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paytrail.llm import decontamination, language, packing, simhash, suffixes
from paytrail.llm.queries import END_ID, SEQUENCE_TOKENS, read_table, tokenizer_file
from paytrail.session import materialise, new_run_dir


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose language is told with a clear margin."""
    model = language.learn_languages(docs)
    return language.identify_language(docs, model).where("not lang_rejected").select(docs.columns)


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every near-duplicate group."""
    groups = simhash.near_duplicate_groups(docs, new_run_dir(spark, "near_duplicates"))
    copies = groups.where("doc_id <> component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def without_repeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut text that an earlier document has; documents with nothing left go."""
    kept = suffixes.remove_repeats(docs, new_run_dir(spark, "repeated_text"))
    kept = kept.where("n_removed = 0 or trim(kept_text) <> ''").select("doc_id", "kept_text")
    changed = {"text": F.col("kept_text"), "n_chars": F.length("kept_text")}
    types = dict(docs.dtypes)
    return (
        docs.drop("text")
        .join(kept, "doc_id")
        .select(*(changed[c].cast(types[c]).alias(c) if c in changed else c for c in docs.columns))
    )


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark items."""
    leaks = decontamination.find_leaks(
        docs, read_table(spark, sf_dir, "benchmark"), new_run_dir(spark, "benchmark_leaks")
    )
    return docs.join(leaks.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences; one row per piece."""
    pieces = packing.cut_documents(
        docs, tokenizer_file("byte_bpe_50k.json"), END_ID, SEQUENCE_TOKENS
    )
    return packing.pack_pieces(pieces, new_run_dir(spark, "packed_sequences"), SEQUENCE_TOKENS)


STAGES = [
    ("language identification", known_language),
    ("near-duplicate removal", one_of_near_duplicates),
    ("repeated text removal", without_repeated_text),
    ("benchmark decontamination", without_benchmark),
    ("best-fit packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    folder = new_run_dir(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        docs = materialise(stage(spark, docs, sf_dir), f"{folder}/{number}")
    return docs
