"""The operators applied to the standard corpus tables.

Each function takes the session and the folder of Parquet tables. Tokenizer files are
looked up in ``tokenizer_dir``, by default the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paytrail.llm import (
    chat,
    collocations,
    decontamination,
    language,
    licences,
    neighbours,
    packing,
    periods,
    quality,
    simhash,
    suffixes,
    token_files,
    warc,
)
from paytrail.session import new_run_dir

END_ID = 2
SEQUENCE_TOKENS = 1024


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and read turns and loss text back from the output.

    ``turns_sha256`` covers role, line break, text, line break of every turn;
    ``loss_sha256`` all text under the loss mask, with nothing between.
    """

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for conv_id, text, spans in batch.itertuples(index=False):
                found = chat.read_turns(text)
                turns = "".join(f"{role}\n{said}\n" for role, said in found)
                loss = "".join(chat.unescape(text[a:b]) for a, b in spans)
                rows.append(
                    (
                        conv_id,
                        len(found),
                        hashlib.sha256(turns.encode("utf-8", "surrogatepass")).hexdigest(),
                        len(loss),
                        hashlib.sha256(loss.encode("utf-8", "surrogatepass")).hexdigest(),
                        len(text),
                    )
                )
            yield pd.DataFrame(rows, columns=names)

    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    formatted = chat.format_conversations(turns)
    return formatted.mapInPandas(
        digest,
        f"conv_id {dict(formatted.dtypes)['conv_id']}, n_turns long, turns_sha256 string,"
        " loss_chars long, loss_sha256 string, formatted_chars long",
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Surface counts and the quality verdict of every document."""
    docs = read_table(spark, folder, "documents")
    model = quality.learn_quality(docs, read_table(spark, folder, "labels"))
    return quality.apply_quality_rules(docs, model)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, with the items."""
    return decontamination.find_leaks(
        read_table(spark, folder, "documents"),
        read_table(spark, folder, "benchmark"),
        new_run_dir(spark, "benchmark_leaks"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_groups(
        read_table(spark, folder, "documents"), new_run_dir(spark, "near_duplicates")
    )


def stored_tokens(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as compressed token files and describe what they hold."""
    shards = token_files.write_token_files(
        read_table(spark, folder, "documents"),
        new_run_dir(spark, "stored_tokens"),
        tokenizer_file("word_bpe_49k.json", tokenizer_dir),
        END_ID,
    )
    return token_files.read_token_files(shards)


def repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats earlier ones, and a digest of the rest."""
    return suffixes.remove_repeats(
        read_table(spark, folder, "documents"),
        new_run_dir(spark, "repeated_text"),
        with_text=False,
    )


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices and tags of every document."""
    return licences.scan_licences(read_table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as WARC bundles and describe the records read back."""
    pages = read_table(spark, folder, "pages")
    index = warc.write_archive(pages, new_run_dir(spark, "archived_pages"))
    id_type = dict(pages.dtypes)["page_id"]
    return warc.read_archive(index).select(
        F.col("record_id").cast(id_type).alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast(id_type).alias("refers_to"),
    )


def packed_sequences(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Place of every document's pieces in sequences of 1024 tokens."""
    pieces = packing.cut_documents(
        read_table(spark, folder, "documents"),
        tokenizer_file("byte_bpe_50k.json", tokenizer_dir),
        END_ID,
        SEQUENCE_TOKENS,
    )
    return packing.pack_pieces(pieces, new_run_dir(spark, "packed_sequences"), SEQUENCE_TOKENS)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document.

    A quarter of the documents, by a checksum of their id, is held out from learning.
    """
    docs = read_table(spark, folder, "documents").withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    )
    model = language.learn_languages(docs.where(~F.coalesce("held_out", F.lit(False))))
    found = language.identify_language(docs.select("doc_id", "held_out", "text"), model)
    return found.select(
        "doc_id",
        "held_out",
        "lang_pred",
        F.col("lang_score").alias("score"),
        F.col("lang_rejected").alias("rejected"),
    )


def periodic_digests(docs: DataFrame) -> DataFrame:
    """Number of periodic stretches, the longest one, and digests of all and of what is left.

    Of equally long ones the first counts, then the one with the smaller period.
    ``exponent_milli`` is how often its period fits, in thousandths.
    """
    lines = F.transform("runs", lambda r: F.concat_ws(",", r.start, r.length, r.period))
    listed = F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), "")
    longest = F.array_min(F.transform("runs", lambda r: F.struct(-r.length, r.start, r.period, r.length)))
    found = periods.find_periodic_text(docs).withColumn("longest", longest)
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        F.col("longest.start").alias("start"),
        F.col("longest.length").alias("length"),
        F.col("longest.period").alias("period"),
        F.expr("1000 * longest.length div longest.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"),
        F.sha2("folded_text", 256).alias("collapsed_sha256"),
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other embeddings of every twentieth one, by id."""
    vectors = read_table(spark, folder, "embeddings")
    queries = vectors.where("vec_id % 20 = 0")
    return neighbours.nearest_vectors(vectors, queries, new_run_dir(spark, "nearest_embeddings"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of every language whose words belong together most."""
    return collocations.mine_phrases(
        read_table(spark, folder, "documents"), new_run_dir(spark, "phrase_collocations")
    )
