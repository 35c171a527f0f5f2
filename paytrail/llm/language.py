"""Language identification by compression.

A text is compressed once per language, each time with a raw-content zstandard
dictionary made of sample text of that language. The language whose dictionary
gives the smallest output wins; if the runner-up is nearly as small, the text is
rejected. Long texts are compressed in blocks, so the dictionary matters for all
of a text and not only for its start.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
import zstandard as zstd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UNDETERMINED = "und"
BLOCK_BYTES = 2048


@dataclass(frozen=True)
class LanguageModel:
    """One dictionary per language and the narrowest margin that still counts."""

    dictionaries: dict[str, bytes]
    min_margin: float = 0.003
    level: int = 6


def learn_languages(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    docs_per_language: int = 200,
    chars_per_doc: int = 2000,
    dictionary_bytes: int = 110_000,
    min_margin: float = 0.003,
) -> LanguageModel:
    """Build dictionaries from a bounded sample of labelled documents.

    The sample holds at most ``docs_per_language`` documents of each language,
    chosen by a hash of their id, and ``chars_per_doc`` characters of each; that
    bounds what reaches the driver by the number of languages. Rows without id,
    text or language teach nothing. An empty table gives a model that calls every
    text undetermined.
    """
    labelled = docs.select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")
    ).where("id is not null and lang is not null and text is not null")
    by_hash = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id")
    chosen = (
        labelled.select("id", "lang")
        .withColumn("place", F.row_number().over(by_hash))
        .where(F.col("place") <= docs_per_language)
        .select("id", "lang", "place")
    )
    rows = (
        labelled.join(F.broadcast(chosen), ["id", "lang"])
        .select("lang", "place", F.substring("text", 1, chars_per_doc).alias("text"))
        .collect()
    )
    samples: dict[str, list[tuple[int, str]]] = {}
    for row in rows:
        samples.setdefault(row.lang, []).append((row.place, row.text.lower()))
    dictionaries = {
        lang: "\n".join(text for _, text in sorted(parts)).encode()[:dictionary_bytes]
        for lang, parts in sorted(samples.items())
    }
    return LanguageModel({k: v for k, v in dictionaries.items() if v}, min_margin)


def _compressors(model: LanguageModel) -> list[tuple[str, zstd.ZstdCompressor]]:
    made = []
    for lang, content in model.dictionaries.items():
        words = zstd.ZstdCompressionDict(content, dict_type=zstd.DICT_TYPE_RAWCONTENT)
        settings = zstd.ZstdCompressionParameters.from_level(
            model.level,
            source_size=BLOCK_BYTES,
            dict_size=len(content),
            write_content_size=False,
        )
        words.precompute_compress(compression_params=settings)
        made.append((lang, zstd.ZstdCompressor(dict_data=words, compression_params=settings)))
    return made


def classify_text(
    text: str | None, compressors: list[tuple[str, zstd.ZstdCompressor]], min_margin: float
) -> tuple[str, float, bool]:
    """Language, confidence from 0 to 1 and whether the choice is rejected.

    The confidence is 0.5 where the margin equals ``min_margin``.
    """
    if not compressors or not text or not any(map(str.isalpha, text)):
        return UNDETERMINED, 0.0, True
    data = text.lower().encode("utf-8", "surrogatepass")
    blocks = [data[i : i + BLOCK_BYTES] for i in range(0, len(data), BLOCK_BYTES)]
    sizes = sorted((sum(len(c.compress(b)) for b in blocks), lang) for lang, c in compressors)
    if len(sizes) == 1:
        return sizes[0][1], 1.0, False
    margin = (sizes[1][0] - sizes[0][0]) / sizes[1][0]
    return sizes[0][1], margin / (margin + min_margin), margin < min_margin


def identify_language(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``lang_score`` and ``lang_rejected`` to every row.

    Null texts and texts without a letter are ``und`` and rejected. Columns of
    these three names in ``docs`` are replaced; all others are kept.
    """
    kept = docs.drop("lang_pred", "lang_score", "lang_rejected")
    types = dict(kept.dtypes)
    schema = ", ".join(f"`{c.replace('`', '``')}` {types[c]}" for c in kept.columns)

    def classify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        compressors = _compressors(model)
        for rows in batches:
            found = [classify_text(t, compressors, model.min_margin) for t in rows[text_col]]
            yield rows.assign(
                lang_pred=[x[0] for x in found],
                lang_score=[x[1] for x in found],
                lang_rejected=[x[2] for x in found],
            )

    return kept.mapInPandas(
        classify, f"{schema}, lang_pred string, lang_score double, lang_rejected boolean"
    )
