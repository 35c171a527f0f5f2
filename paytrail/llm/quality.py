"""Quality rules: surface counts and a calibrated n-gram classifier.

The classifier is a logistic regression on hashed byte 4-grams, words and word
pairs. It is fitted on a bounded sample of labelled documents, its scores are
calibrated to probabilities on the part of the sample it was not fitted on, and
texts are scored in Arrow batches against a fixed threshold.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLOT_BITS = 18
SLOTS = 1 << SLOT_BITS
WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

_SPACES = b" \t\n\v\f\r"
_SYMBOLS = re.compile(r"[#*$%&|<>]")
_ODD = np.uint64(0x9E3779B97F4A7C15)
_BYTE_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_PLACE_CODES = np.random.default_rng(8).integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)
_IS_SPACE = np.isin(np.arange(256), np.frombuffer(_SPACES, np.uint8))


@dataclass(frozen=True)
class QualityModel:
    """Slot weights, bias, the two calibration terms and the lowest kept probability."""

    weights: np.ndarray
    bias: float
    slope: float
    shift: float
    threshold: float


def repeated_words(words: list[bytes], size: int = WINDOW) -> int:
    """Number of words inside windows of ``size`` words that occur twice or more."""
    if len(words) <= size:
        return 0
    ids: dict[bytes, int] = {}
    code = np.fromiter((ids.setdefault(w, len(ids)) for w in words), np.int64, len(words))
    if len(ids) == len(words):
        return 0
    span = 1
    while span < size:  # windows of 2, 4 and 8 words get dense numbers of their own
        pairs = code[:-span] * (code.max() + 1) + code[span:]
        code = np.unique(pairs, return_inverse=True)[1]
        span *= 2
    repeated = np.bincount(code)[code] > 1
    edges = np.zeros(len(words) + 1, np.int64)
    starts = np.flatnonzero(repeated)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + size, -1)
    return int((np.cumsum(edges[:-1]) > 0).sum())


def surface_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, repeated lines and repeated words of a text."""
    if not text:
        return 0, 0, 0, 0, 0
    words = text.encode("utf-8", "surrogatepass").split()
    spaces = sum(map(text.count, _SPACES.decode()))
    seen: set[str] = set()
    repeated_lines = 0
    for line in text.split("\n"):
        if line in seen:
            repeated_lines += 1
        elif line.strip(_SPACES.decode()):
            seen.add(line)
    return (
        len(words),
        len(text) - spaces,
        len(_SYMBOLS.findall(text)),
        repeated_lines,
        repeated_words(words),
    )


def hashed_grams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Slots of all n-grams of a text and the weight of each occurrence.

    Each of the three kinds of n-gram sums to one, so long texts count no more
    than short ones. Texts without a word have no n-grams.
    """
    data = np.frombuffer(((text or "") + " ").encode("utf-8", "surrogatepass"), np.uint8)
    inside = ~_IS_SPACE[data]
    starts = np.flatnonzero(inside & np.concatenate(([True], ~inside[:-1])))
    if not len(starts):
        return np.empty(0, np.int64), np.empty(0)
    place = np.arange(len(data)) - np.repeat(
        np.concatenate(([0], starts)), np.diff(np.concatenate(([0], starts, [len(data)])))
    )
    codes = _BYTE_CODES[data] * _PLACE_CODES[place & 63] * inside
    words = np.add.reduceat(codes, starts)
    pairs = words[:-1] * _ODD + words[1:]
    wide = data.astype(np.uint64)
    grams = wide[:-3] | wide[1:-2] << np.uint64(8) | wide[2:-1] << np.uint64(16)
    grams = (grams | wide[3:] << np.uint64(24)) + np.uint64(1 << 40)
    kinds = [k for k in (words, pairs, grams) if len(k)]
    slots = np.concatenate(kinds) * _ODD >> np.uint64(64 - SLOT_BITS)
    return slots.astype(np.int64), np.concatenate([np.full(len(k), 1 / len(k)) for k in kinds])


def _fit(texts: list[str], good: np.ndarray, held_out: np.ndarray, rounds: int) -> tuple:
    """Weights, bias and calibration from labelled texts, by full-batch Adam."""
    parts = [hashed_grams(t) for t in texts]
    row = np.repeat(np.arange(len(parts)), [len(p[0]) for p in parts])
    slot = np.concatenate([p[0] for p in parts])
    key, inverse = np.unique(row * SLOTS + slot, return_inverse=True)
    value = np.sqrt(np.bincount(inverse, np.concatenate([p[1] for p in parts])))
    row, slot = key // SLOTS, key % SLOTS
    use = ~held_out
    weights, first, second, bias = np.zeros(SLOTS), np.zeros(SLOTS), np.zeros(SLOTS), 0.0
    for step in range(1, rounds + 1):
        logits = np.bincount(row, weights[slot] * value, len(texts)) + bias
        error = (1 / (1 + np.exp(-logits)) - good) * use / use.sum()
        slope = np.bincount(slot, error[row] * value, SLOTS) + 1e-6 * weights
        first = 0.9 * first + 0.1 * slope
        second = 0.99 * second + 0.01 * slope**2
        weights -= 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
        bias -= 0.5 * error.sum()
    logits = np.bincount(row, weights[slot] * value, len(texts)) + bias
    return weights, bias, *_calibrate(logits[held_out], good[held_out])


def _calibrate(logits: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and shift that turn scores into probabilities (Platt scaling)."""
    if len(set(good.tolist())) < 2:
        return 1.0, 0.0
    target = np.where(good > 0, (good.sum() + 1) / (good.sum() + 2), 1 / ((1 - good).sum() + 2))
    x = np.stack([logits, np.ones_like(logits)], 1)

    def loss(term: np.ndarray) -> float:
        z = x @ term
        return float(np.sum(np.logaddexp(0, z) - target * z))

    term = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ term, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + 1e-6 * np.eye(2)
        step = np.linalg.solve(curve, x.T @ (p - target))
        while loss(term - step) > loss(term) and np.abs(step).max() > 1e-9:
            step = step / 2
        term = term - step
    return float(max(term[0], 1e-3)), float(term[1])


def learn_quality(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    max_rows: int = 2000,
    threshold: float = 0.5,
    rounds: int = 150,
) -> QualityModel:
    """Fit the classifier on at most ``max_rows`` labelled documents.

    The rows are those with the smallest hash of their id; a quarter of them is
    held out for calibration. Rows without id, text or label are left out.
    Without any labelled document the model keeps everything.
    """
    chosen = (
        labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("good"))
        .where("id is not null and good is not null")
        .orderBy(F.xxhash64("id"), "id", "good")
        .limit(max_rows)
    )
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sample = texts.where("text is not null").join(F.broadcast(chosen), "id")

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat(list(batches), ignore_index=True)
        if len(rows):
            rows = rows.sort_values(["id", "good", "text"], ignore_index=True)
            held_out = np.arange(len(rows)) % 4 == 3
            weights, bias, slope, shift = _fit(
                rows["text"].tolist(), rows["good"].to_numpy(), held_out, rounds
            )
            packed = weights.astype(np.float32).tobytes()
            yield pd.DataFrame(
                {"weights": [packed], "bias": [bias], "slope": [slope], "shift": [shift]}
            )

    found = (
        sample.repartition(1)
        .mapInPandas(fit, "weights binary, bias double, slope double, shift double")
        .collect()
    )
    if not found:
        return QualityModel(np.zeros(SLOTS, np.float32), 0.0, 1.0, 30.0, threshold)
    row = found[0]
    weights = np.frombuffer(bytes(row.weights), np.float32)
    return QualityModel(weights, row.bias, row.slope, row.shift, threshold)


def quality_probability(text: str | None, model: QualityModel) -> float:
    """Calibrated probability that a text is of good quality."""
    slots, share = hashed_grams(text)
    if not len(slots):
        return 0.0
    slots, inverse = np.unique(slots, return_inverse=True)
    score = model.weights[slots] @ np.sqrt(np.bincount(inverse, share))
    logit = model.slope * (score + model.bias) + model.shift
    return float(1 / (1 + np.exp(-np.clip(logit, -30, 30))))


def apply_quality_rules(
    docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Counts, rule results and the verdict for every document.

    Returns the id, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed`` (under 20 words, or over 30 % of the words
    in repeated windows), ``kept`` and ``quality_probability``. A null or blank
    text has no words and fails the base rules. Repeated rows are judged alike.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
        for batch in batches:
            counts = pd.DataFrame([surface_counts(t) for t in batch["text"]], columns=names)
            failed = (counts["n_words"] < MIN_WORDS) | (
                100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * counts["n_words"]
            )
            chance = np.array([quality_probability(t, model) for t in batch["text"]], float)
            yield pd.DataFrame({"doc_id": batch["doc_id"], **counts}).assign(
                base_failed=failed,
                kept=~failed & (chance >= model.threshold),
                quality_probability=chance,
            )

    return rows.mapInPandas(
        judge,
        f"doc_id {dict(rows.dtypes)['doc_id']}, n_words long, word_chars long, n_symbols long,"
        " n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean,"
        " quality_probability double",
    )
