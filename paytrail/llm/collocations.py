"""Finds the phrases of two to four words that belong together, per language.

All phrases are counted, but repeated text only once:

1. Texts are cut into chunks where three tokens in a row have a certain checksum, so
   equal passages give equal chunks wherever they stand. Neighbouring chunks overlap by
   those three tokens. The distinct chunks and their frequencies are the dictionary.
2. A phrase counts in the chunk in which it starts before the overlap, times the chunk's
   frequency. That is every occurrence once, as no phrase is longer than the overlap and
   one more word.
3. Phrases grow word by word. Packs of chunks send their distinct phrases with counts to
   buckets and get back a number for each frequent one, else nothing. A longer phrase is a
   pair of numbers, its first and its last words, and only made if both are frequent.

What moves grows with the distinct text; counts are exact and no list of phrases is ever
held as a whole.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, count

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard as zstd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paytrail.llm.files import few_rows_per_batch
from paytrail.session import materialise

MAX_WORDS = 4
OVERLAP = MAX_WORDS - 1
CHUNK_TOKENS = 32
TOKENS_AT_ONCE = 400_000
PACK_BYTES = 12 * 1024 * 1024
BUCKET_TOKENS = 1 << 21
BREAK = b"."
SEPARATORS = b".,;:!?\n\v\f\r"
COVERED_PERCENT = 80
_CLEAN = bytes(10 if c in SEPARATORS else c + 32 if 65 <= c <= 90 else c for c in range(256))
_MIX = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]


def tokens(text: str | None) -> list[bytes]:
    """Words with A-Z in lower case, and a break for each mark or line end between them."""
    clean = (text or "").encode("utf-8").translate(_CLEAN)
    return clean.replace(b"\n", b" " + BREAK + b" ").split()


def cut_chunks(documents: list[list[bytes]]) -> tuple[list[bytes], np.ndarray]:
    """The chunks of all documents, tokens joined by spaces, and each one's document."""
    numbers: defaultdict[bytes, int] = defaultdict(count().__next__)
    padded = list(chain.from_iterable(chain(d, [BREAK] * OVERLAP) for d in documents))
    known = np.fromiter(map(numbers.__getitem__, padded), np.int64, len(padded))
    codes = np.fromiter(map(zlib.crc32, numbers), np.uint64, len(numbers))[known]
    mixed = codes[:-2] * _MIX[0] + codes[1:-1] * _MIX[1] + codes[2:] * _MIX[2]
    ends = np.cumsum([len(d) + OVERLAP for d in documents]) - OVERLAP
    starts = np.concatenate(([0], ends[:-1] + OVERLAP))
    trigger = (mixed >> np.uint64(40)) % np.uint64(CHUNK_TOKENS) == 0
    trigger[starts[starts < ends]] = True
    for k in range(OVERLAP):
        at = ends + k
        trigger[at[at < len(trigger)]] = False
    first = np.flatnonzero(trigger)
    owner = np.searchsorted(ends, first, "right")
    last = np.minimum(np.append(first[1:], len(padded)), ends[owner]) + OVERLAP
    return [b" ".join(padded[a:b]) for a, b in zip(first.tolist(), last.tolist())], owner


def pack_numbers(*columns: np.ndarray) -> bytes:
    """Whole numbers, compressed byte by byte of the same weight."""
    table = np.stack(columns).astype("<i8")
    return zstd.ZstdCompressor(level=1).compress(table.view(np.uint8).reshape(-1, 8).T.tobytes())


def unpack_numbers(packed: bytes, columns: int) -> np.ndarray:
    raw = np.frombuffer(zstd.ZstdDecompressor().decompress(packed), np.uint8)
    return np.ascontiguousarray(raw.reshape(8, -1).T).view("<i8").reshape(columns, -1)


def number_words(chunks: list[bytes], times: list[int]) -> tuple[bytes, bytes, int]:
    """A pack: its distinct words, and for every token its word and how often it counts."""
    numbers: defaultdict[bytes, int] = defaultdict(count().__next__)
    numbers[BREAK] = -1
    text = (b" " + BREAK + b" ").join([*chunks, b""]).split()
    marks = np.fromiter(map(numbers.__getitem__, text), np.int64, len(text))
    sizes = np.array([c.count(b" ") + 2 for c in chunks])
    weights = np.repeat(times, sizes)
    for k in range(1, OVERLAP + 2):
        weights[np.cumsum(sizes) - k] = 0
    del numbers[BREAK]
    return b" ".join(numbers), pack_numbers(marks, weights), int(weights[marks >= 0].sum())


class Phrases:
    """The distinct phrases of a pack that are one word longer than the numbered ones."""

    def __init__(self, row, buckets: int) -> None:
        self.marks, self.weights = unpack_numbers(row.content, 2)
        if row.words is not None:
            self.words = row.words.split()
            self.place = np.flatnonzero(self.marks >= 0)
            self.inverse = self.marks[self.place]
            salt = zlib.crc32(row.lang.encode("utf-8"))
            codes = np.fromiter((zlib.crc32(w, salt) for w in self.words), np.uint64, len(self.words))
        else:
            self.place = np.flatnonzero((self.marks[:-1] >= 0) & (self.marks[1:] >= 0))
            known, local = np.unique(self.marks, return_inverse=True)
            pairs, self.inverse = np.unique(
                local[self.place] * len(known) + local[self.place + 1], return_inverse=True)
            self.left, self.right = known[pairs // len(known)], known[pairs % len(known)]
            codes = self.left.astype(np.uint64) * _MIX[0] + self.right.astype(np.uint64) * _MIX[1]
            codes = codes >> np.uint64(32)
        self.bucket = (codes % np.uint64(buckets)).astype(np.int64)
        self.order = np.argsort(self.bucket, kind="stable")

    def sent(self) -> Iterator[tuple[int, bytes | None, bytes]]:
        """Bucket, words if they are not numbered yet, and numbers with counts."""
        counts = np.bincount(self.inverse, self.weights[self.place], len(self.bucket)).astype(np.int64)
        edges = np.flatnonzero(np.diff(self.bucket[self.order], prepend=-1, append=-1))
        for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
            part = self.order[a:b]
            bucket = int(self.bucket[part[0]])
            if self.words_only:
                yield bucket, b" ".join([self.words[i] for i in part.tolist()]), pack_numbers(counts[part])
            else:
                left = np.diff(self.left[part], prepend=0)
                yield bucket, None, pack_numbers(left, self.right[part], counts[part])

    @property
    def words_only(self) -> bool:
        return hasattr(self, "words")

    def numbered(self, buckets: list[int], numbers: list[bytes]) -> bytes:
        """The pack with its tokens marked by the frequent phrases that start there."""
        known = np.empty(len(self.order), np.int64)
        parts = [unpack_numbers(n, 1)[0] for _, n in sorted(zip(buckets, numbers))]
        known[self.order] = np.concatenate(parts) if parts else -1
        marks = np.full(len(self.marks), -1)
        marks[self.place] = known[self.inverse]
        kept = (marks >= 0) | np.concatenate(([False], marks[:-1] >= 0))
        return pack_numbers(marks[kept], self.weights[kept])


def settle(rows: pd.DataFrame, buckets: int, min_count: int) -> pd.DataFrame:
    """Add up one bucket's phrases over all packs and number the frequent ones.

    Gives a row per frequent phrase, and one per pack with the numbers of what it sent
    (-1: not frequent), in the order sent.
    """
    bucket = int(rows["bucket"].iloc[0])
    names: list[tuple[str, bytes]] = []
    if rows["words"].iloc[0] is not None:
        table: defaultdict[str, defaultdict[bytes, int]] = defaultdict(lambda: defaultdict(number.__next__))
        number = count()
        sent = [w.split() for w in rows["words"]]
        left = [np.fromiter(map(table[lang].__getitem__, w), np.int64, len(w)) for lang, w in zip(rows["lang"], sent)]
        parts = [np.stack((a, np.zeros_like(a), unpack_numbers(n, 1)[0])) for a, n in zip(left, rows["numbers"])]
        names = [(lang, word) for lang, word, _ in sorted(
            ((lang, word, n) for lang, words in table.items() for word, n in words.items()), key=lambda x: x[2])]
    else:
        parts = [unpack_numbers(n, 3) for n in rows["numbers"]]
        for part in parts:
            np.cumsum(part[0], out=part[0])
    left, right, counts = np.concatenate(parts, axis=1)
    order = np.lexsort((right, left))
    left, right = left[order], right[order]
    first = np.concatenate(([True], (left[1:] != left[:-1]) | (right[1:] != right[:-1])))
    at = np.flatnonzero(first)
    total = np.add.reduceat(counts[order], at)
    frequent = total >= min_count
    numbers = np.where(frequent, (np.cumsum(frequent) - 1) * buckets + bucket, -1)
    given = np.empty(len(order), np.int64)
    given[order] = numbers[np.cumsum(first) - 1]
    back = np.split(given, np.cumsum([p.shape[1] for p in parts])[:-1])
    returned = pd.DataFrame({
        "pack": rows["pack"].to_numpy(), "bucket": bucket, "numbers": [pack_numbers(b) for b in back],
        "id": -1, "lang": None, "phrase": None, "left": -1, "right": -1, "times": -1,
    })
    at, total = at[frequent], total[frequent]
    named = [names[i] for i in left[at].tolist()] if names else [(None, b"")] * len(at)
    found = pd.DataFrame({
        "pack": -1, "bucket": bucket, "numbers": None, "id": numbers[frequent],
        "lang": [lang for lang, _ in named], "phrase": [w.decode("utf-8") for _, w in named],
        "left": left[at], "right": right[at], "times": total,
    })
    return pd.concat([returned, found]) if len(found) else returned


def _longer(shorter: DataFrame, pairs: DataFrame) -> DataFrame:
    """Name phrases by their parts; keep the counts before and after every cut."""
    left = shorter.select(F.col("id").alias("left"), "lang", F.col("phrase").alias("head"),
                          F.array_append("before", F.col("a")).alias("before"))
    right = shorter.select(F.col("id").alias("right"), "last",
                           F.array_prepend("after", F.col("a")).alias("after"))
    return pairs.select("id", "left", "right", F.col("times").alias("a")).join(left, "left").join(right, "right").select(
        "id", "left", "right", "lang", F.concat_ws(" ", "head", "last").alias("phrase"), "last", "a", "before", "after")


def _without_covered(phrases: DataFrame, longer: DataFrame | None) -> DataFrame:
    """Drop phrases that mostly occur inside one longer phrase.

    One word more is enough to look at: what holds for a still longer phrase holds for it.
    """
    if longer is None:
        return phrases
    around = longer.select(F.explode(F.array("left", "right")).alias("id"), F.col("a").alias("whole"))
    around = around.groupBy("id").agg(F.max("whole").alias("whole"))
    kept = phrases.join(around, "id", "left")
    return kept.where(f"whole is null or 100bd * whole < {COVERED_PERCENT}bd * a").drop("whole")


def mine_phrases(
    docs: DataFrame,
    work_dir: str,
    min_count: int = 30,
    top: int = 2000,
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """The ``top`` phrases of each language whose words belong together most.

    Returns ``lang``, ``rank``, ``phrase``, ``a`` (its occurrences), ``l`` and ``r`` (those of
    its two parts), ``n`` (words of the language) and ``score``, 2000000 * a / (l + r) rounded
    down, for the cut where that is least. Ties go to the more frequent phrase, then to the
    first by bytes. Phrases have two to four words without a mark or line end between,
    occur ``min_count`` times or more and not mainly inside a longer one. Null texts are
    empty, a null language is 'und', repeated rows count each time. Tables go to
    ``work_dir``, a folder all executors share.
    """
    spark = docs.sparkSession
    rows = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"),
                       F.col(text_col).cast("string").alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, documents, begin, size = batch.column(0), [], 0, 0
            for number, text in enumerate(batch.column(1), 1):
                documents.append(tokens(text.as_py()))
                size += len(documents[-1])
                if size >= TOKENS_AT_ONCE or (number == len(langs) and size):
                    chunks, owner = cut_chunks(documents)
                    yield pa.RecordBatch.from_arrays(
                        [langs.take(pa.array(owner + begin)), pa.array(chunks, pa.binary())], ["lang", "chunk"])
                    documents, begin, size = [], number, 0

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = count(TaskContext.get().partitionId() << 32)
        held: defaultdict[str, tuple[list[bytes], list[int]]] = defaultdict(lambda: ([], []))
        size = 0

        def packs() -> Iterator[pd.DataFrame]:
            for lang, (chunks, times) in held.items():
                words, content, total = number_words(chunks, times)
                yield pd.DataFrame({"pack": [next(number)], "lang": lang, "words": [words], "content": [content],
                                    "n": total, "tokens": len(chunks) * CHUNK_TOKENS})

        for batch in batches:
            for lang, chunk, times in batch.itertuples(index=False):
                held[lang][0].append(chunk)
                held[lang][1].append(times)
                size += len(chunk)
                if size >= PACK_BYTES:
                    yield from packs()
                    held.clear()
                    size = 0
        yield from packs()

    dictionary = rows.mapInArrow(cut, "lang string, chunk binary").groupBy("lang", "chunk").count()
    packs = materialise(
        dictionary.mapInPandas(pack, "pack long, lang string, words binary, content binary, n long, tokens long"),
        f"{work_dir}/packs")
    totals = packs.groupBy("lang").agg(F.sum("n").alias("n"))
    size = packs.agg(F.sum("tokens")).first()[0] or 0
    # A pack may send a row to every bucket, so there are no more than the text needs.
    buckets = size // BUCKET_TOKENS + 1

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                sent = pd.DataFrame(Phrases(row, buckets).sent(), columns=["bucket", "words", "numbers"])
                yield sent.assign(pack=row.pack, lang=row.lang)

    def advance(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                content = Phrases(row, buckets).numbered(row.buckets, row.numbers)
                yield pd.DataFrame({"pack": [row.pack], "lang": row.lang, "words": None, "content": [content]})

    def add_up(sent: pd.DataFrame) -> pd.DataFrame:
        return settle(sent, buckets, min_count)

    columns = "pack long, lang string, words binary, content binary"
    marked = packs.select("pack", "lang", "words", "content")
    found = []
    with few_rows_per_batch(spark):
        for size in range(1, MAX_WORDS + 1):
            settled = materialise(
                marked.mapInPandas(send, "bucket long, words binary, numbers binary, pack long, lang string")
                .groupBy("bucket").applyInPandas(
                    add_up, "pack long, bucket long, numbers binary, id long, lang string, phrase string,"
                    " left long, right long, times long"),
                f"{work_dir}/phrases_{size}")
            found.append(settled.where("pack = -1"))
            if size < MAX_WORDS:
                returned = settled.where("pack <> -1").groupBy("pack").agg(
                    F.collect_list("bucket").alias("buckets"), F.collect_list("numbers").alias("numbers"))
                marked = materialise(marked.join(returned, "pack").mapInPandas(advance, columns),
                                     f"{work_dir}/marked_{size}")

    none = F.array().cast("array<long>")
    named = [found[0].select("id", "lang", "phrase", F.col("phrase").alias("last"), F.col("times").alias("a"),
                             none.alias("before"), none.alias("after"))]
    for size in range(2, MAX_WORDS + 1):
        named.append(materialise(_longer(named[-1], found[size - 1]), f"{work_dir}/named_{size}"))
    cuts = F.expr(
        "transform(arrays_zip(before, after), (x, k) -> named_struct("
        "'score', cast(a as decimal(19)) * 2000000 div (x.before + x.after), 'k', k, 'l', x.before, 'r', x.after))")
    scored = None
    for phrases, longer in zip(named[1:], [*named[2:], None]):
        part = _without_covered(phrases, longer).select("lang", "phrase", "a", F.array_min(cuts).alias("cut"))
        scored = part if scored is None else scored.union(part)
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return (
        scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top).join(totals, "lang")
        .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n",
                "cut.score")
    )
