"""Token files compressed with Re-Pair grammars.

Each shard holds whole documents in id order. Frequent pairs of neighbouring symbols
are replaced by new symbols, again and again, so the shard becomes a short symbol
sequence plus one rule per new symbol. No rule reaches across two documents, and every
rule's expanded length is known, so a document, or any part of it, is decoded without
expanding what lies before it.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paytrail.llm.encoding import shared_encoder
from paytrail.llm.files import open_file, write_file

MAGIC = b"RPTOK002"
SHARD_TOKENS = 4_000_000
MIN_COUNT = 32
_HEAD = struct.Struct("<8sIIIII")


@dataclass(frozen=True)
class Shard:
    """Documents (id, tokens, first symbol), rules with expanded lengths, and symbols.

    Symbols from ``first_rule`` on are rules; smaller ones are token ids.
    """

    doc_ids: np.ndarray
    doc_tokens: np.ndarray
    doc_symbols: np.ndarray
    first_rule: int
    rules: np.ndarray
    lengths: np.ndarray
    symbols: np.ndarray


def _frequent_pairs(
    left: np.ndarray, right: np.ndarray, free: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All frequent pairs, their counts, their places and the pair at each place.

    Pairs are left * 2**32 + right, in rising order. They are counted in hashed slots; only
    pairs that share their slot with another are sorted.
    """
    key = left[free].astype(np.uint64) << np.uint64(32) | right[free]
    bits = max(1, len(key).bit_length() - 1)
    slot = (key * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - bits)).astype(np.int64)
    slot_count = np.bincount(slot, minlength=1 << bits)
    maybe = np.flatnonzero((slot_count >= MIN_COUNT)[slot])
    key, slot = key[maybe], slot[maybe]
    owner = np.zeros(1 << bits, np.uint64)
    owner[slot] = key
    alone = slot_count >= MIN_COUNT
    alone[slot[owner[slot] != key]] = False

    mixed = np.flatnonzero(~alone[slot])
    others, other, count = np.unique(key[mixed], return_inverse=True, return_counts=True)
    single, several = np.flatnonzero(alone), np.flatnonzero(count >= MIN_COUNT)
    pairs = np.concatenate((owner[single], others[several]))
    counts = np.concatenate((slot_count[single], count[several]))
    order = np.argsort(pairs)
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    of_slot = np.full(1 << bits, -1, np.int32)
    of_slot[single] = rank[: len(single)]
    of_other = np.full(len(others), -1, np.int32)
    of_other[several] = rank[len(single) :]
    number = of_slot[slot]
    number[mixed] = of_other[other]
    hit = number >= 0
    return pairs[order], counts[order], free[maybe[hit]], number[hit]


def compress(doc_ids: list[int], docs: list[np.ndarray]) -> Shard:
    """Build a shard's grammar, until no pair is frequent.

    Every document needs at least one token.
    """
    sizes = np.array([len(d) for d in docs], np.int64)
    symbols = np.concatenate(docs).astype(np.uint32)
    last = np.zeros(len(symbols), bool)  # the symbol ends a document
    last[np.cumsum(sizes) - 1] = True
    first_rule = int(symbols.max()) + 1
    rules: list[np.ndarray] = []
    lengths = np.ones(first_rule, np.int64)
    # Counts of old pairs only fall, so a rare pair stays rare: after the first round only
    # frequent pairs that were left over and pairs with a new symbol are looked at.
    fresh = np.ones(len(symbols), bool)
    while True:
        free = np.flatnonzero(fresh[:-1] & ~last[:-1])
        pairs, count, place, rule = _frequent_pairs(symbols[:-1], symbols[1:], free)
        if not len(pairs):
            break
        fresh[:] = False
        fresh[place] = True
        # Of overlapping pairs the more frequent goes first; in a run of equals every second one.
        weight = count[rule]
        touch = np.diff(place) == 1
        beaten = np.zeros(len(place), bool)
        beaten[1:] = touch & (weight[:-1] > weight[1:])
        beaten[:-1] |= touch & (weight[1:] > weight[:-1])
        place, rule = place[~beaten], rule[~beaten]
        run_start = np.concatenate(([True], np.diff(place) > 1))
        order = np.arange(len(place))
        keep = (order - np.maximum.accumulate(np.where(run_start, order, 0))) % 2 == 0
        place, rule = place[keep], rule[keep]
        used = np.zeros(len(pairs), bool)
        used[rule] = True
        pairs, rule = pairs[used], (np.cumsum(used) - 1)[rule]
        symbols[place] = (len(lengths) + rule).astype(np.uint32)
        last[place] = last[place + 1]
        fresh[place] = True
        fresh[np.maximum(place, 1) - 1] = True
        stay = np.ones(len(symbols), bool)
        stay[place + 1] = False
        symbols, last, fresh = symbols[stay], last[stay], fresh[stay]
        new = np.stack([pairs >> np.uint64(32), pairs & np.uint64(0xFFFFFFFF)], 1).astype(np.int64)
        rules.append(new)
        lengths = np.concatenate([lengths, lengths[new].sum(1)])
    starts = np.concatenate(([0], np.flatnonzero(last)[:-1] + 1))
    return Shard(
        np.array(doc_ids, np.int64),
        sizes,
        starts,
        first_rule,
        np.concatenate(rules) if rules else np.empty((0, 2), np.int64),
        lengths[first_rule:],
        symbols,
    )


def expand(shard: Shard, start: int, stop: int) -> np.ndarray:
    """Token ids that the symbols from place ``start`` to ``stop`` stand for."""
    symbols = shard.symbols[start:stop].astype(np.int64)
    while (found := symbols >= shard.first_rule).any():
        place = np.repeat(np.arange(len(symbols)), 1 + found)
        second = np.concatenate(([False], place[1:] == place[:-1]))
        symbols = symbols[place]
        rule = found[place]
        symbols[rule] = shard.rules[symbols[rule] - shard.first_rule, second[rule].astype(int)]
    return symbols.astype(np.uint32)


def read_tokens(shard: Shard, doc: int, start: int, stop: int) -> np.ndarray:
    """Tokens ``start`` to ``stop`` of the shard's ``doc``-th document."""
    begin = int(shard.doc_symbols[doc])
    end = int(shard.doc_symbols[doc + 1]) if doc + 1 < len(shard.doc_ids) else len(shard.symbols)
    symbols = shard.symbols[begin:end].astype(np.int64)
    sizes = np.ones(len(symbols), np.int64)
    rule = symbols >= shard.first_rule
    sizes[rule] = shard.lengths[symbols[rule] - shard.first_rule]
    ends = np.cumsum(sizes)
    first, last = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop, "left") + 1
    skipped = int(ends[first - 1]) if first else 0
    return expand(shard, begin + first, min(begin + last, end))[start - skipped : stop - skipped]


def _pack(symbols: np.ndarray, width: int) -> bytes:
    """The lower two bytes of all symbols, then their higher bits, one plane after another."""
    planes = [np.packbits((symbols >> bit & 1).astype(bool)).tobytes() for bit in range(16, width)]
    return (symbols & 0xFFFF).astype("<u2").tobytes() + b"".join(planes)


def _unpack(data: bytes, place: int, count: int, width: int) -> tuple[np.ndarray, int]:
    """Symbols stored by ``_pack`` at ``place``, and the place behind them."""
    symbols = np.frombuffer(data, "<u2", count, place).astype(np.uint32)
    place += 2 * count
    for bit in range(16, width):
        plane = np.frombuffer(data, np.uint8, -(-count // 8), place)
        symbols |= np.unpackbits(plane, count=count).astype(np.uint32) << np.uint32(bit)
        place += len(plane)
    return symbols, place


def to_bytes(shard: Shard) -> bytes:
    """The shard's file; each symbol takes as many bits as the largest needs, 16 at least."""
    width = max(16, (shard.first_rule + len(shard.rules) - 1).bit_length())
    head = _HEAD.pack(
        MAGIC, len(shard.doc_ids), len(shard.rules), len(shard.symbols), shard.first_rule, width
    )
    return (
        head
        + shard.doc_ids.astype("<i8").tobytes()
        + shard.doc_tokens.astype("<u4").tobytes()
        + shard.doc_symbols.astype("<u4").tobytes()
        + _pack(shard.rules.ravel(), width)
        + _pack(shard.symbols, width)
    )


def from_bytes(data: bytes) -> Shard:
    """Read a shard's file."""
    magic, docs, rules, symbols, first_rule, width = _HEAD.unpack_from(data)
    if magic != MAGIC:
        raise ValueError("not a token file")
    place = _HEAD.size
    parts = []
    for kind in ("<i8", "<u4", "<u4"):
        parts.append(np.frombuffer(data, kind, docs, place))
        place += parts[-1].nbytes
    pairs, place = _unpack(data, place, 2 * rules, width)
    sequence, _ = _unpack(data, place, symbols, width)
    pairs = pairs.reshape(-1, 2).astype(np.int64)
    lengths = [1] * first_rule
    for left, right in pairs.tolist():  # a rule is built on earlier ones
        lengths.append(lengths[left] + lengths[right])
    return Shard(*parts, first_rule, pairs, np.array(lengths[first_rule:], np.int64), sequence)


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    partitions: int | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Encode every document and write shards below ``folder``; returns their list.

    Documents are written in ascending id order, each followed by ``end_id``. The list
    has ``path``, ``start`` (tokens in all earlier shards) and ``n_tokens``. Null texts
    are empty, rows without an id are left out, equal ids are ordered by text.
    ``partitions`` defaults to the session's number of shuffle partitions; a partition
    writes as many shards as its size needs, so memory stays bounded.
    """
    spark = docs.sparkSession
    count = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = (
        docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
        .where("doc_id is not null")
        .repartitionByRange(count, "doc_id")
        .sortWithinPartitions("doc_id", "text")
    )

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = shared_encoder(tokenizer_file)
        part = TaskContext.get().partitionId()
        held: list[tuple[int, np.ndarray]] = []
        size = number = 0

        def flush() -> pd.DataFrame:
            path = f"{folder}/tokens-{part:06d}-{number:06d}.rpt"
            write_file(path, to_bytes(compress([i for i, _ in held], [t for _, t in held])))
            return pd.DataFrame({"part": [part], "number": [number], "path": path, "n_tokens": size})

        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"], encoder.encode(batch["text"].tolist())):
                held.append((doc_id, np.append(ids, np.uint32(end_id))))
                size += len(ids) + 1
                if size >= SHARD_TOKENS:
                    yield flush()
                    held, size, number = [], 0, number + 1
        if held:
            yield flush()

    rows.mapInPandas(write, "part int, number int, path string, n_tokens long").write.parquet(
        f"{folder}/list"
    )
    shards = spark.read.parquet(f"{folder}/list")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = shards.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    parts = parts.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base"))
    inside = Window.partitionBy("part").orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    return (
        shards.withColumn("earlier", F.coalesce(F.sum("n_tokens").over(inside), F.lit(0)))
        .join(parts, "part")
        .select("path", (F.col("base") + F.col("earlier")).alias("start"), "n_tokens")
    )


def read_token_files(shards: DataFrame) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` of every stored document.

    ``start`` counts the tokens of all documents before it, and the checksum covers the
    decoded ids as little-endian unsigned 32-bit integers.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, start in zip(batch["path"], batch["start"]):
                with open_file(path) as file:
                    shard = from_bytes(file.read())
                sizes = shard.doc_tokens.astype(np.int64)
                ends = np.cumsum(sizes)
                edges = np.append(shard.doc_symbols, len(shard.symbols)).tolist()
                sums = []
                for first in range(0, len(sizes), 256):
                    last = min(first + 256, len(sizes))
                    ids = expand(shard, edges[first], edges[last]).astype("<u4")
                    cuts = ends[first : last - 1] - (ends[first] - sizes[first])
                    sums += [zlib.crc32(p.tobytes()) for p in np.split(ids, cuts)]
                yield pd.DataFrame(
                    {
                        "doc_id": shard.doc_ids,
                        "start": start + ends - sizes,
                        "n_tokens": sizes,
                        "ids_crc32": sums,
                    }
                )

    # One shard per row: spread them, so that no task unpacks many.
    tasks = int(shards.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return shards.repartition(tasks, "path").mapInPandas(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )
