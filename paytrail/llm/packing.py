"""Packs tokenised documents into sequences of a fixed length.

Groups of pieces are packed by best-fit decreasing. For each group a lower bound on
the number of sequences is taken from dual feasible functions; a group that meets its
bound is certified and done. The others hand the pieces of their unfilled sequences to
new, mixed groups of the same size, which are packed again for as long as that saves
sequences. What then remains above the bound is logged.
"""

from __future__ import annotations

import logging
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytrail.llm.encoding import shared_encoder

_log = logging.getLogger(__name__)

PIECE_SCHEMA = "piece int, start long, length long, ids_crc32 long"


def lower_bound(sizes: np.ndarray, capacity: int) -> int:
    """Fewest sequences that any packing of ``sizes`` can need."""
    return _bound_of_counts(np.bincount(sizes, minlength=capacity + 1), capacity)


def _bound_of_counts(count: np.ndarray, capacity: int) -> int:
    """The lower bound for ``count[s]`` pieces of every size ``s``.

    The best bound of two families of dual feasible functions: one ignores pieces under
    ``a`` and rounds those over ``capacity - a`` up, the other rounds to k-ths.
    """
    size = np.arange(capacity + 1)
    total = int(count @ size)
    best = -(-total // capacity)
    small, large = np.cumsum(count * size), np.cumsum(count[::-1])[::-1]
    for a in range(1, capacity // 2 + 1):
        middle = small[capacity - a] - small[a - 1]
        best = max(best, int(-(-middle // capacity) + large[capacity - a + 1]))
    for k in range(1, 101):
        scaled = size * (k + 1)
        value = np.where(scaled % capacity == 0, size * k, scaled // capacity * capacity)
        best = max(best, -(-int(count @ value) // (k * capacity)))
    return best


def best_fit_decreasing(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece; larger pieces are placed first."""
    number, offset = np.empty(len(sizes), np.int64), np.empty(len(sizes), np.int64)
    open_by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = made = 0  # bit r of rooms is set if a sequence has room r
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            chosen = open_by_room[room].pop()
            if not open_by_room[room]:
                rooms &= ~(1 << room)
        else:
            room, chosen = capacity, made
            made += 1
        number[i], offset[i] = chosen, capacity - room
        if room > size:
            open_by_room[room - size].append(chosen)
            rooms |= 1 << (room - size)
    return number, offset


def cut_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = 1024,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenise documents and cut the longer ones; one row per piece.

    Every piece of a cut document is full but perhaps the first. Null texts are empty
    and still have their end token.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = shared_encoder(tokenizer_file)
        for batch in batches:
            made = []
            for place, ids in enumerate(encoder.encode(batch["text"].tolist())):
                ids = np.append(ids, end_id).astype("<u4")
                ends = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
                start = 0
                for piece, end in enumerate(ends):
                    made.append((place, piece, start, end - start, zlib.crc32(ids[start:end])))
                    start = end
            names = ["place", "piece", "start", "length", "ids_crc32"]
            pieces = pd.DataFrame(made, columns=names)
            owner = batch["doc_id"].iloc[pieces.pop("place")].reset_index(drop=True)
            yield pieces.assign(doc_id=owner)

    return rows.mapInPandas(cut, f"doc_id {dict(rows.dtypes)['doc_id']}, {PIECE_SCHEMA}")


def pack_pieces(
    pieces: DataFrame, work_dir: str, capacity: int = 1024, group_size: int = 200_000
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every piece.

    ``pieces`` needs a ``length`` from 1 to ``capacity``; other columns are carried
    along, except the two added. Offsets leave no gap. Each round is written below
    ``work_dir``; ``group_size`` is about how many pieces one task packs.
    """
    spark = pieces.sparkSession
    pieces = pieces.drop("sequence_id", "offset")
    pieces.write.parquet(f"{work_dir}/pieces")
    pieces = spark.read.parquet(f"{work_dir}/pieces")
    columns = pieces.columns
    types = ", ".join(f"`{c}` {t}" for c, t in pieces.dtypes)
    # A full piece is a sequence of its own.
    done = pieces.where(F.col("length") >= capacity).select(
        *columns,
        (-1 - F.monotonically_increasing_id()).alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"),
    )
    rest = pieces.where(F.col("length") < capacity)
    left, step, needed, previous = rest.count(), 0, None, None
    while left:
        groups = -(-left // group_size)
        base = step << 56

        def pack(rows: pd.DataFrame) -> pd.DataFrame:
            group = int(rows.pop("packing_group").iloc[0])
            sizes = rows["length"].to_numpy(np.int64)
            number, offset = best_fit_decreasing(sizes, capacity)
            fill = np.bincount(number, sizes)
            certified = len(fill) <= lower_bound(sizes, capacity)
            return rows.assign(
                sequence_id=base + (group << 28) + number,
                offset=offset,
                unfilled=(fill[number] < capacity) & (not certified) & (groups > 1),
            )

        mixed = F.pmod(F.xxhash64(*columns, F.lit(step)), F.lit(groups)).cast("int")
        rest.withColumn("packing_group", mixed).groupBy("packing_group").applyInPandas(
            pack, f"{types}, sequence_id long, offset long, unfilled boolean"
        ).write.parquet(f"{work_dir}/{step}")
        packed = spark.read.parquet(f"{work_dir}/{step}")
        made = _sequences(packed)
        if needed is not None and made >= needed:  # nothing saved: the packing before stays
            done = done.union(previous)
            _log_gap(pieces, done, capacity)
            break
        done = done.union(packed.where("not unfilled").drop("unfilled"))
        previous = packed.where("unfilled").drop("unfilled")
        rest = previous.select(*columns)
        left, needed, step = rest.count(), _sequences(previous), step + 1
    return done


def _sequences(packed: DataFrame) -> int:
    """Number of sequences; each has one piece at its start."""
    return packed.where(F.col("offset") == 0).count()


def _log_gap(pieces: DataFrame, packed: DataFrame, capacity: int) -> None:
    count = np.zeros(capacity + 1, np.int64)
    for length, pieces_of_it in pieces.groupBy("length").count().collect():
        count[length] = pieces_of_it
    _log.warning(
        "packed into %d sequences; the lower bound is %d",
        _sequences(packed),
        _bound_of_counts(count, capacity),
    )
