"""Removes text that repeats an earlier document, by sorted suffixes.

A byte goes if it lies in a string of ``LENGTH`` bytes that also starts in a document
with a smaller id. Sorting the suffixes at every byte would move each byte many times,
so suffixes are taken at anchors: every string of that length has one anchor, chosen by
its content alone, and neighbouring strings mostly share theirs.

1. Documents are put into packs of a few megabytes, written once.
2. Packs send the sorted hashes of their anchors; those found in one document only drop out.
3. For the others each pack sends its distinct suffixes as sorted, front-coded runs. A
   loser tree merges the runs; it never compares a prefix that is known to be equal.
   Equal prefixes are then neighbours, and the smallest id of each string is found.
4. Packs get back which of their strings an earlier document has, and drop those bytes.

What a pack sends grows with its distinct strings, however many documents share them.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard as zstd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytrail.llm.files import few_rows_per_batch

LENGTH = 50
ANCHOR = 16
PACK_BYTES = 4 * 1024 * 1024
BLOCK = 1 << 18
_SPAN = LENGTH - ANCHOR + 1
_PLACE_BITS = np.uint64(20)
_CODES = np.random.default_rng(3).integers(1, 2**63, 256, dtype=np.uint64)
_MIX = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]


def join_pack(ids: list[int], texts: list[bytes]) -> bytes:
    """A pack's documents as one compressed value."""
    sizes = np.array([len(t) for t in texts], "<i8")
    head = np.array([len(ids)], "<i8").tobytes() + np.array(ids, "<i8").tobytes()
    return zstd.ZstdCompressor(level=3).compress(head + sizes.tobytes() + b"".join(texts))


def split_pack(pack: bytes) -> tuple[np.ndarray, np.ndarray, bytes]:
    """Ids, end places and joined bytes of a pack's documents."""
    data = zstd.ZstdDecompressor().decompress(pack)
    count = int(np.frombuffer(data, "<i8", 1)[0])
    ids = np.frombuffer(data, "<i8", count, 8)
    sizes = np.frombuffer(data, "<i8", count, 8 + 8 * count)
    return ids, np.cumsum(sizes), data[8 + 16 * count :]


def anchored_runs(data: bytes, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Anchor place, first and last string start, and anchor hash of every run.

    A run is a stretch of neighbouring strings inside one document with one anchor:
    the place with the smallest hash among those where an anchor fits.
    """
    raw = np.frombuffer(data, np.uint8)
    found: list[tuple[np.ndarray, ...]] = []
    inside = np.ones(max(0, len(raw) - LENGTH + 1), bool)
    for back in range(1, LENGTH):
        cut = ends - back
        inside[cut[(cut >= 0) & (cut < len(inside))]] = False
    for begin in range(0, len(inside), BLOCK):
        codes = _CODES[raw[begin : begin + BLOCK + LENGTH - 1]]
        for level in range(4):
            step = 1 << level
            codes = codes[:-step] * (_MIX[level % 3] + np.uint64(2 * level)) + codes[step:]
        best = (codes * _MIX[0]) >> _PLACE_BITS << _PLACE_BITS
        best |= np.arange(len(best), dtype=np.uint64)
        for step in (1, 2, 4, 8, 16, _SPAN - 32):
            best = np.minimum(best[:-step], best[step:])
        anchor = (best & np.uint64((1 << 20) - 1)).astype(np.int64)
        held = inside[begin : begin + len(anchor)]
        new = np.concatenate(([True], (anchor[1:] != anchor[:-1]) | ~held[:-1])) & held
        first = np.flatnonzero(new)
        if len(first):
            stop = np.concatenate((new[1:] | ~held[1:], [True])) & held
            last = np.flatnonzero(stop)
            place = anchor[first]
            keys = (codes[place] ^ codes[place] >> np.uint64(29)) * _MIX[1]
            found.append((begin + place, begin + first, begin + last, keys))
    if not found:
        return (*(np.empty(0, np.int64) for _ in range(3)), np.empty(0, np.uint64))
    return tuple(np.concatenate(part) for part in zip(*found))


def _buckets(keys: np.ndarray, count: int) -> np.ndarray:
    return ((keys >> np.uint64(32)) * np.uint64(count) >> np.uint64(32)).astype(np.int64)


def _bucketed_keys(keys: np.ndarray, count: int) -> Iterator[tuple[int, slice]]:
    """Buckets of sorted keys with the part of the keys that each holds."""
    edges = np.searchsorted(_buckets(keys, count), np.arange(count + 1))
    for bucket in np.flatnonzero(np.diff(edges)).tolist():
        yield bucket, slice(int(edges[bucket]), int(edges[bucket + 1]))


def anchor_hashes(pack: int, content: bytes, count: int) -> Iterator[tuple]:
    """Per bucket, the pack's sorted distinct anchor hashes and which are in two documents."""
    _, ends, data = split_pack(content)
    place, _, _, keys = anchored_runs(data, ends)
    owner = np.searchsorted(ends, place, "right")
    order = np.lexsort((owner, keys))
    keys, owner = keys[order], owner[order]
    first = np.concatenate(([True], keys[1:] != keys[:-1]))[: len(keys)]
    other = np.flatnonzero(~first & np.concatenate(([False], owner[1:] != owner[:-1]))[: len(keys)])
    several = np.zeros(int(first.sum()), bool)
    several[(np.cumsum(first) - 1)[other]] = True
    keys = keys[first]
    for bucket, part in _bucketed_keys(keys, count):
        low = keys[part].astype(np.uint32)  # enough inside a bucket; a chance match costs only work
        yield bucket, pack, low.tobytes(), np.packbits(several[part]).tobytes()


def shared_hashes(rows: pd.DataFrame) -> pd.DataFrame:
    """For each pack of one bucket, which of its anchors occur in two documents or more."""
    keys = [np.frombuffer(k, np.uint32) for k in rows["hashes"]]
    several = [np.unpackbits(np.frombuffer(s, np.uint8), count=len(k)) for k, s in zip(keys, rows["several"])]
    everything = np.concatenate(keys)
    order = np.argsort(everything, kind="stable")
    ordered = everything[order]
    same = ordered[1:] == ordered[:-1]
    shared = np.concatenate(several).astype(bool)
    pair = np.concatenate((same, [False])) | np.concatenate(([False], same))
    shared[order[pair]] = True
    # What one pack knows to be shared holds for the others too: they have it twice by now.
    parts = np.split(shared, np.cumsum([len(k) for k in keys])[:-1])
    return pd.DataFrame(
        {
            "pack": rows["pack"],
            "bucket": rows["bucket"],
            "bits": [np.packbits(p).tobytes() for p in parts],
        }
    )


class Candidates:
    """The strings of a pack whose anchors other documents have, in a fixed order."""

    def __init__(self, content: bytes, count: int, bits: dict[int, bytes]) -> None:
        self.ids, self.ends, self.data = split_pack(content)
        place, first, last, keys = anchored_runs(self.data, self.ends)
        known, inverse = np.unique(keys, return_inverse=True)
        shared = np.zeros(len(known), bool)
        for bucket, part in _bucketed_keys(known, count):
            if bucket in bits:
                size = part.stop - part.start
                shared[part] = np.unpackbits(np.frombuffer(bits[bucket], np.uint8), count=size) > 0
        use = shared[inverse]
        self.place, self.first, self.last = place[use], first[use], last[use]
        self.doc = self.ids[np.searchsorted(self.ends, self.place, "right")]
        bucket_of = _buckets(keys[use], count).tolist()
        data = self.data
        # Distinct suffixes: from the anchor on, then what is before it read backwards.
        self.entry: list[tuple[int, bytes, bytes]] = [
            (bucket, data[p : b + LENGTH], data[a:p][::-1])
            for bucket, p, a, b in zip(
                bucket_of, self.place.tolist(), self.first.tolist(), self.last.tolist()
            )
        ]
        least: dict[tuple[int, bytes, bytes], int] = {}
        for entry, doc in zip(self.entry, self.doc.tolist()):
            if least.get(entry, doc) >= doc:
                least[entry] = doc
        self.least = least
        self.order = sorted(least)

    def runs(self) -> Iterator[tuple[int, bytes]]:
        """A front-coded run per bucket."""
        start = 0
        for i in range(1, len(self.order) + 1):
            if i == len(self.order) or self.order[i][0] != self.order[start][0]:
                part = self.order[start:i]
                yield part[0][0], front_code([(s, b, self.least[x]) for x in part for _, s, b in (x,)])
                start = i

    def removed(self, masks: dict[int, bytes]) -> np.ndarray:
        """For each byte of the pack, whether an earlier document has it.

        ``masks`` tells for every distinct string and distance before the anchor whether
        a smaller id than the pack's own smallest has it.
        """
        flat = np.concatenate([np.frombuffer(masks[b], "<u8") for b in sorted(masks)] or [np.empty(0, "<u8")])
        number = {entry: i for i, entry in enumerate(self.order)}
        mine = np.fromiter((number[e] for e in self.entry), np.int64, len(self.entry))
        least = np.fromiter((self.least[e] for e in self.order), np.int64, len(self.order))
        starts = np.zeros(len(self.data) + 1, np.int32)
        later = self.doc > least[mine] if len(mine) else np.empty(0, bool)
        np.add.at(starts, self.first[later], 1)
        np.add.at(starts, self.last[later] + 1, -1)
        gone = np.cumsum(starts) > 0
        mask = flat[mine[~later]] if len(mine) else np.empty(0, np.uint64)
        for back in range(_SPAN):
            hit = (mask >> np.uint64(back) & np.uint64(1)).astype(bool)
            gone[self.place[~later][hit] - back] = True
        cover = np.zeros(len(self.data) + LENGTH + 1, np.int32)
        at = np.flatnonzero(gone)
        cover[at] += 1
        cover[at + LENGTH] -= 1
        return np.cumsum(cover)[: len(self.data)] > 0


def front_code(entries: list[tuple[bytes, bytes, int]]) -> bytes:
    """Sorted (suffix, text before it, id) rows; suffixes lose what the last one had."""
    same, rest, parts = [], [], []
    last = b""
    for suffix, before, _ in entries:
        size = common_prefix(last, suffix, 0)
        same.append(size)
        rest.append((len(suffix) - size, len(before)))
        parts += (suffix[size:], before)
        last = suffix
    return zstd.ZstdCompressor(level=1).compress(
        np.array([len(entries)], "<i8").tobytes()
        + np.array([e[2] for e in entries], "<i8").tobytes()
        + bytes(same)
        + np.array(rest, np.uint8).tobytes()
        + b"".join(parts)
    )


def read_run(run: bytes) -> Iterator[tuple[int, bytes, bytes, int]]:
    """Common prefix with the row before, suffix, text before it and id."""
    data = zstd.ZstdDecompressor().decompress(run)
    count = int(np.frombuffer(data, "<i8", 1)[0])
    ids = np.frombuffer(data, "<i8", count, 8).tolist()
    place = 8 + 8 * count
    same, sizes = data[place : place + count], data[place + count : place + 3 * count]
    place += 3 * count
    last = b""
    for i in range(count):
        middle = place + sizes[2 * i]
        last = last[: same[i]] + data[place:middle]
        place = middle + sizes[2 * i + 1]
        yield same[i], last, data[middle:place], ids[i]


def common_prefix(a: bytes, b: bytes, known: int) -> int:
    """Length of the common prefix of two strings that agree on ``known`` bytes."""
    end = min(len(a), len(b))
    if a[known:end] == b[known:end]:
        return end
    while a[known] == b[known]:
        known += 1
    return known


def merge_runs(runs: list[bytes]) -> Iterator[tuple[int, bytes, bytes, int, int]]:
    """All rows in suffix order: common prefix with the row before, suffix, before, id, run.

    A loser tree over the runs. Every waiting row knows its common prefix with the last
    row given out: of two rows the one with the longer prefix comes first, and only equal
    prefixes are compared, from their end on.
    """
    streams = [read_run(r) for r in runs]
    heads = [next(s, None) for s in streams]
    count = len(heads)
    known = [0] * count
    losers = [-1] * count

    def play(node: int, winner: int) -> int:
        """Let a run's row climb from its leaf; returns the run that wins."""
        while node:
            rival = losers[node]
            if rival < 0:  # the first climb ends where no rival waits yet
                losers[node] = winner
                return -1
            row, other = heads[winner], heads[rival]
            if row is None or (other is not None and known[rival] > known[winner]):
                losers[node], winner = winner, rival
            elif other is not None and known[rival] == known[winner]:
                size = common_prefix(row[1], other[1], known[winner])
                if other[1][size : size + 1] < row[1][size : size + 1]:
                    losers[node], winner = winner, rival
                known[losers[node]] = size
            node >>= 1
        return winner

    winner = -1
    for i in range(count):
        winner = max(winner, play((i + count) >> 1, i)) if count > 1 else 0
    while winner >= 0 and (row := heads[winner]) is not None:
        yield known[winner], row[1], row[2], row[3], winner
        heads[winner] = following = next(streams[winner], None)
        known[winner] = following[0] if following else 0
        if count > 1:
            winner = play((winner + count) >> 1, winner)


def earlier_strings(runs: list[bytes]) -> list[np.ndarray]:
    """For every row of every run, the strings around its anchor that a smaller id has.

    Bit j of a row's mask stands for the string that starts j bytes before the anchor.
    """
    # Column by column, as the rows themselves would take many times their size.
    sames, sizes, widths, docs, origins = (array(kind) for kind in "BBBqi")
    texts = bytearray()
    for known, suffix, text, doc_id, origin in merge_runs(runs):
        sames.append(known)
        sizes.append(len(suffix))
        widths.append(len(text))
        docs.append(doc_id)
        origins.append(origin)
        texts += text.ljust(_SPAN, b"\0")
    same, size, width = (np.array(column, np.int16) for column in (sames, sizes, widths))
    doc, run = np.array(docs, np.int64), np.array(origins, np.int64)
    before = np.frombuffer(texts, np.uint8)
    before = before.reshape(-1, _SPAN)
    mask = np.zeros(len(doc), np.uint64)
    # Rows alone with their anchor have nothing to compare.
    near = np.append(same[1:], 0) >= ANCHOR
    use = np.flatnonzero(near | (same >= ANCHOR))
    left = np.zeros(len(doc), np.int64)  # equal for equal text before the anchor
    for back in range(_SPAN):
        if back:
            use = use[width[use] >= back]
            pairs = left[use] * 256 + before[use, back - 1]
            left[use] = np.unique(pairs, return_inverse=True)[1]
        fits = use[size[use] >= LENGTH - back]
        if not len(fits):
            continue
        group = np.cumsum(same < LENGTH - back)[fits] * (len(doc) + 1) + left[fits]
        groups, inverse = np.unique(group, return_inverse=True)
        least = np.full(len(groups), np.iinfo(np.int64).max)
        np.minimum.at(least, inverse, doc[fits])
        mask[fits[least[inverse] < doc[fits]]] |= np.uint64(1 << back)
    # The merge is stable within a run, so its rows are in their first order.
    order = np.argsort(run, kind="stable")
    return np.split(mask[order], np.cumsum(np.bincount(run, minlength=len(runs)))[:-1])


def remove_repeats(
    docs: DataFrame,
    work_dir: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    with_text: bool = True,
) -> DataFrame:
    """What is left of every document after removing text of earlier ones.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept_sha256`` (of the
    remaining bytes) and, if asked, ``kept_text``, in which a character is kept if any of
    its bytes is. Texts are compared as UTF-8 and judged as they came in. Null texts are empty;
    rows without an id are left out; rows with equal ids count as one document and each
    comes back. Tables go to ``work_dir``, a folder all executors share.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = TaskContext.get().partitionId() << 32
        ids: list[int] = []
        texts: list[bytes] = []
        size = 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids.append(int(doc_id))
                texts.append((text or "").encode("utf-8", "surrogatepass"))
                size += len(texts[-1])
                if size >= PACK_BYTES:
                    yield pd.DataFrame({"pack": [number], "content": [join_pack(ids, texts)], "size": size})
                    ids, texts, size, number = [], [], 0, number + 1
        if ids:
            yield pd.DataFrame({"pack": [number], "content": [join_pack(ids, texts)], "size": size})

    with few_rows_per_batch(spark):
        rows.where("doc_id is not null").mapInPandas(
            pack, "pack long, content binary, size long"
        ).write.parquet(f"{work_dir}/packs")
        packs = spark.read.parquet(f"{work_dir}/packs")
        total = packs.agg(F.sum("size")).first()[0] or 0
        count = max(int(spark.conf.get("spark.sql.shuffle.partitions")), total >> 26)

        def hashes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            names = ["bucket", "pack", "hashes", "several"]
            for batch in batches:
                for number, content in zip(batch["pack"], batch["content"]):
                    yield pd.DataFrame(anchor_hashes(number, content, count), columns=names)

        packs.select("pack", "content").mapInPandas(
            hashes, "bucket long, pack long, hashes binary, several binary"
        ).groupBy("bucket").applyInPandas(
            shared_hashes, "pack long, bucket long, bits binary"
        ).groupBy("pack").agg(
            F.collect_list("bucket").alias("buckets"), F.collect_list("bits").alias("bits")
        ).write.parquet(f"{work_dir}/shared")
        shared = spark.read.parquet(f"{work_dir}/shared")
        packs = packs.select("pack", "content").join(shared, "pack", "left")

        def candidates(row) -> Candidates:
            known = dict(zip(row.buckets, row.bits)) if row.buckets is not None else {}
            return Candidates(row.content, count, known)

        def suffix_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for row in batch.itertuples():
                    runs = list(candidates(row).runs())
                    yield pd.DataFrame(runs, columns=["bucket", "run"]).assign(pack=row.pack)

        def merge(runs: pd.DataFrame) -> pd.DataFrame:
            masks = [m.astype("<u8").tobytes() for m in earlier_strings(runs["run"].tolist())]
            return pd.DataFrame({"pack": runs["pack"], "bucket": runs["bucket"], "masks": masks})

        packs.mapInPandas(suffix_runs, "bucket long, run binary, pack long").groupBy(
            "bucket"
        ).applyInPandas(merge, "pack long, bucket long, masks binary").groupBy("pack").agg(
            F.collect_list("bucket").alias("mask_buckets"), F.collect_list("masks").alias("masks")
        ).write.parquet(f"{work_dir}/earlier")
        earlier = spark.read.parquet(f"{work_dir}/earlier")

        def clean(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for row in batch.itertuples():
                    found = candidates(row)
                    masks = dict(zip(row.mask_buckets, row.masks)) if row.masks is not None else {}
                    yield pd.DataFrame(cut_pack(found, found.removed(masks), with_text))

        packs.join(earlier, "pack", "left").mapInPandas(
            clean,
            "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
            + ", kept_text string" * with_text,
        ).write.parquet(f"{work_dir}/kept")
    return spark.read.parquet(f"{work_dir}/kept")


def cut_pack(pack: Candidates, removed: np.ndarray, with_text: bool) -> Iterator[dict]:
    """The result row of every document of a pack."""
    data = np.frombuffer(pack.data, np.uint8)
    start = 0
    for doc_id, end in zip(pack.ids.tolist(), pack.ends.tolist()):
        gone, text = removed[start:end], data[start:end]
        kept = text[~gone].tobytes()
        whole = kept
        if with_text and gone.any():
            lead = np.flatnonzero((text & 0xC0) != 0x80)  # first bytes of characters
            stays = np.maximum.reduceat(~gone, lead)
            whole = text[np.repeat(stays, np.diff(np.append(lead, len(text))))].tobytes()
        yield {
            "doc_id": doc_id,
            "n_bytes": end - start,
            "n_removed": int(gone.sum()),
            "n_spans": int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum()),
            "kept_sha256": hashlib.sha256(kept).hexdigest(),
        } | ({"kept_text": whole.decode("utf-8", "replace")} if with_text else {})
        start = end
