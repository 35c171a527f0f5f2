"""SimHash fingerprints and exact near-duplicate groups by vantage-point trees.

Equal fingerprints are merged first, so a group of copies costs one row however
large it is. A vantage-point tree fitted on a bounded sample then deals the
distinct fingerprints into shards by their Hamming distance from the vantage
points. A fingerprint near a boundary is also sent across it as a visitor, so
every close pair meets in some shard. Each shard finds its pairs with the same
triangle bound and returns links to one representative per local group, never all
pairs. The links are joined into components by repeated min-label contraction.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytrail.llm.components import connected_components

SEED = 42
LEAF = 512


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """64-bit SimHash of a text's word shingles; 0 for a text without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(islice(words, i, None) for i in range(shingle_words))))
    hashes = np.array([xxhash.xxh64_intdigest(s, SEED) for s in shingles], ">u8")
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 65536):
        bits = np.unpackbits(hashes[start : start + 65536].view(np.uint8)).reshape(-1, 64)
        ones += bits.sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def _distance(points: np.ndarray, center: np.uint64) -> np.ndarray:
    return np.bitwise_count(points ^ center).astype(np.int64)


def _split(points: np.ndarray, reach: int) -> tuple[np.uint64, int] | None:
    """A vantage point and radius that halve ``points`` with few near the boundary.

    None if no tried vantage point leaves at least an eighth on either side.
    """
    best = None
    for center in points[:: max(1, len(points) // 12)][:12]:
        count = np.bincount(_distance(points, center), minlength=65)
        inside = np.cumsum(count)
        for radius in range(64):
            small = min(inside[radius], len(points) - inside[radius])
            if small * 8 < len(points):
                continue
            crossing = count[max(0, radius - reach + 1) : radius + 1].sum()
            cost = (crossing + abs(len(points) / 2 - inside[radius]) / 4) / len(points)
            if best is None or cost < best[0]:
                best = cost, center, radius
    return best and best[1:]


def fit_tree(sample: np.ndarray, leaf_size: int, reach: int) -> list[tuple[int, int, int, int]]:
    """Vantage-point tree as rows (center, radius, inside child, outside child).

    Children below zero are shards, numbered -1, -2 and so on.
    """
    nodes: list[tuple[int, int, int, int]] = []
    shards = 0

    def grow(points: np.ndarray) -> int:
        nonlocal shards
        chosen = _split(points, reach) if len(points) > leaf_size else None
        if not chosen:
            shards += 1
            return -shards
        center, radius = chosen
        here = len(nodes)
        nodes.append((0, 0, 0, 0))
        near = _distance(points, center) <= radius
        nodes[here] = int(center), int(radius), grow(points[near]), grow(points[~near])
        return here

    grow(sample)
    return nodes


def route(points: np.ndarray, nodes: list, reach: int) -> Iterator[tuple[int, np.ndarray, bool]]:
    """Shard, the rows of ``points`` it gets, and whether they are visitors.

    Rows within ``reach`` inside a boundary also go outside it as visitors; since
    distances of a close pair differ by at most ``reach``, one of the two is always
    sent to the other.
    """
    todo = [(0 if nodes else -1, np.arange(len(points)), False)]
    while todo:
        node, rows, visiting = todo.pop()
        if not len(rows):
            continue
        if node < 0:
            yield -node - 1, rows, visiting
            continue
        center, radius, inside, outside = nodes[node]
        away = _distance(points[rows], np.uint64(center))
        if visiting:  # a visitor looks for partners on both sides
            todo.append((inside, rows[away <= radius + reach], True))
            todo.append((outside, rows[away > radius - reach], True))
        else:
            todo.append((inside, rows[away <= radius], False))
            todo.append((outside, rows[away > radius], False))
            todo.append((outside, rows[(away <= radius) & (away > radius - reach)], True))


def close_links(home: np.ndarray, visitors: np.ndarray, reach: int) -> np.ndarray:
    """Links (fingerprint, representative) that join all pairs within ``reach`` bits.

    Pairs among ``home`` and between ``visitors`` and ``home`` are found by a local
    vantage-point tree; the links are a spanning forest, at most one per point.
    """
    points = np.concatenate([home, visitors])
    parent = np.arange(len(points))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    todo = [(np.arange(len(home)), np.arange(len(home), len(points)))]
    while todo:
        own, guests = todo.pop()
        if not len(own):
            continue
        chosen = _split(points[own], reach) if len(own) > LEAF else None
        if chosen:
            center, radius = chosen
            away, far = _distance(points[own], center), _distance(points[guests], center)
            edge = own[(away <= radius) & (away > radius - reach)]
            todo.append((own[away <= radius], guests[far <= radius + reach]))
            todo.append((own[away > radius], np.append(guests[far > radius - reach], edge)))
            continue
        seekers = np.append(own, guests)
        step = max(1, 2_000_000 // len(own))
        for start in range(0, len(seekers), step):
            some = seekers[start : start + step]
            apart = np.bitwise_count(points[some][:, None] ^ points[own][None, :])
            left, right = np.nonzero(apart <= reach)
            for a, b in zip(some[left].tolist(), own[right].tolist()):
                if a != b and (ra := root(a)) != (rb := root(b)):
                    parent[max(ra, rb)] = min(ra, rb)
    roots = np.array([root(i) for i in range(len(points))], np.int64)
    linked = np.flatnonzero(points[roots] != points)
    return np.stack([points[linked], points[roots[linked]]], 1)


def near_duplicate_groups(
    docs: DataFrame,
    work_dir: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    max_bits: int = 2,
    sample_size: int = 50_000,
    shard_size: int = 4096,
) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` per document.

    Fingerprints link at ``max_bits`` or fewer differing bits; the component is the
    smallest id reachable over any number of links. Texts without words, null ones
    included, share fingerprint zero. Rows without an id are left out; repeated rows
    each come back. ``sample_size`` bounds the fingerprints that the routing tree is
    fitted on; all fingerprints are then searched exactly. Intermediate tables go to
    ``work_dir``, a folder all executors share.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).where(
        "doc_id is not null"
    )
    id_type = dict(rows.dtypes)["doc_id"]

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            prints = np.array([fingerprint(t, shingle_words) for t in batch["text"]], np.uint64)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "print": prints.view(np.int64)})

    rows.mapInPandas(sign, f"doc_id {id_type}, print long").write.parquet(f"{work_dir}/prints")
    prints = spark.read.parquet(f"{work_dir}/prints")
    prints.groupBy("print").agg(F.min("doc_id").alias("first_id")).write.parquet(
        f"{work_dir}/distinct"
    )
    distinct = spark.read.parquet(f"{work_dir}/distinct")
    total = distinct.count()
    sample = distinct.select("print").orderBy(F.xxhash64("print")).limit(sample_size).collect()
    points = np.array([r[0] for r in sample], np.int64).view(np.uint64)
    leaf = max(8, int(shard_size * len(points) / max(total, 1)))
    nodes = fit_tree(points, leaf, max_bits)

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = batch["print"].to_numpy()
            for shard, chosen, visiting in route(values.view(np.uint64), nodes, max_bits):
                yield pd.DataFrame({"shard": shard, "print": values[chosen], "guest": visiting})

    def link(batch: pd.DataFrame) -> pd.DataFrame:
        values, guest = batch["print"].to_numpy().view(np.uint64), batch["guest"].to_numpy()
        pairs = close_links(values[~guest], np.unique(values[guest]), max_bits).view(np.int64)
        return pd.DataFrame({"a": pairs[:, 0], "b": pairs[:, 1]})

    links = (
        distinct.select("print")
        .mapInPandas(deal, "shard int, print long, guest boolean")
        .groupBy("shard")
        .applyInPandas(link, "a long, b long")
    )
    labels = connected_components(links, f"{work_dir}/links")
    # The groups' smallest ids; fingerprints without a link are their own group.
    grouped = distinct.join(labels, distinct["print"] == labels["node"], "left").select(
        "print", "first_id", F.coalesce("component", "print").alias("component")
    )
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = grouped.where("component is not null").join(smallest, "component")
    return prints.join(named.select("print", "component_id"), "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )
