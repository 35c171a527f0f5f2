"""Finds stretches of words that repeat with a fixed period, and folds them.

A stretch with period q starts at some word s; the words from s on then agree with those
from s + q on until the stretch ends, and no further to either side. So it is a pair of
equal strings that cannot be extended, q words apart, and all such pairs come from the
tree of common prefixes:

1. Only places whose next ``SEED`` words stand elsewhere in the document matter. They are
   sorted as suffixes by doubling the compared length, in one go for many documents.
2. The intervals of suffixes with a common prefix form a tree, walked from its leaves up.
   Every node lists its places in order, each in the class of the word to its left.
3. Where two lists meet, their prefix cannot be extended to the right. Neighbours of
   different classes cannot be extended to the left either. If they are close enough for
   their common prefix, they are a stretch: nothing needs to be extended.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, compress, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 6
MIN_REPEATS = 4
SEED = 5  # shortest pair that a stretch of 6 words or more with 4 repeats can have
WORDS_AT_ONCE = 400_000
_FACTOR = np.uint64(0x9E3779B97F4A7C15)

Run = tuple[int, int, int]  # start, length, period


def _either(same: np.ndarray) -> np.ndarray:
    """Which rows equal the one before or after, from a flag per pair of neighbours."""
    return np.concatenate(([False], same)) | np.concatenate((same, [False]))


def sorted_suffixes(words: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places whose next ``SEED`` words repeat in their document, in suffix order.

    The second array has each place's common prefix with the one before it, 0 where the
    first ``SEED`` words differ. ``words`` are word numbers, ``owner`` their documents.
    """
    size = len(words)
    fits = max(0, size - SEED + 1)
    codes = owner[:fits].astype(np.uint64)
    for k in range(SEED):
        codes = (codes ^ (codes >> np.uint64(29))) * _FACTOR + words[k : k + fits].astype(np.uint64)
    order = np.argsort(codes, kind="stable")
    order = order[owner[order] == owner[order + SEED - 1]]
    if not len(order):
        return order, order
    same = codes[order[1:]] == codes[order[:-1]]
    order = order[_either(same)]
    if not len(order):
        return order, order

    # Their order, by the words themselves, needs the places that follow them too.
    after = order + SEED
    order = np.union1d(order, after[after < size])
    keys = []
    for k in range(SEED):
        at = np.minimum(order + k, size - 1)
        keys.append(np.where((order + k < size) & (owner[at] == owner[order]), words[at], -1))
    by_words = np.lexsort((*reversed(keys), owner[order]))
    order = order[by_words]
    same = owner[order[1:]] == owner[order[:-1]]
    for key in keys:
        same &= key[by_words[1:]] == key[by_words[:-1]]

    # A place's rank is the number of the first place with the same words.
    rank = np.arange(size, 2 * size)
    first = np.concatenate(([True], ~same))
    rank[order] = np.maximum.accumulate(np.where(first, np.arange(len(order)), 0))
    places = active = order[_either(same)]
    levels, length = [rank], SEED
    while len(active):
        after = active + length
        inside = after < size
        inside[inside] = owner[after[inside]] == owner[active[inside]]
        follows = np.full(len(active), -1)
        follows[inside] = rank[after[inside]]
        by_rank = np.lexsort((follows, rank[active]))
        active, follows = active[by_rank], follows[by_rank]
        group = rank[active]
        new_group = np.concatenate(([True], group[1:] != group[:-1]))
        first = new_group | np.concatenate(([True], follows[1:] != follows[:-1]))
        number = np.arange(len(active))
        in_group = number - np.maximum.accumulate(np.where(new_group, number, 0))
        rank = rank.copy()
        rank[active] = group + np.maximum.accumulate(np.where(first, number, 0)) - number + in_group
        active = active[_either(~first[1:])]
        levels.append(rank)
        length *= 2

    if not len(places):
        return places, places
    places = places[np.argsort(rank[places])]
    a, b = places[:-1], places[1:]
    shared = np.zeros(len(a), np.int64)
    for level in reversed(levels):
        x, y = np.minimum(a + shared, size - 1), np.minimum(b + shared, size - 1)
        shared[(level[x] == level[y]) & (x != y)] += length
        length //= 2
    longer = np.flatnonzero(shared)
    for _ in range(SEED - 1):
        x, y = a[longer] + shared[longer], b[longer] + shared[longer]
        inside = np.maximum(x, y) < size
        longer, x, y = longer[inside], x[inside], y[inside]
        same = (owner[x] == owner[a[longer]]) & (owner[y] == owner[b[longer]]) & (words[x] == words[y])
        longer = longer[same]
        shared[longer] += 1
    return places, np.concatenate(([0], shared))


def _join(a: list[int], b: list[int], prefix: int, left: np.ndarray, found: list[Run]) -> list[int]:
    """Put the places of two children together; note neighbours that are a stretch."""
    small, large = (a, b) if len(a) < len(b) else (b, a)
    reach = prefix // (MIN_REPEATS - 1)
    for k, place in enumerate(small):
        at = bisect_left(large, place)
        if at:
            other = large[at - 1]
            if place - other <= reach and (not k or small[k - 1] < other):
                if left[place] != left[other] and place - other + prefix >= MIN_WORDS:
                    found.append((other, place - other + prefix, place - other))
        if at < len(large):
            other = large[at]
            if other - place <= reach and (k + 1 == len(small) or small[k + 1] > other):
                if left[place] != left[other] and other - place + prefix >= MIN_WORDS:
                    found.append((place, other - place + prefix, other - place))
    if len(small) == 1:
        insort(large, small[0])
    else:
        large += small
        large.sort()
    return large


def _tree_runs(places: list[int], shared: list[int], left: np.ndarray, found: list[Run]) -> None:
    """Walk the prefix tree of suffixes that start alike, from the leaves up."""
    prefixes: list[int] = []
    nodes: list[list[int]] = []
    child = [places[0]]
    for place, prefix in zip(places[1:], shared[1:]):
        while prefixes and prefixes[-1] > prefix:
            child = _join(nodes.pop(), child, prefixes.pop(), left, found)
        if prefixes and prefixes[-1] == prefix:
            nodes[-1] = _join(nodes[-1], child, prefix, left, found)
        else:
            prefixes.append(prefix)
            nodes.append(child)
        child = [place]
    while prefixes:
        child = _join(nodes.pop(), child, prefixes.pop(), left, found)


def periodic_runs(documents: list[list[bytes]]) -> list[list[Run]]:
    """Start, length and period of every periodic stretch of each document's words.

    The period is the smallest one; stretches have ``MIN_WORDS`` words and
    ``MIN_REPEATS`` periods or more. They come in order of start, then period.
    """
    numbers: defaultdict[bytes, int] = defaultdict(count().__next__)
    sizes = [len(words) for words in documents]
    starts = np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))
    words = np.fromiter(map(numbers.__getitem__, chain.from_iterable(documents)), np.int64, int(starts[-1]))
    owner = np.repeat(np.arange(len(documents)), sizes)
    places, shared = sorted_suffixes(words, owner)
    found: list[Run] = []
    if len(places):
        left = np.concatenate(([-1], words[:-1]))
        left[starts[:-1][np.array(sizes) > 0]] = -1
        heads = np.flatnonzero(shared == 0)
        # A tree whose longest prefix is too short for its closest places has no stretch.
        by_place = places[np.lexsort((places, np.cumsum(shared == 0)))]
        gaps = np.diff(by_place, prepend=0)
        gaps[heads] = np.iinfo(np.int64).max
        close = np.minimum.reduceat(gaps, heads) <= np.maximum.reduceat(shared, heads) // (MIN_REPEATS - 1)
        ends = np.append(heads[1:], len(places))
        for a, b in zip(heads[close].tolist(), ends[close].tolist()):
            _tree_runs(places[a:b].tolist(), shared[a:b].tolist(), left, found)
    runs: list[list[Run]] = [[] for _ in documents]
    for start, length, period in sorted(found, key=lambda r: (r[0], r[2])):
        doc = int(owner[start])
        runs[doc].append((start - int(starts[doc]), length, period))
    return runs


def folded(words: list[bytes], runs: list[Run]) -> bytes:
    """The words without the repeats of any stretch after its first period."""
    if runs:
        kept = bytearray(b"\1") * len(words)
        for start, length, period in runs:
            kept[start + period : start + length] = bytes(length - period)
        words = compress(words, kept)
    return b" ".join(words)


def find_periodic_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_words``, ``runs`` and ``folded_text`` of every document.

    Words are separated by ASCII white space and compared as they stand. ``runs`` lists
    start (word number from 0), length and period; ``folded_text`` has every run's first
    period only, words joined by single spaces. Null and empty texts have no words; each
    row is judged by itself, so repeated ids, ties and other columns do not matter.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    run_type = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))

    def results(ids: pa.Array, documents: list[list[bytes]]) -> pa.RecordBatch:
        runs = periodic_runs(documents)
        texts = [folded(words, found).decode("utf-8") for words, found in zip(documents, runs)]
        named = [[{"start": s, "length": n, "period": p} for s, n, p in found] for found in runs]
        return pa.RecordBatch.from_arrays(
            [ids, pa.array(map(len, documents), pa.int64()), pa.array(named, run_type), pa.array(texts, pa.string())],
            ["doc_id", "n_words", "runs", "folded_text"],
        )

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column(0), batch.column(1)
            documents, begin, size = [], 0, 0
            for number, text in enumerate(texts, 1):
                documents.append((text.as_py() or "").encode("utf-8").split())
                size += len(documents[-1])
                if size >= WORDS_AT_ONCE:
                    yield results(ids.slice(begin, number - begin), documents)
                    documents, begin, size = [], number, 0
            if documents:
                yield results(ids.slice(begin), documents)

    return rows.mapInArrow(
        find,
        f"doc_id {dict(rows.dtypes)['doc_id']}, n_words long,"
        " runs array<struct<start: long, length: long, period: long>>, folded_text string",
    )
