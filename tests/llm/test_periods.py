"""Periodic stretches against a search with every period, on made-up words."""

from __future__ import annotations

import random

from paytrail.llm.periods import find_periodic_text


def by_every_period(words: list[str]) -> list[tuple[int, int, int]]:
    """Compare the text with itself, moved by every period; keep the smallest of each stretch."""
    least: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        for end in range(period, len(words) + 1):
            if end == len(words) or words[end] != words[end - period]:
                if end - start >= max(6, 4 * period):
                    least.setdefault((start, end - start), period)
                start = end - period + 1
    return sorted((s, n, p) for (s, n), p in least.items())


def fold(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    gone = {i for s, n, p in runs for i in range(s + p, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def test_stretches_match_a_search_with_every_period(spark):
    rng = random.Random(12)
    texts: list[str | None] = [None, "", " \t\n", "one", "é " * 5, "é\v" * 6, "no break " * 7, "a b " * 3000]
    for _ in range(300):
        words = [rng.choice("abcdefg"[: rng.choice([1, 2, 3, 7])]) for _ in range(rng.randint(1, 90))]
        start, period = rng.randrange(len(words)), rng.randint(1, 9)
        if rng.random() < 0.6:
            words = words[:start] + [words[start + (i - start) % min(period, len(words) - start)]
                                     for i in range(start, len(words))]
        texts.append(rng.choice([" ", "\n", "  "]).join(words))
    rows = [(i % 250, t, i, "runs") for i, t in enumerate(texts)]  # ids repeat
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words int, runs string")
    got = find_periodic_text(docs).collect()
    expected = []
    for doc_id, text, *_ in rows:
        words = [w for w in (text or "").replace("\n", " ").replace("\t", " ").replace("\v", " ").split(" ") if w]
        runs = by_every_period(words) if len(words) < 5000 else [(0, 6000, 2)]
        expected.append((doc_id, len(words), runs, fold(words, runs)))
    assert sorted((r[0], r[1], [tuple(x) for x in r[2]], r[3]) for r in got) == sorted(expected)
    assert find_periodic_text(docs.limit(0)).count() == 0
