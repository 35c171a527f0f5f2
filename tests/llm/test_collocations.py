"""Phrases against counting every one of them, on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from paytrail.llm.collocations import mine_phrases
from paytrail.session import new_run_dir

A_TO_Z = {c: c + 32 for c in range(65, 91)}


def count_all(rows: list[tuple], min_count: int, top: int) -> list[tuple]:
    """Count all phrases, then score, drop and rank them as they stand."""
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\n-\r]", (text or "").translate(A_TO_Z)):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang] += len(words)
            for size in range(1, 5):
                counts[lang].update(zip(*(words[k:] for k in range(size))))
    result = []
    for lang, f in counts.items():
        phrases = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        inside = Counter()
        for p, a in phrases.items():
            for size in range(2, len(p)):
                for k in range(len(p) - size + 1):
                    inside[p[k : k + size]] = max(inside[p[k : k + size]], a)
        scored = []
        for p, a in phrases.items():
            if not inside[p] or 100 * inside[p] < 80 * a:
                score, k = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        result += [(lang, n, p.decode(), -a, left, right, totals[lang], -s)
                   for n, (s, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return result


def check(spark, rows, min_count, top):
    docs = spark.createDataFrame([(t, g, 1) for g, t in rows], "text string, lang string, n int")
    got = mine_phrases(docs, new_run_dir(spark, "test_phrases"), min_count, top).collect()
    assert sorted(map(tuple, got)) == sorted(count_all(rows, min_count, top))
    return got


def test_phrases_match_counting_them_all(spark):
    rng = random.Random(13)
    vocabulary = ["New", "york", "É", "é", "a", "b", "c", "d e", "f-g", "_", "über", "new"]
    passage = " ".join(rng.choice(vocabulary) for _ in range(90))
    rows = [(None, None), ("en", ""), ("en", "...\n"), ("fr", "a"), ("en", "a " * 5000), ("", "b a b a b a b a")]
    for _ in range(250):
        words = [rng.choice(vocabulary) + rng.choice(["", "", "", "", ".", "\n", ", ", "\t", "!?"])
                 for _ in range(rng.randint(1, 120))]
        text = " ".join(words)
        rows.append((rng.choice(["en", "en", "de", None]), text + " " + passage if rng.random() < 0.4 else text))
    rows += [rows[-1]] * 40
    got = check(spark, rows, 8, 2000)
    assert {len(r["phrase"].split(" ")) for r in got} == {2, 3, 4}
    check(spark, rows, 30, 5)


def test_no_phrases(spark):
    assert check(spark, [("en", "one two"), ("en", None)], 2, 10) == []
    docs = spark.createDataFrame([], "text string, lang string")
    assert mine_phrases(docs, new_run_dir(spark, "test_phrases")).count() == 0
