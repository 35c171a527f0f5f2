"""Licence notices: phrases found with an Aho-Corasick automaton and tag expressions.

Texts are folded to lower-case words separated by single spaces, so one automaton
finds all phrases in a single pass. Where it meets a licence identifier tag, the
expression behind the tag (``MIT OR (GPL-2.0-only WITH ...)``) is put into postfix
order by the shunting-yard method and evaluated.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Notice phrases whose places are counted, with their labels.
NOTICES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Further phrases that only add a label.
OTHER_PHRASES = {
    "bsd license": "bsd",
    "cc by": "cc",
    "creative commons": "cc",
    "isc license": "isc",
    "lesser general public license": "lgpl",
    "mozilla public license": "mpl",
}
TAG_PHRASE = "spdx license identifier"
#: Families by the start of a licence identifier, and whether they allow any reuse.
FAMILIES = {
    "agpl": False,
    "apache": True,
    "bsd": True,
    "cc0": True,
    "cc": False,
    "gpl": False,
    "isc": True,
    "lgpl": False,
    "mit": True,
    "mpl": False,
}

_TAG = re.compile(r"spdx-license-identifier:[ \t]*([^\r\n]*)", re.IGNORECASE | re.ASCII)
_TOKEN = re.compile(r"[()]|[A-Za-z0-9.+:-]+")
_BINDING = {"or": 1, "and": 2, "with": 3}
_FOLD = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isdigit() or 97 <= c <= 122 else 32
    for c in range(256)
)


def postfix(expression: str) -> list[str] | None:
    """A licence expression's tokens in postfix order; None if it is malformed.

    Text after the last complete operand, such as the end of a comment, ends it.
    """
    output: list[str] = []
    waiting: list[str] = []
    operand_next = True
    for token in _TOKEN.findall(expression):
        word = token.lower()
        if word in _BINDING and not operand_next:
            while waiting and waiting[-1] != "(" and _BINDING[waiting[-1]] >= _BINDING[word]:
                output.append(waiting.pop())
            waiting.append(word)
            operand_next = True
        elif word == ")" and not operand_next and "(" in waiting:
            while (top := waiting.pop()) != "(":
                output.append(top)
        elif operand_next and word == "(":
            waiting.append(word)
        elif operand_next and word != ")" and word not in _BINDING:
            output.append(word)
            operand_next = False
        elif operand_next:
            return None
        else:
            break
    if operand_next or "(" in waiting:
        return None
    return output + waiting[::-1]


def evaluate(expression: str) -> tuple[set[str], bool] | None:
    """Licence families an expression names and whether it allows any reuse.

    ``or`` needs one side that does, ``and`` needs both; ``with`` keeps the licence on
    its left. Unknown identifiers count as not allowing it. None if malformed.
    """
    order = postfix(expression)
    if order is None:
        return None
    stack: list[tuple[set[str], bool]] = []
    for token in order:
        if token in _BINDING:
            right, left = stack.pop(), stack.pop()
            if token == "with":
                stack.append(left)
            else:
                free = left[1] or right[1] if token == "or" else left[1] and right[1]
                stack.append((left[0] | right[0], free))
        else:
            family = max((f for f in FAMILIES if token.startswith(f)), key=len, default=None)
            stack.append(({family} if family else set(), FAMILIES.get(family, False)))
    return stack[0]


def phrase_automaton() -> ahocorasick.Automaton:
    """All phrases between spaces, so that they match whole words only."""
    automaton = ahocorasick.Automaton()
    for phrase in [*NOTICES, *OTHER_PHRASES, TAG_PHRASE]:
        automaton.add_word(f" {phrase} ", phrase)
    automaton.make_automaton()
    return automaton


def scan_text(text: str | None, automaton: ahocorasick.Automaton) -> dict:
    """One document's words, notice places, labels, reuse verdict and score."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(_FOLD).split()
    folded = f" {b' '.join(words).decode('latin-1')} "
    base: set[str] = set()
    labels: set[str] = set()
    places, doubt, free = [], 1.0, []
    for end, phrase in automaton.iter(folded):
        if phrase in NOTICES:
            start = end - len(phrase) - 1
            places.append(folded.count(" ", 0, start + 1) - 1)
            base.add(NOTICES[phrase])
            doubt *= 0.3
        elif phrase in OTHER_PHRASES:
            labels.add(OTHER_PHRASES[phrase])
            doubt *= 0.5
        else:
            doubt *= 0.9
    if f" {TAG_PHRASE} " in folded:
        for tag in _TAG.finditer(text or ""):
            if value := evaluate(tag[1]):
                labels |= value[0]
                free.append(value[1])
                doubt *= 0.1
    labels |= base
    return {
        "n_words": len(words),
        "n_base": len(places),
        "first_word": min(places, default=None),
        "last_word": max(places, default=None),
        "base_labels": ",".join(sorted(base)),
        "labels": ",".join(sorted(labels)),
        "score": 1 - doubt,
        "reuse_allowed": all(free) if free else None,
    }


def scan_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licence findings of every document.

    Words are runs of digits, ASCII letters (in lower case) and other characters above
    ASCII. ``n_base`` counts every place of a notice phrase, ``first_word`` and
    ``last_word`` are the smallest and largest of them. ``labels`` adds those of further
    phrases and of tag expressions; ``reuse_allowed`` is null without a valid tag.
    ``score`` grows from 0 with the evidence. Null texts are empty; rows without an id
    and repeated rows are kept.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton = phrase_automaton()
        for batch in batches:
            found = pd.DataFrame([scan_text(t, automaton) for t in batch["text"]])
            if len(found):
                found = found.astype({"first_word": "Int64", "last_word": "Int64"})
                yield found.astype({"reuse_allowed": object}).assign(doc_id=batch["doc_id"])

    return rows.mapInPandas(
        scan,
        f"doc_id {dict(rows.dtypes)['doc_id']}, n_words long, n_base long, first_word long,"
        " last_word long, base_labels string, labels string, score double, reuse_allowed boolean",
    )
