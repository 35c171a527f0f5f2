"""Formats conversations as training text with a loss mask, and reads them back.

The standard format marks turns with control strings. Where a text contains one, a
backslash is put before it (and before any backslashes that precede it), which
``read_turns`` takes away again, so no text can forge a turn.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytrail.llm.templates import compile_template

CHAT_TEMPLATE = (
    "{% for turn in turns %}### {{ turn.role | escape }} ###\n"
    "{% if turn.role == 'assistant' %}{% generation %}{{ turn.text | escape }}{% endgeneration %}"
    "{% else %}{{ turn.text | escape }}{% endif %}\n</turn>\n{% endfor %}"
)
_CONTROL = re.compile(r"(\\*)(###|</turn>)")


def escape(value: object) -> str:
    """The text with every control string made harmless."""
    return _CONTROL.sub(r"\\\1\2", "" if value is None else str(value))


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return _CONTROL.sub(lambda m: m[1][1:] + m[2], text)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts of a conversation in the standard format."""
    marks = [m for m in _CONTROL.finditer(formatted) if not m[1]]
    turns = []
    for opened, named, closed in zip(marks[::3], marks[1::3], marks[2::3], strict=True):
        role = formatted[opened.end() + 1 : named.start() - 1]
        text = formatted[named.end() + 1 : closed.start() - 1]
        turns.append((unescape(role), unescape(text)))
    return turns


def format_conversations(
    turns: DataFrame,
    template: str = CHAT_TEMPLATE,
    id_col: str = "conv_id",
    order_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """One row per conversation: id, ``formatted`` and ``loss_spans``.

    Spans are [start, end) places in code points of what the template marks as
    generated. Turns come in order of ``order_col``; equal places are ordered by role
    and text, and repeated rows stay repeated. Null roles and texts are empty, and rows
    without an id form one conversation. A conversation is one training sample and
    must fit a row; its rows meet in one task only for that.
    """
    compile_template(template, {"escape": escape})  # a faulty template fails before any task runs
    grouped = (
        turns.select(
            F.col(id_col).alias("conv_id"),
            F.struct(
                F.col(order_col).alias("turn"),
                F.coalesce(F.col(role_col), F.lit("")).alias("role"),
                F.coalesce(F.col(text_col), F.lit("")).alias("text"),
            ).alias("row"),
        )
        .groupBy("conv_id")
        .agg(F.sort_array(F.collect_list("row")).alias("turns"))
        .select("conv_id", F.col("turns.role").alias("roles"), F.col("turns.text").alias("texts"))
    )

    def render(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        write = compile_template(template, {"escape": escape})
        for batch in batches:
            done = [
                write({"turns": [{"role": r, "text": t} for r, t in zip(roles, texts)]})
                for roles, texts in zip(batch["roles"], batch["texts"])
            ]
            yield pd.DataFrame(
                {
                    "conv_id": batch["conv_id"],
                    "formatted": [d[0] for d in done],
                    "loss_spans": [[list(s) for s in d[1]] for d in done],
                }
            )

    kind = dict(grouped.dtypes)["conv_id"]
    return grouped.mapInPandas(
        render, f"conv_id {kind}, formatted string, loss_spans array<array<int>>"
    )
