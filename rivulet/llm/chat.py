"""Conversations as training texts, with the span of every turn found from outside the template.

A chat template is a black box that renders a list of turns as one text. To find out
which part of the text belongs to a turn, each conversation is rendered turn by turn:
what a longer prefix adds to the output of the shorter one is the new turn's span, and
rendering the turn once more with a marker for its text shows where in the span that stands.
A template that changes earlier turns when a new one arrives (by dropping old reasoning,
for example) gives outputs that don't continue each other. Such conversations are marked
and have no spans, because no single mask would fit all of their turns.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turn = tuple[str, str]
Template = Callable[[list[Turn]], str]

ROLE_STARTS, ROLE_ENDS, TURN_ENDS = "[INST]", "[/INST]", "</s>"
CONTROLS = (ROLE_STARTS, ROLE_ENDS, TURN_ENDS)
# A private-use character that stands for a turn's text while its place is looked up.
MARKER = "\uf8ff"
_to_escape = re.compile("|".join(map(re.escape, ("\\", *CONTROLS))))
_turn = re.compile(rf"{re.escape(ROLE_STARTS)}(.*?){re.escape(ROLE_ENDS)}(.*?){re.escape(TURN_ENDS)}", re.DOTALL)


def escape(text: str) -> str:
    r"""Break up control strings with a backslash after their first character; ``\`` becomes ``\\``."""
    return _to_escape.sub(lambda m: m[0][0] + "\\" + m[0][1:], text)


def unescape(text: str) -> str:
    return re.sub(r"\\(\\?)", r"\1", text)


def render(turns: list[Turn]) -> str:
    """The default template: ``[INST]role[/INST]text</s>`` for each turn."""
    return "".join(f"{ROLE_STARTS}{escape(role)}{ROLE_ENDS}{escape(text)}{TURN_ENDS}" for role, text in turns)


def parse(formatted: str) -> list[Turn]:
    """The turns of a text that ``render`` made."""
    return [(unescape(role), unescape(text)) for role, text in _turn.findall(formatted)]


def locate_turns(turns: list[Turn], template: Template = render) -> tuple[str, list[tuple[int, int, int, int]] | None]:
    """The rendered conversation, and for each turn (start, end, text start, text end).

    The spans are None if the template rewrites earlier turns. A turn whose text the
    template leaves out has a text span from -1 to -1.
    """
    shown, spans = template([]), []
    for i, (role, text) in enumerate(turns):
        longer = template(turns[: i + 1])
        if not longer.startswith(shown):
            return template(turns), None
        marked = template([*turns[:i], (role, MARKER)])
        start = marked.rfind(MARKER)
        end = len(longer) - (len(marked) - start - 1) if start >= 0 else start
        spans.append((len(shown), len(longer), start, end))
        shown = longer
    return shown, spans


def format_conversations(
    turns: DataFrame,
    template: Template = render,
    learned_roles: tuple[str, ...] = ("assistant",),
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """One row per conversation: id, ``formatted``, ``loss_spans`` and ``rewrites_history``.

    ``loss_spans`` are the (start, end) code points of the texts that a model learns from.
    Rows go by turn, null first, then by role and text. Null roles and texts are empty ones; rows
    with a null id form a conversation of their own. Repeated turns all stay. Other columns
    are left behind. A conversation is one training text and therefore one row, which must
    fit into a task.
    """
    rows = F.struct(
        F.col(turn_col).alias("turn"), F.coalesce(role_col, F.lit("")).alias("role"), F.coalesce(text_col, F.lit("")).alias("text")
    )
    whole = turns.groupBy(F.col(id_col).alias("id")).agg(F.sort_array(F.collect_list(rows)).alias("turns"))

    def form(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for conversation, roles, texts in zip(batch["id"], batch["roles"], batch["texts"]):
                said = list(zip(roles, texts))
                formatted, spans = locate_turns(said, template)
                learned = [s[2:] for (role, _), s in zip(said, spans or []) if role in learned_roles and s[2] < s[3]]
                found.append((conversation, formatted, [list(s) for s in learned], spans is None))
            yield pd.DataFrame(found, columns=["id", "formatted", "loss_spans", "rewrites_history"], dtype=object)

    # Ids travel as text: pandas would round large numbers beside a null.
    return (
        whole.select(F.col("id").cast("string").alias("id"), F.col("turns.role").alias("roles"), F.col("turns.text").alias("texts"))
        .mapInPandas(form, "id string, formatted string, loss_spans array<array<int>>, rewrites_history boolean")
        .select(F.col("id").cast(turns.schema[id_col].dataType).alias(id_col), "formatted", "loss_spans", "rewrites_history")
    )

