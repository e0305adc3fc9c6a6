"""Repairing damaged conversations by the cheapest edits that give a legal order of roles.

A legal conversation is empty, or an optional system turn and then pairs of a user and an
assistant turn. Faulty rows are found first: blank ones, repeats of an earlier row, and texts that
break off. Edits keep a row, give it another role, delete it or insert an empty turn, each at
its price.

The edits come from a depth-first branch-and-bound search over the rows of a conversation. An
explicit stack holds the open prefixes. A prefix is dropped if its cost and the lower bound of
the rows after it don't beat the best whole repair so far, or if an earlier prefix reached the
same row and role as cheaply. Branches are taken in ASCII order of their edits, so a later
repair of equal cost is never the better one. An empty stack proves the repair optimal.

The search sees two letters per row and no texts, so a very long conversation takes little
memory. Faults, order and repaired turns are Spark's windows and joins.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.llm.common import stored

DELETE, INSERT, KEEP, REROLE = "DIKR"
PRICES = {DELETE: 4, INSERT: 3, KEEP: 0, REROLE: 3}
# Added for a row that breaks off and isn't deleted.
BROKEN_OFF = 3
BLANK, DUPLICATE, TRUNCATED, SOUND = "bdt-"
NAMES = {"u": "user", "a": "assistant"}
# Roles that may follow each last role; "" is the start. Repairs end at "" or after "a".
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
ENDS = ("", "a")
LEGAL_PAIRS = ("su", "ua", "au")
LAST_VISIBLE = r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z"


def branches(role: str | None, fault: str | None, last: str) -> list[tuple[str, int, str]]:
    """Possible next edits in ASCII order, as (edit, price, last role after it).

    ``role`` and ``fault`` are those of the next row, None after the last one.
    """
    found = []
    extra = BROKEN_OFF if fault == TRUNCATED else 0
    for follower in NEXT[last]:
        if follower in NAMES:
            found.append((INSERT, PRICES[INSERT], follower))
        if role is not None and fault not in (BLANK, DUPLICATE):
            if follower == role:
                found.append((KEEP, PRICES[KEEP] + extra, follower))
            elif follower in NAMES:
                found.append((REROLE, PRICES[REROLE] + extra, follower))
    if role is not None:
        found.append((DELETE, PRICES[DELETE], last))
    return sorted(found)


def lower_bounds(roles: str, faults: str) -> list[dict[str, int]]:
    """For each row and last role, the least that this and all later rows can cost."""
    bounds = [{last: 0 if last in ENDS else len(roles) * 10 + 10 for last in NEXT}]
    for i in range(len(roles), -1, -1):
        if i < len(roles):
            bounds.append({
                last: min(price + bounds[-1][then] for edit, price, then in branches(roles[i], faults[i], last) if edit != INSERT)
                for last in NEXT
            })
        # No repair inserts more than two turns in a row.
        for _ in range(2):
            bounds[-1] = {
                last: min([cost, *(PRICES[INSERT] + bounds[-1][then] for then in NEXT[last] if then in NAMES)])
                for last, cost in bounds[-1].items()
            }
    return bounds[::-1]


def cheapest_edits(roles: str, faults: str) -> tuple[int, str]:
    """Cost and edits of the cheapest repair; of equally cheap ones the edits that are least in ASCII.

    ``roles`` and ``faults`` have one letter per row. The edits fix the new roles too, as only
    a kept system row stands outside the alternation of user and assistant.
    """
    bounds = lower_bounds(roles, faults)
    best: tuple[int, str] | None = None
    reached: dict[tuple[int, str], int] = {}
    path: list[str] = []
    stack = [(0, 0, 0, "", "")]
    while stack:
        depth, cost, row, last, edit = stack.pop()
        if best and cost + bounds[row][last] >= best[0] or reached.get((row, last), cost + 1) <= cost:
            continue
        reached[row, last] = cost
        path[depth:] = [edit]
        if row == len(roles) and last in ENDS and (best is None or cost < best[0]):
            best = cost, "".join(path)
        role, fault = (roles[row], faults[row]) if row < len(roles) else (None, None)
        open_ = [
            (depth + 1, cost + price, row + (edit != INSERT), then, edit)
            for edit, price, then in branches(role, fault, last)
        ]
        # Only what can still lead to the bound is worth a dive; the rest waits below it.
        least = cost + bounds[row][last]
        tight = [b for b in open_ if b[1] + bounds[b[2]][b[3]] == least]
        stack += [b for b in open_ if b not in tight][::-1] + tight[::-1]
    return best


def repaired_roles(roles: str, edits: str) -> list[tuple[int | None, str | None]]:
    """(row, new role) of every turn after the edits; inserted turns have no row, kept ones no new role."""
    turns, row, last = [], 0, ""
    for edit in edits:
        if edit != INSERT:
            row += 1
        if edit != DELETE:
            last = roles[row - 1] if edit == KEEP else NEXT[last][-1]
            turns.append((None if edit == INSERT else row, None if edit == KEEP else NAMES[last]))
    return turns


def with_faults(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per turn: ``id, place, turn, role, text, initial, fault, illegal, new_turn``.

    ``place`` counts a conversation's rows from 1: by turn, null first, then by role and text.
    ``fault`` is the first that applies of blank, duplicate and truncated. ``illegal`` tells
    whether the role may not follow the one before, ``new_turn`` whether the turn's number is
    the first of its kind. Null roles and texts are empty.
    """
    rows = turns.select(
        F.col(id_col).alias("id"), F.col(turn_col).alias("turn"),
        F.coalesce(role_col, F.lit("")).alias("role"), F.coalesce(text_col, F.lit("")).alias("text"),
    ).withColumn("initial", F.when(F.col("role") == "", "-").otherwise(F.substring("role", 1, 1)))
    in_order = Window.partitionBy("id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    same = Window.partitionBy("id", "role", "text").orderBy("place")
    pair = F.concat(F.lag("initial").over(in_order), "initial")
    placed = rows.withColumns({
        "place": F.row_number().over(in_order),
        "illegal": F.coalesce(~pair.isin(*LEGAL_PAIRS), F.lit(False)),
        "new_turn": F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(in_order)),
    })
    last = F.regexp_extract("text", LAST_VISIBLE, 1)
    return placed.withColumn(
        "fault",
        F.when(last == "", BLANK).when(F.row_number().over(same) > 1, DUPLICATE)
        .when(~last.isin(".", "!", "?"), TRUNCATED).otherwise(SOUND),
    )


def plan_repairs(faulty: DataFrame) -> DataFrame:
    """One row per conversation with its faults, the repair's ``cost`` and its ``audit``, and the new ``turns``.

    ``faulty`` comes from :func:`with_faults`. ``gaps`` counts turn numbers missing between the
    first and the last one.
    """
    letters = F.sort_array(F.collect_list(F.struct("place", "initial", "fault")))
    counts = {name: F.count_if(F.col("fault") == letter) for name, letter in (("blank", BLANK), ("duplicate", DUPLICATE), ("truncated", TRUNCATED))}
    spread = F.max("turn") - F.min("turn") + 1 - F.count_if("new_turn")
    grouped = faulty.groupBy("id").agg(
        F.coalesce(spread, F.lit(0)).cast("long").alias("gaps"), *(n.alias(name) for name, n in counts.items()),
        F.count_if("illegal").alias("illegal"), letters.alias("letters"),
    )

    @F.pandas_udf("cost long, audit string, places array<int>, roles array<string>")
    def repair(initials: pd.Series, faults: pd.Series) -> pd.DataFrame:
        found = []
        for roles, states in zip(initials, faults):
            cost, edits = cheapest_edits(roles, states)
            new = repaired_roles(roles, edits)
            found.append((cost, edits, [place for place, _ in new], [role for _, role in new]))
        return pd.DataFrame(found, columns=["cost", "audit", "places", "roles"])

    def joined(name: str) -> Column:
        return F.array_join(f"letters.{name}", "")

    planned = grouped.withColumn("repair", repair(joined("initial"), joined("fault")))
    return planned.select(
        "id", "gaps", *counts, "illegal", "repair.cost", "repair.audit",
        F.arrays_zip(F.col("repair.places").alias("place"), F.col("repair.roles").alias("new_role")).alias("turns"),
    )


def repaired_turns(faulty: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns of all repaired conversations: ``id, position, role, text``, from position 0 on."""
    wanted = plans.select(F.col("id").alias("of"), F.posexplode("turns").alias("position", "new")).select("of", "position", "new.*")
    rows = faulty.select("id", F.col("place").alias("row"), "role", "text")
    found = wanted.join(rows, F.col("of").eqNullSafe(F.col("id")) & (F.col("place") == F.col("row")), "left")
    return found.select(
        F.col("of").alias("id"), "position", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )


def repair_conversations(turns: DataFrame, **columns: str) -> tuple[DataFrame, DataFrame]:
    """Plans and repaired turns of all conversations; see :func:`plan_repairs` and :func:`repaired_turns`.

    Rows with a null id form a conversation of their own. Turns without a number come first, and equal rows are
    repeats. An empty table gives no rows. Other columns are left behind.
    """
    faulty = stored(with_faults(turns, **columns), "faulty-turns")
    plans = stored(plan_repairs(faulty), "repair-plans")
    return plans, repaired_turns(faulty, plans)
