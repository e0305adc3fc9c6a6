"""Repairs against a search through all edits, and faults found in made-up conversations."""

import heapq
import itertools
import re

import pytest

from rivulet.llm import repair as rp


def by_exhaustion(roles, faults):
    """All edits in order of cost and spelling, without any bound."""
    queue = [(0, "", 0, "")]
    while True:
        cost, edits, row, out = heapq.heappop(queue)
        if row == len(roles) and re.fullmatch("(s?(ua)+)?", out):
            return cost, edits
        if not re.fullmatch("s?(ua)*u?", out):
            continue
        for role in "ua":
            heapq.heappush(queue, (cost + 3, edits + "I", row, out + role))
        if row < len(roles):
            heapq.heappush(queue, (cost + 4, edits + "D", row + 1, out))
            if faults[row] not in "bd":
                extra = 3 if faults[row] == "t" else 0
                heapq.heappush(queue, (cost + extra, edits + "K", row + 1, out + roles[row]))
                for role in "ua":
                    heapq.heappush(queue, (cost + extra + 3, edits + "R", row + 1, out + role))


@pytest.mark.parametrize("rows", range(5))
def test_cheapest_edits_match_exhaustive_search(rows):
    for roles in itertools.product("sua-", repeat=rows):
        for faults in itertools.product("-bt" if rows < 4 else "-b", repeat=rows):
            roles_, faults_ = "".join(roles), "".join(faults)
            assert rp.cheapest_edits(roles_, faults_) == by_exhaustion(roles_, faults_), (roles_, faults_)


def test_long_conversation():
    cost, edits = rp.cheapest_edits("s" + "uaau" * 50_000, "-" * 200_001)
    assert len(edits) >= 200_001 and cost == 3 * 100_000


def test_conversations(spark):
    # Made-up turns: (conversation, turn, role, text).
    rows = [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Yes!"), (1, 5, "user", "no end"), (1, 6, "assistant", " \t"),
        (2, None, None, None), (2, 2, "user", "a."), (2, 2, "user", "a."), (2, 3, "assistant", "b.\n"),
        (None, 1, "system", "s."), (2**53 + 1, 0, "assistant", "x?"),
    ]
    turns = spark.createDataFrame([(*r, 0) for r in rows], "conv_id long, turn long, role string, text string, id int")
    plans, repaired = rp.repair_conversations(turns)
    got = {r.id: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for r in plans.collect()}
    assert got == {
        1: (3, 1, 0, 1, 0, 8, "KKDD"), 2: (0, 1, 1, 0, 2, 8, "DKDK"),
        None: (0, 0, 0, 0, 0, 4, "D"), 2**53 + 1: (0, 0, 0, 0, 0, 3, "IK"),
    }
    assert sorted((r.id, r.position, r.role, r.text) for r in repaired.collect()) == [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Yes!"), (2, 0, "user", "a."), (2, 1, "assistant", "b.\n"),
        (2**53 + 1, 0, "user", ""), (2**53 + 1, 1, "assistant", "x?"),
    ]


def test_empty_table(spark):
    plans, repaired = rp.repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert plans.collect() == [] and repaired.collect() == []
