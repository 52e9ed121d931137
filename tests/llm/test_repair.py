"""Conversation repair against trying all edits, on made-up conversations."""

import random
import re
from itertools import product

from sheaf.llm import repair

ROLES = ["system", "user", "assistant", "tool", ""]
TEXTS = ["Yes.", "No!", "cut off", "", " \t", "Yes."]


def every_repair(turns):
    """The cheapest edits by trying all of them, up to the price of deleting every turn."""
    found = repair.faults(turns)
    best = (4 * len(turns), "D" * len(turns))

    def go(i, cost, audit, initials):
        nonlocal best
        if cost > best[0]:
            return
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", initials):
            best = min(best, (cost, audit))
        for role in "ua":
            go(i, cost + 3, audit + "I", initials + role)
        if i < len(turns):
            go(i + 1, cost + 4, audit + "D", initials)
            if found[i] in (None, "truncated"):
                extra = 3 if found[i] else 0
                if turns[i][0]:
                    go(i + 1, cost + extra, audit + "K", initials + turns[i][0][0])
                for role in "ua":
                    go(i + 1, cost + 3 + extra, audit + "R", initials + role)

    go(0, 0, "", "")
    return best


def test_cheapest_repair_equals_trying_all_edits():
    rng = random.Random(5)
    small = [list(zip(roles, ["Yes.", "No!", "cut off"])) for roles in product(ROLES, repeat=3)]
    mixed = [[(rng.choice(ROLES), rng.choice(TEXTS)) for _ in range(rng.randint(0, 4))] for _ in range(150)]
    for turns in small + mixed:
        found = repair.cheapest_repair([role[:1] for role, _ in turns], repair.faults(turns))
        assert found == every_repair(turns), turns
        left = "".join(role[0] for role, _ in repair.repaired(turns, found[1]))
        assert re.fullmatch("(s?(ua)+)?", left)


def test_long_conversation_is_searched_in_proportion():
    n = 60_000
    cost, audit = repair.cheapest_repair(["u", "u", "a", "s"] * (n // 4), [None, "truncated", None, "blank"] * (n // 4))
    assert len(audit) >= n and cost > 0


def test_odd_conversations(spark):
    rows = [
        (1, 0, "user", "Hi."), (1, 3, "assistant", "Hello."), (1, None, None, None),
        (2, 5, "assistant", None), (None, 1, "user", "Who?"), (None, 2, "assistant", "You."),
    ]
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, audit string")
    found = {r.conv_id: r for r in repair.repair_conversations(turns).collect()}
    assert (found[1].gaps, found[1].blank, found[1].illegal, found[1].cost, found[1].audit) == (2, 1, 1, 4, "DKK")
    assert (found[2].gaps, found[2].cost, found[2].audit, found[2].repaired) == (0, 4, "D", [])
    assert found[None].audit == "KK"
    more = turns.select("conv_id").unionByName(spark.createDataFrame([(7,)], "conv_id long"))
    digests = {r.conv_id: r for r in repair.repair_digests(turns, more).collect()}
    assert digests.keys() == {1, 2, 7, None}
    assert (digests[7].cost, digests[7].audit) == (0, "") and digests[7].repaired_sha256 == digests[2].repaired_sha256
    assert repair.repair_conversations(turns.limit(0)).count() == 0
