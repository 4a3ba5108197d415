"""Repair of conversations, against a search over all edits."""

import random
import re

from ridewell.llm.turn_repair import cheapest_edits, repair_turns


def searched(turns):
    """Cheapest cost and first letters by trying all edits; turns are (must go, initial, cut short)."""
    sound = re.compile("(s?(ua)+)?")
    prefix = re.compile("s?(ua)*u?")
    ways = {"": (0, "")}
    for must_go, initial, short in [*turns, (None, None, None)]:
        for _ in range(3):
            for roles, (cost, letters) in list(ways.items()):
                for new in "ua":
                    if prefix.fullmatch(roles + new):
                        ways[roles + new] = min(ways.get(roles + new, (99, "")), (cost + 3, letters + "I"))
        if must_go is None:
            break
        after = {}
        for roles, (cost, letters) in ways.items():
            options = [(roles, 4, "D")]
            if not must_go:
                options += [(roles + initial, 3 * short, "K"), (roles + "u", 3 + 3 * short, "R"), (roles + "a", 3 + 3 * short, "R")]
            for left, more, letter in options:
                if prefix.fullmatch(left):
                    after[left] = min(after.get(left, (99, "")), (cost + more, letters + letter))
        ways = after
    return min(way for roles, way in ways.items() if sound.fullmatch(roles))


def kind(must_go, initial, short):
    return 0 if must_go else 1 + 2 * "xsua".index(initial) + short


def test_edits_are_the_cheapest_and_first():
    rng = random.Random(5)
    for n in range(7):
        for _ in range(150):
            turns = [(rng.random() < 0.2, rng.choice("suaxua"), rng.random() < 0.3) for _ in range(n)]
            cost, letters, _ = cheapest_edits([kind(*turn) for turn in turns])
            assert (cost, letters) == searched(turns), turns


def test_conversations(spark):
    # Made-up turns.
    rows = [
        (1, 0, "user", "Hello?"), (1, 1, "assistant", "Yes."), (1, 4, "assistant", "Yes."), (1, 5, None, "Go on"), (1, 5, "tool", " \t"),
        (2, 0, "assistant", "First."), (3, None, None, None), (3, None, "user", None), (4, 0, "system", "Be kind!"), (4, 0, "system", "Be kind!"),
        (None, 2, "user", "Who?"), (None, 3, "assistant", "I."),
    ] + [(5, i, ["user", "assistant"][i % 2], f"{i}.") for i in range(3001)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "turn AS repaired")
    got = {r.conv_id: r for r in repair_turns(turns).collect()}
    assert (got[1].gaps, got[1].blank, got[1].duplicate, got[1].truncated) == (2, 1, 1, 1)
    assert (got[1].cost, got[1].audit) == (12, "KKDDD") and [tuple(t) for t in got[1].repaired] == [("user", "Hello?"), ("assistant", "Yes.")]
    assert (got[2].cost, got[2].audit) == (3, "IK") and [tuple(t) for t in got[2].repaired] == [("user", ""), ("assistant", "First.")]
    assert (got[3].gaps, got[3].blank, got[3].audit, got[3].repaired) == (0, 2, "DD", [])
    assert (got[4].duplicate, got[4].illegal, got[4].cost, got[4].audit) == (1, 1, 8, "DD")
    assert (got[None].cost, got[None].audit) == (0, "KK")
    assert (got[5].cost, got[5].audit, got[5].illegal) == (3, "K" * 3001 + "I", 0)
    assert repair_turns(turns.limit(0)).count() == 0
