"""Conversation repair against a search over all edits."""

from __future__ import annotations

import random

import pytest

from heldout.llm.conversation_repair import FIRST_CODE, cheapest_edits, find_repairs, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string, blank_id string"


def slow_edits(turns):
    """Cheapest (cost, letters) by trying every edit; a turn is (role initial, fault)."""
    best = {"": (0, "")}  # by the initials of the result, of which only the first two and the last matter

    def shape(roles):
        return roles if len(roles) < 3 else roles[0] + ".." + roles[-1]

    def sound_so_far(roles):
        body = roles.removeprefix("s")
        return body == ("ua" * len(body))[: len(body)]

    def extend(options):
        found = {}
        for roles, new in options:
            if sound_so_far(roles.replace(".", "")) or "." in roles:
                found[shape(roles)] = min(new, found.get(shape(roles), new))
        return found

    def grown(roles, role):
        if roles and roles[-1] == role or role not in "sua" or role == "s" and roles:
            return None
        if role == "a" and (not roles or roles[-1] == "s"):
            return None
        return roles + role

    def with_insertions(states):
        for _ in range(3):
            more = [(r, c) for r, c in states.items()]
            more += [(g, (c + 2, e + "I")) for r, (c, e) in states.items() for x in "ua" if (g := grown(r, x))]
            states = extend(more)
        return states

    for role, fault in turns:
        options = []
        for roles, (cost, edits) in with_insertions(best).items():
            options.append((roles, (cost + 3, edits + "D")))
            if fault in ("", "truncated"):
                options += [(g, (cost + 2 + bool(fault), edits + "R")) for x in "ua" if (g := grown(roles, x))]
                if g := grown(roles, role):
                    options.append((g, (cost + bool(fault), edits + "K")))
        best = extend(options)
    return min(v for r, v in with_insertions(best).items() if r == "" or r.endswith("a"))


def test_cheapest_edits_equal_a_full_search():
    rng = random.Random(5)
    faults = ["", "truncated", "blank", "duplicate"]
    cases = [[(rng.randrange(4), rng.choices(range(4), [8, 2, 1, 1])[0]) for _ in range(rng.randrange(12))] for _ in range(400)]
    got = cheapest_edits([bytes(FIRST_CODE + 4 * r + f for r, f in c) for c in cases])
    for case, (letters, cost) in zip(cases, got):
        assert (cost, letters) == slow_edits([("suax"[r], faults[f]) for r, f in case])


def test_long_conversations_are_solved_together():
    long = bytes(FIRST_CODE + 4 * r for r in [0] + [1, 2] * 5000 + [1])
    (letters, cost), (none, free), (short, one) = cheapest_edits([long, b"", long[:2]])
    assert (cost, letters) == (2, "K" * 10002 + "I") and (none, free) == ("", 0) and (short, one) == ("KKI", 2)


# Made-up turns: nulls, repeats, cut texts, unknown roles.
TURNS = [
    (1, 0, "system", "Be brief.", "x"), (1, 1, "user", "Hello?", "x"), (1, 2, "assistant", "Yes.", "x"),
    (2, 0, "user", "One.", "x"), (2, 1, "user", "Two.", "x"), (2, 5, "assistant", "Cut off", None),
    (3, 0, "user", "Same.", "x"), (3, 0, "user", "Same.", "x"), (3, 1, "assistant", "Fine!", "x"), (3, 2, "user", "Same.", "x"),
    (4, None, None, None, "x"), (4, 7, "tool", " \t\n", "x"),
    (5, 3, "assistant", "No question.", "x"), (5, None, "user", "First?", "x"),
]


@pytest.fixture(scope="module")
def repaired(spark):
    turns = spark.createDataFrame(TURNS, SCHEMA)
    repairs = find_repairs(turns)
    return {r["conv_id"]: r for r in repairs.collect()}, repaired_turns(turns, repairs).collect()


def test_faults_and_edits_of_each_conversation(repaired):
    found = {i: (r["gaps"], r["blank"], r["duplicate"], r["truncated"], r["illegal"], r["cost"], r["audit"]) for i, r in repaired[0].items()}
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (3, 0, 0, 1, 1, 3, "KIKK"),
        3: (0, 0, 2, 0, 1, 6, "KDKD"),
        4: (0, 2, 0, 0, 1, 6, "DD"),
        5: (0, 0, 0, 0, 0, 0, "KK"),
    }


def test_repaired_turns_stand_in_order(repaired):
    texts = {}
    for r in repaired[1]:
        texts.setdefault(r["conv_id"], []).append((r["place"], r["role"], r["text"], r["edit"]))
    assert texts[2] == [(0, "user", "One.", "K"), (1, "assistant", "", "I"), (2, "user", "Two.", "K"), (3, "assistant", "Cut off", "K")]
    assert [t[1:3] for t in texts[3]] == [("user", "Same."), ("assistant", "Fine!")]
    assert 4 not in texts and [t[2] for t in texts[5]] == ["First?", "No question."]


def test_no_turns_give_no_repairs(spark):
    empty = spark.createDataFrame([], SCHEMA)
    repairs = find_repairs(empty)
    assert repairs.count() == 0 and repaired_turns(empty, repairs).count() == 0
