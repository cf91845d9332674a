"""Conversation repair against a search through all edits. All conversations are made up for the tests."""

from __future__ import annotations

import itertools
import random
import re
from hashlib import sha256

import pytest

from payledger.llm import conversation_repair as repair

INITIALS, FAULTS = "suao", range(4)


def every_edit(turns):
    """(cost, audit) of the cheapest edits, found by trying all of them with up to two inserts at a time."""
    inserts = ["", "u", "a", "ua", "au"]
    best = None
    for between in itertools.product(inserts, repeat=len(turns) + 1):
        for own in itertools.product("DKUA", repeat=len(turns)):
            cost, roles, audit = 2 * len("".join(between)), between[0], "I" * len(between[0])
            for (initial, fault), edit, after in zip(turns, own, between[1:]):
                if edit != "D" and fault in (1, 2):
                    break
                cost += {"D": 3, "K": 0, "U": 2, "A": 2}[edit] + (edit != "D" and fault == 3)
                roles += {"D": "", "K": initial}.get(edit, edit.lower()) + after
                audit += ("R" if edit in "UA" else edit) + "I" * len(after)
            else:
                if re.fullmatch("(s?(ua)+)?", roles):
                    best = min(best or (cost, audit), (cost, audit))
    return best


def audit_of(edits):
    return edits.translate(str.maketrans("uaUA", "IIRR"))


@pytest.mark.parametrize("size", [0, 1, 2, 3])
def test_edits_are_the_cheapest_and_first_by_letter(size):
    kinds = list(itertools.product(INITIALS, FAULTS))
    rng = random.Random(size)
    cases = list(itertools.product(kinds, repeat=size)) if size < 2 else [rng.choices(kinds, k=size) for _ in range(60 if size == 2 else 12)]
    for turns in cases:
        cost, edits = repair.cheapest_edits(bytes(repair.symbol(*turn) for turn in turns))
        assert (cost, audit_of(edits)) == every_edit(turns), turns


def test_long_runs_equal_many_single_steps():
    """A run of equal turns takes cached powers; the same turns one by one give the same edits."""
    for initial, fault, count in (("u", 0, 10_007), ("a", 3, 4096), ("s", 0, 8191), ("o", 1, 5000)):
        code = repair.symbol(initial, fault)
        cost, edits = repair.cheapest_edits(bytes([code]) * count)
        ahead, total, steps = repair._END, 0, []
        for _ in range(count):
            steps.append(ahead)
            least, ahead = repair._before(code, 1, ahead)
            total += least
        state, written = 0, ""
        for after in reversed(steps):
            piece, state = repair._block(code, 0, state, after)
            written += piece
        assert edits.startswith(written) and cost == total + ahead[0]


def test_repaired_conversations(spark, monkeypatch):
    monkeypatch.setattr(repair, "CHUNK", 3)
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Yes."), (1, 2, "assistant", "Yes."),
        (2, 5, "assistant", "Well"), (2, None, "user", "What?"), (2, 9, "user", " \t"), (2, 9, None, "So."),
        (3, 1, "user", None), (None, 1, "user", "Nobody."), (5, 1, "", "x."),
        *((6, n, ("user", "assistant")[n % 2], f"Turn {n}.") for n in range(10)),
    ]
    turns = spark.createDataFrame([(*row, "k", 1) for row in rows], "conv_id long, turn long, role string, text string, place string, edits int")
    ids = spark.createDataFrame([(k,) for k in (1, 2, 3, 4, 5, 6, 6, None)], "conv_id long")
    found = {row["conv_id"]: row for row in repair.repair_report(turns, ids).collect()}
    digest = lambda *lines: sha256("\n".join(lines).encode()).hexdigest()
    assert sorted(found) == [1, 2, 3, 4, 5, 6]
    assert found[1].asDict() == {
        "conv_id": 1, "gaps": 0, "blank": 0, "duplicate": 1, "truncated": 0, "illegal": 1, "cost": 3, "audit": "KKKD",
        "repaired_sha256": digest("system:Be brief.", "user:Hi!", "assistant:Yes."),
    }
    # By turn, then role: user "What?", assistant "Well", the turn without a role, the blank one.
    assert (found[2]["gaps"], found[2]["blank"], found[2]["truncated"], found[2]["illegal"]) == (3, 1, 1, 2)
    assert (found[2]["cost"], found[2]["audit"]) == (7, "KKDD")
    assert found[2]["repaired_sha256"] == digest("user:What?", "assistant:Well")
    assert (found[3]["cost"], found[3]["audit"], found[3]["repaired_sha256"]) == (3, "D", digest())
    assert (found[4]["cost"], found[4]["audit"], found[4]["repaired_sha256"]) == (0, "", digest())
    assert (found[5]["cost"], found[5]["audit"]) == (3, "D")
    assert (found[6]["cost"], found[6]["audit"]) == (0, "K" * 10)
    assert found[6]["repaired_sha256"] == digest(*(f"{r}:{t}" for _, _, r, t in rows[-10:]))


def test_no_turns_at_all(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert repair.repair_report(turns, turns).count() == 0
