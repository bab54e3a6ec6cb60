"""Conversation repair against a search over all edits of small, made-up conversations."""

from __future__ import annotations

import random
import re

from barwise.llm import conversations


def _cheapest(turns):
    """All edits in order of cost: the least (cost, audit), and the turns it leaves."""
    kinds = conversations.faults(turns)
    best = None

    def search(i, cost, audit, letters, out):
        nonlocal best
        if best and cost > best[0]:
            return
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", letters):
            best = min(best or (cost, audit, out), (cost, audit, out))
        if len(letters) > len(turns) + 2:
            return
        for role in ("user", "assistant"):
            search(i, cost + 3, audit + "I", letters + role[0], [*out, (role, "")])
        if i == len(turns):
            return
        search(i + 1, cost + 4, audit + "D", letters, out)
        if kinds[i] in ("blank", "duplicate"):
            return
        role, text = turns[i]
        late = 3 * (kinds[i] == "truncated")
        search(i + 1, cost + late, audit + "K", letters + (role[:1] or " "), [*out, (role, text)])
        for other in ("user", "assistant"):
            search(i + 1, cost + late + 3, audit + "R", letters + other[0], [*out, (other, text)])

    search(0, 0, "", "", [])
    return best


def test_repairs_match_a_search_over_all_edits():
    draw = random.Random(5)
    for _ in range(150):
        turns = [(draw.choice(["user", "assistant", "user", "assistant", "system", "tool", ""]),
                  draw.choice(["One.", "Two!", "cut", " ", "Three?"])) for _ in range(draw.randrange(5))]
        got = conversations.repair([{"turn": None, "role": r, "text": t} for r, t in turns])
        cost, audit, out = _cheapest(turns)
        assert (got["cost"], got["audit"]) == (cost, audit), turns
        assert [(t["role"], t["text"]) for t in got["turns"]] == out, turns


def test_long_conversation_keeps_its_sound_turns():
    turns = [("user" if i % 2 == 0 else "assistant", f"Turn {i}.") for i in range(2000)]
    del turns[700], turns[1500]
    cost, audit = conversations.align("".join(r[0] for r, _ in turns), tuple(conversations.faults(turns)))
    assert cost == 6 and audit.count("I") == 2 and audit.count("K") == 1998


def test_conversations_with_odd_rows(spark):
    rows = [(1, 3, "assistant", "Fine."), (1, 0, "user", "How are you?"), (1, None, "system", "Be kind."),
            (2, 0, "user", "Hi."), (2, 0, "user", "Hi."), (2, 1, "assistant", None),
            (3, None, None, None), (None, 1, "assistant", "No number.")]
    schema = "conv_id long, turn int, role string, text string"
    turns = spark.createDataFrame([(*r, "x") for r in rows], schema + ", rows string")
    got = {r.conv_id: r for r in conversations.repair_conversations(turns).collect()}
    assert (got[1].audit, got[1].cost, got[1].gaps, got[1].illegal) == ("KKK", 0, 2, 0)
    assert (got[2].audit, got[2].blank, got[2].duplicate, got[2].illegal) == ("KDDI", 1, 1, 1)
    assert [(t.role, t.text) for t in got[2].turns] == [("user", "Hi."), ("assistant", "")]
    assert (got[3].audit, got[3].cost, got[3].gaps, got[3].turns) == ("D", 4, 0, [])
    assert got[None].audit == "IK"
    assert conversations.repair_conversations(turns.limit(0)).isEmpty()
