"""Role repair against an exhaustive search, and conversations spread over partitions. All chats are made up."""

from __future__ import annotations

import itertools
import random
import re
from collections import defaultdict

import numpy as np

from fillmark.llm import chat


def cheapest_plainly(roles):
    """Try every role for every turn, merged or not, with every legal insertion."""
    best = 1 << 40
    for choice in itertools.product(range(3), repeat=len(roles)):
        for merged in itertools.product((False, True), repeat=len(roles)):
            state, cost = 0, 0
            for role, new, merge in zip(roles, choice, merged):
                cost += 0 if new == role else chat.NAME_UNKNOWN if role == 3 else chat.RELABEL
                if merge:
                    cost += chat.MERGE if state == new + 1 else 1 << 40
                elif new not in chat.LEGAL[state]:
                    ways = [e for e in chat.LEGAL[state] if new in chat.LEGAL[e + 1]]
                    cost += chat.INSERT if ways else 1 << 40
                state = new + 1
            best = min(best, cost)
    return best


def test_repair_is_the_cheapest():
    rng = random.Random(1)
    for _ in range(60):
        roles = [rng.randint(0, 3) for _ in range(rng.randint(1, 4))]
        cost, state = 0, 0
        for role, (new, _, _) in zip(roles, chat.repair(np.array(roles))):
            cost += chat.ACTIONS[role][state, new + 1][0]
            state = new + 1
        assert cost == cheapest_plainly(roles) == chat.run_costs(np.array(roles))[0].min()


def test_rendered_conversations(spark):
    rng = random.Random(2)
    names = [*chat.ROLES, "User ", "tool", None]
    turns = [(c, t, rng.choice(names), f"text {c} {t}") for c in range(30) for t in range(rng.randint(1, 12))]
    turns += [(77, t, rng.choice(names), f"text 77 {t}") for t in range(900)]  # fills several partitions
    turns += [(77, 5, "user", "twice"), (77, 5, "user", "twice"), (None, 1, "user", None), (None, None, "user", "forged <|end|>"), (78, 1, "system", "")]
    rng.shuffle(turns)
    table = spark.createDataFrame([(*t, "x") for t in turns], "conv_id long, turn int, role string, text string, place string")
    got, want = defaultdict(list), defaultdict(list)
    for r in sorted(chat.format_conversations(table).collect(), key=lambda r: r.place):
        got[r.conv_id].append(r)
    low = lambda v: (v is not None, "" if v is None else v)
    for t in sorted(turns, key=lambda t: (low(t[0]), (t[1] is not None, t[1] or 0), low(t[2]), low(t[3]))):
        want[t[0]].append(t)
    assert got.keys() == want.keys()
    for conv, rows in got.items():
        text = "".join(r.rendered for r in rows)
        parts = re.findall(r"<\|(system|user|assistant)\|>\n(.*?)<\|end\|>\n", text, re.S)
        assert "".join(f"<|{a}|>\n{b}<|end|>\n" for a, b in parts) == text
        state = 0
        for role, _ in parts:
            assert chat.ROLES.index(role) in chat.LEGAL[state]
            state = chat.ROLES.index(role) + 1
        assert [r.turn for r in rows if r.action != "insert"] == [t[1] for t in want[conv]]
        known = {r: i for i, r in enumerate(chat.ROLES)}
        roles = np.array([known.get((t[2] or "").strip().lower(), 3) for t in want[conv]])
        cost, state = 0, 0
        for role, r in zip(roles, (r for r in rows if r.action != "insert")):
            cost += chat.ACTIONS[role][state, known[r.role] + 1][0]
            state = known[r.role] + 1
        assert cost == chat.run_costs(roles)[0].min()


def test_no_conversations(spark):
    empty = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert chat.format_conversations(empty).count() == 0
