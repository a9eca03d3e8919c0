"""Repairs of conversations against a search of all edits. All turns are made up."""

import hashlib
import random
import re
from functools import lru_cache

import pytest

from lexirank.llm.conversations import heads, possible, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, conv string, chunk int"
VALID = re.compile("(s?(ua)+)?")


def _report(rows):
    """gaps, faults, illegal neighbours, cost, audit and digest of one conversation, by its definition."""
    rows = sorted((turn is not None, turn or 0, " " if role is None else role, " " if text is None else text) for turn, role, text in rows)
    turns = {turn for numbered, turn, *_ in rows if numbered}
    seen, faults = set(), []
    for *_, role, text in rows:
        last = re.search(r"[^\x20\x09-\x0D](?=[\x20\x09-\x0D]*\Z)", text)
        faults.append("blank" if not last else "duplicate" if (role, text) in seen else "truncated" if last[0] not in ".!?" else "")
        seen.add((role, text))

    @lru_cache(None)
    def best(at, state, inserts=0):
        """Cost, audit and turns of the rest. state: the last two initials, with ^ for the start."""
        options = [(0, "", ())] if at == len(rows) and VALID.fullmatch({"^": "", "s": "s", "u": "u", "a": "ua"}[state]) else []

        def then(initial):
            return {"^s": "s", "^u": "u", "su": "u", "au": "u", "ua": "a"}.get(state + initial)

        def add(letter, cost, initial, turn, step):
            if then(initial):
                rest = best(at + step, then(initial), 0 if step else inserts + 1)
                options.append((cost + rest[0], letter + rest[1], (turn, *rest[2])))

        if inserts < 3:
            for role in ("user", "assistant"):
                add("I", 3, role[0], role + ":", 0)
        if at < len(rows):
            role, text = rows[at][2:]
            rest = best(at + 1, state)
            options.append((4 + rest[0], "D" + rest[1], rest[2]))
            if faults[at] in ("", "truncated"):
                extra = 3 * (faults[at] == "truncated")
                add("K", extra, role[:1], f"{role}:{text}", 1)
                for new in ("user", "assistant"):
                    add("R", 3 + extra, new[0], f"{new}:{text}", 1)
        return min(options, default=(10 ** 9, "", ()))

    cost, audit, repaired = best(0, "^")
    pairs = [a[2][:1] + b[2][:1] for a, b in zip(rows, rows[1:])]
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, *(faults.count(x) for x in ("blank", "duplicate", "truncated")),
            sum(x not in ("su", "ua", "au") for x in pairs), cost, audit, hashlib.sha256("\n".join(repaired).encode()).hexdigest())


def _made_up(draw, size):
    roles = draw.choice((["user", "assistant"], ["user", "assistant", "system", "tool", None, ""], ["tool"], ["system", "user"]))
    turn, rows = 0, []
    for _ in range(size):
        turn += draw.choice((0, 1, 1, 1, 2))
        text = draw.choice(("Yes.", "No", "why?\n", None, "", "\t", f"{turn} words.", f"{turn} words", f"{turn} é! "))
        rows += [(turn if draw.random() > 0.05 else None, draw.choice(roles), text)] * draw.choice((1, 1, 1, 1, 3))
    return rows


@pytest.mark.parametrize("limits", [{}, {"chunk_turns": 2}, {"chunk_turns": 5, "chunk_size": 20}])
def test_equals_a_search_of_all_edits(spark, limits):
    draw = random.Random(7)
    conversations = {i or None: _made_up(draw, draw.choice((1, 2, 3, 6, 12, 40))) for i in range(150)}
    rows = [(conv, *row, "x", 1) for conv, turns in conversations.items() for row in turns]
    draw.shuffle(rows)
    found = repair_conversations(spark.createDataFrame(rows, SCHEMA), **limits).collect()
    assert {r.conv_id: tuple(r)[1:] for r in found} == {conv: _report(turns) for conv, turns in conversations.items()}
    assert len(found) == len(conversations)


def test_no_conversations(spark):
    assert repair_conversations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_one_long_conversation_of_copies(spark):
    rows = [(1, turn, "user", "Hello.", "", 0) for turn in (1, 2) for _ in range(500)] + [(1, 3, "assistant", "Hello.", "", 0)]
    report = repair_conversations(spark.createDataFrame(rows, SCHEMA), chunk_turns=64).first()
    assert (report.duplicate, report.cost, report.audit) == (999, 999 * 4, "K" + "D" * 999 + "K")


def test_runs_that_never_meet_are_followed_to_the_end():
    other = 3
    for length in (1, 100, 101):
        assert len(set(heads(bytes([other] * length)))) > 1
    assert len(possible()) < 100
