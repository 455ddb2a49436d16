"""Repair of conversations against an exhaustive search. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest

from docfold.llm import dialogue_repair

TURNS = "conv_id bigint, turn bigint, role string, text string, audit string"
SOUND = re.compile(r"(s?(ua)+)?")


def exhaustive(turns):
    """(cost, edits, roles) of the cheapest edits that leave sound roles, alphabetically first."""
    waiting = [(0, "", "", 0)]
    while waiting:
        cost, edits, roles, at = heapq.heappop(waiting)
        if at == len(turns) and SOUND.fullmatch(roles):
            return cost, edits, roles
        if "uu" in roles or "aa" in roles or "s" in roles[1:] or re.match("s?a", roles):
            continue
        for role in "ua":
            heapq.heappush(waiting, (cost + 3, edits + "I", roles + role, at))
        if at < len(turns):
            turn = turns[at]
            heapq.heappush(waiting, (cost + 4, edits + "D", roles, at + 1))
            if turn != "x":
                extra = 3 * turn.isupper()
                heapq.heappush(waiting, (cost + extra, edits + "K", roles + turn.lower(), at + 1))
                for role in "ua":
                    heapq.heappush(waiting, (cost + extra + 3, edits + "R", roles + role, at + 1))


@pytest.mark.parametrize("block", [1, 2, 16])
def test_cheapest_edits_match_an_exhaustive_search(monkeypatch, block):
    monkeypatch.setattr(dialogue_repair, "BLOCK", block)
    dice = random.Random(block)
    for _ in range(250):
        turns = "".join(dice.choice("suaauauaSUAxo") for _ in range(dice.randrange(6)))
        assert dialogue_repair.cheapest_edits(turns) == exhaustive(turns)[:2], turns


def test_long_conversations_take_time_in_proportion():
    dice = random.Random(0)
    turns = "".join("x" if dice.random() < .1 else dice.choice("ua") for _ in range(50_000))
    cost, edits = dialogue_repair.cheapest_edits(turns)
    assert sum(map({"D": 4, "I": 3, "K": 0, "R": 3}.get, edits)) == cost and len(edits) - edits.count("I") == len(turns)


def plain_report(rows):
    rows = sorted(((t is not None, t or 0, r or " ", x if x is not None else " ") for t, r, x in rows),
                  key=lambda r: (r[:2], f"{r[2]}:{hashlib.md5(r[3].encode()).hexdigest()}"))
    seen, turns, faults = set(), "", {"blank": 0, "duplicate": 0, "truncated": 0}
    for _, _, role, text in rows:
        last = re.sub(r"[\x20\x09-\x0D]+\Z", "", text)[-1:]
        fault = "blank" if not last else "duplicate" if (role, text) in seen else "truncated" if last not in ".!?" else None
        seen.add((role, text))
        if fault:
            faults[fault] += 1
        initial = role[0] if role[0] in "sua" else "o"
        turns += "x" if fault in ("blank", "duplicate") else initial.upper() if fault else initial
    numbers = [n for known, n, _, _ in rows if known]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[2][0] + b[2][0] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    cost, edits, roles = exhaustive(turns)
    left, out = iter(rows), []
    for edit, role in zip(edits.replace("D", ""), roles):
        out.append((edit, {"s": "system", "u": "user", "a": "assistant"}[role]))
    lines, kept = [], iter(out)
    for edit in edits:
        row = None if edit == "I" else next(left)
        if edit != "D":
            role = next(kept)[1]
            lines.append(f"{row[2] if edit == 'K' else role}:{row[3] if row else ''}")
    return (gaps, *faults.values(), illegal, cost, edits, hashlib.sha256("\n".join(lines).encode()).hexdigest()), lines


def test_reports_and_repaired_turns_match_a_plain_version(spark):
    good = [(0, "system", "Be brief."), (1, "user", "Why?"), (2, "assistant", "Because.")]
    conversations = {
        1: good, 2: good[1:], 3: [good[0], good[2]], 4: good + [(2, "assistant", "Because."), (5, "user", "And then")],
        5: [(None, None, None), (None, "user", "Late?"), (3, "tool", "An answer! \n"), (3, "user", "漢字。")],
        6: [(0, "user", " \t\n"), (7, "assistant", "")], 7: [(0, "user", "word " * 50_000)],
        8: [(k, ("user", "assistant")[k % 2], f"{k}.") for k in range(5)] + [(k, "user", "1.") for k in (1, 1)],
        None: good[:2]}
    rows = [(c, *turn, "own") for c, turns in conversations.items() for turn in turns]
    random.Random(4).shuffle(rows)
    turns = spark.createDataFrame(rows, TURNS)
    ids = spark.createDataFrame([(c, "x") for c in [*conversations, 9, 9]], "conv_id bigint, cost string")
    got = {r[0]: tuple(r[1:]) for r in dialogue_repair.repair_report(turns, ids).collect()}
    wanted = {c: plain_report(t) for c, t in conversations.items()} | {9: plain_report([])}
    assert got == {c: report for c, (report, _) in wanted.items()}
    repaired = sorted(dialogue_repair.repaired_turns(turns).collect(), key=lambda r: (str(r["conv_id"]), r["place"]))
    for c, (_, lines) in wanted.items():
        assert [f"{r['role']}:{r['text']}" for r in repaired if r["conv_id"] == c] == lines


def test_no_turns_give_no_rows(spark):
    none = spark.createDataFrame([], TURNS)
    assert dialogue_repair.repair_report(none).count() == dialogue_repair.repaired_turns(none).count() == 0
