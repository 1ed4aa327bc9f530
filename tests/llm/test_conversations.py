"""Conversation repair against an exhaustive search, on chat turns made up for the tests."""

from __future__ import annotations

import heapq
import random

import pytest

from cashcast.llm import conversation_repair as C

FOLLOWS = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}


def cheapest(turns: list[tuple], faults: list[str]) -> tuple:
    """The cheapest repair by trying edits in order of cost and letters; and the repaired turns."""
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, i, last, out = heapq.heappop(heap)
        if i == len(turns) and last in ("", "a"):
            return cost, audit, list(out)
        if (cost, audit, i, last) in done:
            continue
        done.add((cost, audit, i, last))
        new = [r for r in ("user", "assistant") if (last, r[0]) in FOLLOWS]
        for role in new:
            heapq.heappush(heap, (cost + 2, audit + "I", i, role[0], (*out, (role, ""))))
        if i < len(turns):
            role, text = turns[i]
            heapq.heappush(heap, (cost + 3, audit + "D", i + 1, last, out))
            if faults[i] in ("sound", "truncated"):
                extra = faults[i] == "truncated"
                if (last, role[:1]) in FOLLOWS:
                    heapq.heappush(heap, (cost + extra, audit + "K", i + 1, role[0], (*out, (role, text))))
                for other in new:
                    heapq.heappush(heap, (cost + 2 + extra, audit + "R", i + 1, other[0], (*out, (other, text))))


def faults_of(turns: list[tuple]) -> list[str]:
    out, seen = [], set()
    for role, text in turns:
        end = text.rstrip(C.WHITE)
        out.append("blank" if not end else "duplicate" if (role, text) in seen else "sound" if end[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return out


@pytest.fixture(scope="module")
def chats():
    rng = random.Random(8)
    rows = []
    for conv in range(120):
        for turn in range(rng.randint(0, 7)):
            number = rng.choice([turn, turn, turn + 1, None])
            rows.append((conv, number, rng.choice(["user", "user", "assistant", "assistant", "system", "tool", "", None]),
                         rng.choice(["Yes.", "No!  \n", "Why?", "and then", " \t", "", None, "A. " * 90 + str(turn), "日本."]), "clash"))
    return rows + [(None, 1, "user", "Hi.", "clash")]


def test_repairs_are_the_cheapest(spark, chats):
    table = spark.createDataFrame(chats, "conv_id long, turn int, role string, text string, start string").repartition(4)
    repairs = C.find_repairs(table).cache()
    found = {r.conv_id: r for r in repairs.collect()}
    repaired: dict = {}
    for r in C.apply_repairs(table, repairs).collect():
        repaired.setdefault(r.conv_id, []).append(r)
    groups: dict = {}
    for conv, turn, role, text, _ in chats:
        if conv is not None:
            groups.setdefault(conv, []).append((turn is not None, turn or 0, " " if role is None else role, " " if text is None else text))
    assert set(found) == set(groups)
    for conv, rows in groups.items():
        rows.sort()
        turns = [(role, text) for *_, role, text in rows]
        faults = faults_of(turns)
        cost, audit, out = cheapest(turns, faults)
        numbers = [n for known, n, *_ in rows if known]
        got = found[conv]
        assert (got.cost, got.audit) == (cost, audit)
        assert (got.blank, got.duplicate, got.truncated) == tuple(faults.count(x) for x in ("blank", "duplicate", "truncated"))
        assert got.gaps == (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0)
        pairs = zip(turns, turns[1:])
        assert got.illegal == sum(a[:1] + b[:1] not in ("su", "ua", "au") for (a, _), (b, _) in pairs)
        mine = sorted(repaired.get(conv, []), key=lambda r: r.place)
        assert [(r.role, r.text) for r in mine] == out
        assert "".join(r.edit for r in mine) == audit.replace("D", "")


def test_no_turns(spark):
    table = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    repairs = C.find_repairs(table)
    assert repairs.count() == 0 and C.apply_repairs(table, repairs).count() == 0


def test_long_conversation():
    cost, audit = C.cheapest_edits([C.USER, C.ASSISTANT] * 1500 + [C.ASSISTANT], [C.SOUND] * 3001)
    assert (cost, audit) == (2, "K" * 3000 + "IK")
