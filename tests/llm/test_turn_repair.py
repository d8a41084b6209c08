"""Conversation repair against a plain search over all edits. All turns here are made up for the test."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest

from ledgerlens.llm import turn_repair
from ledgerlens.llm.queries import repaired_conversations
from ledgerlens.llm.turn_repair import Search, coded_turns, joined_table, repair_turns, stretch_table, walk

SOUND = re.compile(r"(s?(ua)+)?")


def plain_faults(turns):
    seen, faults = set(), []
    for role, text in turns:
        worded = re.sub(r"[\x20\x09-\x0D]+", "", text)
        faults.append("blank" if not worded else "duplicate" if (role, text) in seen
                      else "truncated" if worded[-1] not in ".!?" else "")
        seen.add((role, text))
    return faults


def plain_repair(turns):
    """Cheapest edits by Dijkstra's method over (cost, letters), and the turns left."""
    faults = plain_faults(turns)
    queue, done = [(0, "", 0, "", ())], set()
    while queue:
        cost, letters, at, initials, left = heapq.heappop(queue)
        if (at, initials[-1:]) in done:
            continue
        done.add((at, initials[-1:]))
        if at == len(turns) and SOUND.fullmatch(initials):
            return cost, letters, list(left)

        def go(letter, more, to, turn=None):
            then = initials + ((turn[0][:1] or "x") if turn else "")
            if not turn or any(SOUND.fullmatch(then + rest) for rest in ("", "a", "ua")):
                heapq.heappush(queue, (cost + more, letters + letter, to, then, left + ((turn,) if turn else ())))

        for role in ("user", "assistant"):
            go("I", 3, at, (role, ""))
        if at < len(turns):
            go("D", 4, at + 1)
            if faults[at] not in ("blank", "duplicate"):
                more = 3 * (faults[at] == "truncated")
                go("K", more, at + 1, turns[at])
                for role in ("user", "assistant"):
                    go("R", 3 + more, at + 1, (role, turns[at][1]))


def plain_report(rows):
    turns = [(role or "", text or "") for _, role, text in rows]
    numbers = [turn for turn, _, _ in rows if turn is not None]
    faults = plain_faults(turns)
    cost, letters, left = plain_repair(turns)
    pairs = [a[0][:1] + b[0][:1] for a, b in zip(turns, turns[1:], strict=False)]
    return (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0, *[faults.count(f) for f in ("blank", "duplicate", "truncated")],
            sum(p not in ("su", "ua", "au") for p in pairs), cost, letters,
            hashlib.sha256("\n".join(f"{r}:{t}" for r, t in left).encode()).hexdigest())


def some_turns(draw, size):
    roles = ["system", "user", "assistant", "assistant", "user", "tool", None]
    texts = ["Yes.", "No!", "What is it?", "It stops here", " \n", None, "Same again."]
    out = []
    for k in range(size):
        role = draw.choice(roles) if draw.random() < 0.3 else roles[1 + k % 2]
        out.append((k, role, draw.choice(texts) if draw.random() < 0.4 else f"Turn {draw.randrange(10 ** 6)}" + draw.choice(["", ".", ". "])))
    return out


def code_of(rows):
    turns = [(role or "", text or "") for _, role, text in rows]
    kinds = ["", "blank", "duplicate", "truncated"]
    return "".join(f"{4 * kinds.index(f) + max('sua'.find(r[:1]) if r else 3, -1) % 4:x}" for f, (r, _) in zip(plain_faults(turns), turns, strict=True))


def test_search_finds_the_first_of_the_cheapest():
    draw = random.Random(5)
    for _ in range(400):
        rows = some_turns(draw, draw.randrange(13))
        expected = plain_repair([(r or "", t or "") for _, r, t in rows])
        assert Search(code_of(rows), 3, True).cheapest(0) == expected[:2]


def test_stretches_join_to_the_whole():
    draw = random.Random(6)
    for _ in range(60):
        codes = code_of(some_turns(draw, 12))
        parts = [codes[:4], codes[4:8], codes[8:]]
        tables = [stretch_table(p, p is parts[-1]) for p in parts]
        cost, states, _ = walk(tables, 0, 3)
        assert walk([joined_table(tables[:2]), tables[2]], 0, 3)[0] == cost
        letters = "".join(Search(p, goal, p is parts[-1]).cheapest(state)[1]
                          for p, state, goal in zip(parts, [0, *states], states, strict=False))
        assert (cost, letters) == Search(codes, 3, True).cheapest(0)


def report(spark, conversations, extra=()):
    rows = [(conv, *row) for conv, turns in conversations.items() for row in turns]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").repartition(3)
    ids = spark.createDataFrame([(c,) for c in [*conversations, *extra]], "conv_id long")
    return repaired_conversations(turns, ids)


@pytest.mark.parametrize("sizes", [(64, 64), (4, 3)])
def test_report_equals_plain_version(spark, monkeypatch, sizes):
    """Short and long conversations; small stretches make several levels of them."""
    monkeypatch.setattr(turn_repair, "STRETCH", sizes[0])
    monkeypatch.setattr(turn_repair, "FAN", sizes[1])
    draw = random.Random(7)
    conversations = {c: some_turns(draw, draw.randrange(1, 14)) for c in range(30)}
    conversations[100] = some_turns(draw, 90)
    conversations[None] = [(None, "user", "Hello."), (2, "assistant", "Hello."), (9, "user", "Well?"), (9, "user", "Well?")]
    conversations[101] = [(None, "user", "Alone.")]
    found = report(spark, conversations, extra=[500])
    assert found.dtypes == [("conv_id", "bigint"), *[(c, "bigint") for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")],
                            ("audit", "string"), ("repaired_sha256", "string")]
    empty = hashlib.sha256(b"").hexdigest()
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == {
        **{c: plain_report(rows) for c, rows in conversations.items()}, 500: (0, 0, 0, 0, 0, 0, "", empty)}


def test_repaired_rows(spark):
    rows = [(1, 3, "assistant", "Fine.", "x"), (1, 3, "assistant", "Fine.", "x"), (1, 1, "system", "Be brief.", "x"), (2, None, None, None, "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, key string")
    found = repair_turns(turns, coded_turns(turns)).orderBy("conv_id", "number", "step").collect()
    assert [tuple(r) for r in found] == [
        (1, 1, 0, "K", 0, "system", "Be brief."), (1, 2, 0, "I", 3, "user", ""), (1, 2, 1, "K", 0, "assistant", "Fine."),
        (1, 3, 0, "D", 4, None, None), (2, 1, 0, "D", 4, None, None)]
    assert report(spark, {}).count() == 0
