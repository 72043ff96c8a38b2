"""Conversation repairs against a search over all edits. All chat turns are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random

import pytest

from prodlens.llm import conversations


def cheapest(turns: list[tuple[str, str]]) -> tuple[int, str, str]:
    """(cost, audit, digest) of the first complete edit of least cost, by a search through all of them."""
    seen, queue = set(), [(0, "", 0, "", ())]
    while True:
        cost, audit, i, states, lines = heapq.heappop(queue)
        if i == len(turns) and states in ("", "a"):
            return cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()
        if (i, states) in seen:
            continue
        seen.add((i, states))
        fits = "a" if states == "u" else "u"
        full = {"u": "user", "a": "assistant"}[fits]
        heapq.heappush(queue, (cost + 2, audit + "I", i, fits, (*lines, f"{full}:")))
        if i < len(turns):
            role, text = turns[i]
            heapq.heappush(queue, (cost + 3, audit + "D", i + 1, states, lines))
            if text.strip() and turns[i] not in turns[:i]:
                extra = text.strip()[-1] not in ".!?"
                heapq.heappush(queue, (cost + 2 + extra, audit + "R", i + 1, fits, (*lines, f"{full}:{text}")))
                if role[:1] == fits or (role[:1] == "s" and not states):
                    heapq.heappush(queue, (cost + extra, audit + "K", i + 1, role[:1], (*lines, f"{role}:{text}")))


@pytest.mark.parametrize("least_block", [1, 8])
def test_repairs_are_the_cheapest_and_first(spark, monkeypatch, least_block):
    monkeypatch.setattr(conversations, "LEAST_BLOCK", least_block)
    rng, chats = random.Random(least_block), {}
    for conv in range(150):
        chats[conv] = [(rng.choice(["user", "assistant", "user", "assistant", "system", "tool"]), rng.choice(["Yes.", "No", "Why?", " ", f"text {i}.", f"cut {i}", f"so {i}! "])) for i in range(rng.randint(1, 14))]
    chats[500] = [("user" if i % 3 else "assistant", f"t{i}.") for i in range(700)]
    rows = [(conv, i, *turn) for conv, chat in chats.items() for i, turn in enumerate(chat)]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    ids = spark.createDataFrame([(conv,) for conv in [*chats, 900]], "conv_id bigint")
    found = {r.conv_id: r for r in conversations.repair_report(turns, ids).collect()}
    assert {c: (r.cost, r.audit, r.repaired_sha256) for c, r in found.items()} == {c: cheapest(chat) for c, chat in chats.items()} | {900: (0, "", hashlib.sha256().hexdigest())}
    illegal = {c: sum(a[0][0] + b[0][0] not in ("su", "ua", "au") for a, b in zip(chat, chat[1:])) for c, chat in chats.items()}
    assert {c: r.illegal for c, r in found.items()} == illegal | {900: 0}


def test_faults_and_gaps_of_odd_turns(spark):
    rows = [(1, None, "user", "first."), (1, 2, "user", "again."), (1, 5, "user", "again."), (1, 5, "user", "again."), (1, 6, None, "x"), (1, 7, "user", None), (1, 8, "user", "\t\n"), (2, None, "user", "a.")]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string").withColumn("place", conversations.F.lit("x"))
    found = {r.conv_id: r for r in conversations.repair_report(turns, turns).collect()}
    assert [found[1][x] for x in ("gaps", "blank", "duplicate", "truncated")] == [2, 2, 2, 1]
    assert [found[2][x] for x in ("gaps", "blank", "duplicate", "truncated", "cost", "audit")] == [0, 0, 0, 0, 2, "KI"]
    assert conversations.repair_report(turns.limit(0), turns.limit(0)).count() == 0
