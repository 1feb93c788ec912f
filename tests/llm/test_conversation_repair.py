"""Conversation repair against a search of all edits, on small made-up chats."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict
from itertools import product

import pytest

from ledgerflow.llm.conversation_repair import repair_conversations
from ledgerflow.llm.queries import repair_digests

SCHEMA = "conv_id long, turn long, role string, text string, place string"


def _faults(turns: list[tuple[str, str]]) -> list[str]:
    seen, found = set(), []
    for role, text in turns:
        end = text.rstrip(" \t\n\v\f\r")[-1:]
        found.append("blank" if not end else "duplicate" if (role, text) in seen else "fine" if end in ".!?" else "truncated")
        seen.add((role, text))
    return found


def _all_repairs(turns: list[tuple[str, str]], most_inserts: int):
    """(cost, audit, repaired turns) of every legal outcome with few insertions."""
    faults = _faults(turns)
    for edits in product("KRD", repeat=len(turns)):
        if any(e != "D" and f in ("blank", "duplicate") for e, f in zip(edits, faults, strict=True)):
            continue
        for gaps in product(range(most_inserts + 1), repeat=len(turns) + 1):
            if sum(gaps) > most_inserts:
                continue
            audit = "".join("I" * gap + edit for gap, edit in zip(gaps, [*edits, ""], strict=True))
            cost = sum({"K": 0, "R": 1, "D": 2, "I": 5}[e] for e in audit)
            cost += 5 * sum(e != "D" and f == "truncated" for e, f in zip(edits, faults, strict=True))
            out, at, legal = [], 0, True
            for letter in audit:
                role, text = turns[at] if letter != "I" else ("", "")
                at += letter != "I"
                if letter == "D":
                    continue
                if letter in "RI":
                    role = "assistant" if out and out[-1][0][0] == "u" else "user"
                last = out[-1][0][0] if out else ""
                legal &= last + role[:1] in ("s", "u", "su", "ua", "au")
                out.append((role, text))
                if not legal:
                    break
            if legal and (not out or out[-1][0][0] == "a"):
                yield cost, audit, out


def _chats(count: int) -> dict[int, list[tuple[str, str]]]:
    """Made-up turns with all kinds of faults."""
    draw = random.Random(9)
    texts = ["Yes.", "No!", "Why?", "I think", " ", "", "Then go."]
    roles = ["user", "assistant", "assistant", "user", "system", "tool"]
    return {k: [(draw.choice(roles), draw.choice(texts)) for _ in range(draw.randint(1, 4))] for k in range(count)}


@pytest.fixture(scope="module")
def chats():
    return _chats(60)


def test_repairs_equal_the_best_of_all_edits(spark, chats):
    rows = [(k, i, role, text, "x") for k, turns in chats.items() for i, (role, text) in enumerate(turns)]
    ids = spark.createDataFrame([(k,) for k in [*chats, 1000]], "conv_id long")
    got = {r["conv_id"]: r for r in repair_digests(spark.createDataFrame(rows, SCHEMA), ids).collect()}
    assert len(got) == len(chats) + 1
    for k, turns in chats.items():
        cost, audit, out = min(_all_repairs(turns, 2))
        faults = _faults(turns)
        assert (got[k]["cost"], got[k]["audit"]) == (cost, audit), turns
        assert [got[k][f] for f in ("blank", "duplicate", "truncated")] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        assert got[k]["repaired_sha256"] == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest()
    assert tuple(got[1000])[1:] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())


def test_long_conversations_are_joined_from_blocks(spark):
    """A made-up chat of many blocks: every fifth turn is missing, so turns of one role meet."""
    turns = [(None, 3 * k, ("user", "assistant")[k % 2], f"Turn {k}.", "x") for k in range(20_000) if k % 5]
    repair = repair_conversations(spark.createDataFrame(turns, SCHEMA))
    (row,) = repair.conversations.collect()
    by_turn = defaultdict(int)
    for letter in row["audit"]:
        by_turn[letter] += 1
    assert row["illegal"] == 3999 and row["gaps"] == 3 * (19_999 - 1) + 1 - 16_000
    assert row["cost"] == 2 * by_turn["D"] + by_turn["R"] + 5 * by_turn["I"]
    roles = [r["role"] for r in repair.turns.orderBy("place").collect()]
    assert roles == ["user", "assistant"] * (len(roles) // 2)
    assert len(roles) == by_turn["K"] + by_turn["R"] + by_turn["I"]


def test_nulls_and_an_empty_table(spark):
    rows = [(1, None, None, None, None), (1, 4, None, "Hello.", None), (1, 4, "assistant", "Hi.", None), (None, None, None, None, None)]
    got = {r["conv_id"]: r for r in repair_conversations(spark.createDataFrame(rows, SCHEMA)).conversations.collect()}
    assert got[1]["audit"] == "DRK" and got[1]["gaps"] == 0
    assert got[None]["audit"] == "D" and got[None]["blank"] == 1
    assert repair_conversations(spark.createDataFrame([], SCHEMA)).conversations.count() == 0
