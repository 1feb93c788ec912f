"""Conversation repair: the cheapest edits that give every conversation a legal structure.

A legal conversation is empty, or has an optional system turn and then user and assistant turns in
alternation, from a user turn to an assistant turn.  Knuth's lightest-derivation agenda finds the
edits.  Its items say which role came last after the first k turns; an item and an edit of the next
turn derive an item further on.  The weight (cost, audit) never falls along a derivation, so the
first item popped for a place is final, and the search ends when the goal is popped.

Long conversations are cut into blocks of turns.  A block's lightest derivations, one per role
before and role after it, are themselves edits that derive items over several blocks, so blocks are
solved apart and then joined by the same agenda, a few at a time.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.shared import saved

KEEP, REROLE, DELETE, INSERT = 0, 1, 2, 5
#: What a truncated turn costs unless it is deleted.
TRUNCATED = 5

#: Turns are solved in blocks of 256 at most, and so many blocks are joined at a time.
BLOCKS_JOINED = 32

#: The role that may follow the last one, by initials; "" stands for the start.
_NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
_LEGAL_ENDS = ("", "a")
_LEGAL_PAIRS = {"su", "ua", "au"}
_ROLES = {"u": "user", "a": "assistant"}

# A derivation step: (last role before, last role after, cost, audit letters).
Step = tuple[str, str, int, str]


@lru_cache
def _turn_steps(role: str, fault: str) -> list[Step]:
    """All edits of one turn, given its role's initial and its fault (b, d, t or -)."""
    steps = [(last, last, DELETE, "D") for last in _NEXT]
    if fault in "bd":
        return steps
    extra = TRUNCATED if fault == "t" else 0
    if role == "s":
        steps.append(("", "s", KEEP + extra, "K"))
    for last, following in _NEXT.items():
        same = role == following
        steps.append((last, following, (KEEP if same else REROLE) + extra, "K" if same else "R"))
    return steps


_INSERTS: list[Step] = [(last, following, INSERT, "I") for last, following in _NEXT.items()]


def lightest(parts: list[list[Step]], inserts: list[Step], start: str, whole: bool) -> list[Step]:
    """The lightest derivations from ``start`` over all parts in order, one per last role.

    Of equal costs the audit that is least in ASCII order is lighter.  ``whole`` asks for the goal alone,
    the lightest derivation of a legal conversation.
    """
    by_role = [{last: [s for s in part if s[0] == last] for last in _NEXT} for part in parts]
    inserted = {last: [s for s in inserts if s[0] == last] for last in _NEXT}
    agenda = [(0, "", 0, start)]
    final, found = set(), []
    while agenda:
        cost, audit, place, last = heapq.heappop(agenda)
        if (place, last) in final:
            continue
        final.add((place, last))
        if place == len(parts) and (not whole or last in _LEGAL_ENDS):
            found.append((start, last, cost, audit))
            if whole:
                break
        steps = [(place, s) for s in inserted[last]]
        if place < len(parts):
            steps += [(place + 1, s) for s in by_role[place][last]]
        for following, (_, role, more, letters) in steps:
            if (following, role) not in final:
                heapq.heappush(agenda, (cost + more, audit + letters, following, role))
    return found


_COUNTS = ("first_turn", "last_turn", "n_turns", "blank", "duplicate", "truncated", "illegal")
_STEPS = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string()), ("cost", pa.int64()), ("audit", pa.string())]))
_BLOCK = pa.schema(
    [(name, pa.int64()) for name in ("conv_id", "rank", "blocks", *_COUNTS)]
    + [("first_role", pa.string()), ("last_role", pa.string()), ("steps", _STEPS)]
)
_BLOCK_FIELDS = (
    ", ".join(f"{name} long" for name in ("conv_id", "rank", "blocks", *_COUNTS))
    + ", first_role string, last_role string, steps array<struct<before:string,after:string,cost:long,audit:string>>"
)


def _joined(parts: list[dict], inserts: list[Step], whole: bool) -> dict:
    """One block out of neighbouring turns or blocks, in order."""
    out = {"first_turn": None, "last_turn": None, "n_turns": 0, "first_role": parts[0]["first_role"]}
    out |= {name: sum(p[name] for p in parts) for name in ("blank", "duplicate", "truncated", "illegal")}
    for part in parts:
        if part["first_turn"] is not None:
            out["n_turns"] += part["n_turns"] - (part["first_turn"] == out["last_turn"])
            out["first_turn"] = part["first_turn"] if out["first_turn"] is None else out["first_turn"]
            out["last_turn"] = part["last_turn"]
    pairs = zip(parts[:-1], parts[1:], strict=True)
    out["illegal"] += sum(a["last_role"] + b["first_role"] not in _LEGAL_PAIRS for a, b in pairs)
    out["last_role"] = parts[-1]["last_role"]
    steps = [p["steps"] for p in parts]
    out["steps"] = [s for start in ([""] if whole else _NEXT) for s in lightest(steps, inserts, start, whole)]
    return out


def _turn(turn: dict) -> dict:
    fault, role, at = turn["fault"], turn["role"], turn["turn"]
    return {
        "first_turn": at, "last_turn": at, "n_turns": int(at is not None), "first_role": role, "last_role": role,
        "blank": int(fault == "b"), "duplicate": int(fault == "d"), "truncated": int(fault == "t"), "illegal": 0,
        "steps": _turn_steps(role, fault),
    }


def _solved(groups: DataFrame, of_turns: bool) -> DataFrame:
    """Each row's ``parts`` joined to one block."""

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                parts = [_turn(p) if of_turns else p | {"steps": [tuple(s.values()) for s in p["steps"]]} for p in row.pop("parts")]
                block = _joined(parts, _INSERTS if of_turns else [], row["blocks"] == 1)
                block["steps"] = [dict(zip(("before", "after", "cost", "audit"), s, strict=True)) for s in block["steps"]]
                rows.append(row | block)
            yield pa.RecordBatch.from_pylist(rows, schema=_BLOCK)

    return groups.select("conv_id", "rank", "blocks", "parts").mapInArrow(solve, _BLOCK_FIELDS)


_SPACES = " \t\n\v\f\r"


def _judged_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, place, turn, role, fault) of every turn, without its text.

    ``place`` numbers all turns in the order of their conversations.  Turns are dealt by ranges of
    that order, so a long conversation is spread over several tasks.
    """
    spaces = F.lit(_SPACES)
    text = F.rtrim(F.col("text"), spaces)
    initial = F.substring("role", 1, 1)
    known = F.concat_ws("\0", F.coalesce(F.col("conv_id").cast("string"), F.lit("")), F.length("role"), "role", "text")
    ordered = turns.repartitionByRange("conv_id", "turn", "role", F.substring("text", 1, 32)).sortWithinPartitions(*_ORDER)
    judged = ordered.select(
        "conv_id",
        "turn",
        F.monotonically_increasing_id().alias("place"),
        F.when(initial.isin("s", "u", "a"), initial).otherwise("-").alias("role"),
        F.when(text == "", "b").when(~F.substring(text, -1, 1).isin(".", "!", "?"), "t").otherwise("-").alias("fault"),
        F.unhex(F.md5(known)).alias("content"),
    )
    judged = saved(judged, "turns")
    repeated = judged.groupBy("content").agg(F.min("place").alias("_first"), F.count(F.lit(1)).alias("_n")).where("_n > 1")
    copy = (F.col("place") > F.col("_first")) & (F.col("fault") != "b")
    return judged.join(repeated, "content", "left").select(
        "conv_id", "place", "turn", "role", F.when(copy, "d").otherwise(F.col("fault")).alias("fault")
    )


_ORDER = ("conv_id", "turn", "role", "text")


@dataclass(frozen=True)
class Repair:
    """``conversations`` has a row per conversation, ``turns`` the repaired turns in order.

    The turns of a conversation lie in one partition, one after the other.
    """

    conversations: DataFrame
    turns: DataFrame


def repair_conversations(turns: DataFrame) -> Repair:
    """Find each conversation's faults and the cheapest edits that make it legal, and apply them.

    Turns are taken by turn number, those without one first, then by role and text.  A turn's first fault
    counts: blank (no character but white space), duplicate (an earlier turn has its role and text) or
    truncated (it does not end in ``.``, ``!`` or ``?``).  Keeping a turn costs 0, giving it another role 1,
    deleting it 2 and inserting an empty turn 5.  Blank and duplicate turns must go; a truncated turn that
    stays costs 5 more.  Roles count by their initials s, u and a; others can only be replaced.

    ``conversations``: conv_id, gaps (turn numbers missing between the least and the largest), blank,
    duplicate, truncated, illegal (neighbours that may not follow each other), cost, and audit, the edits'
    initials in order.  ``turns``: conv_id, place from 0, role, text and edit.  A null role or text is read
    as empty.  Turns without conv_id form one conversation.  An empty table gives no rows.

    The texts of one conversation pass through one task when they are written out, one batch at a time.
    """
    turns = turns.select(
        *[F.col(c).cast("long").alias(c) for c in ("conv_id", "turn")], *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]
    )
    blocks = (
        _judged_turns(turns)
        .groupBy("conv_id", F.shiftright("place", 8).alias("block"))
        .agg(F.array_sort(F.collect_list(F.struct("place", "turn", "role", "fault"))).alias("parts"))
    )
    blocks = saved(blocks, "turn-blocks")
    same = Window.partitionBy("conv_id")
    places = blocks.select(
        F.col("conv_id").alias("_conv"), F.col("block").alias("_block"),
        (F.row_number().over(same.orderBy("block")) - 1).alias("_rank"), F.count(F.lit(1)).over(same).alias("_blocks"),
    )
    places = saved(places.where("_blocks > 1"), "long-conversations")
    most = places.agg(F.max("_blocks")).first()[0] or 1
    blocks = blocks.join(places, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("block") == F.col("_block")), "left")
    solved = _solved(
        blocks.withColumns({"rank": F.coalesce("_rank", F.lit(0)).cast("long"), "blocks": F.coalesce("_blocks", F.lit(1))}), of_turns=True
    )
    while most > 1:
        solved = saved(solved, "solved-blocks")
        most = -(-most // BLOCKS_JOINED)
        joined = (
            solved.where("blocks > 1")
            .withColumn("_part", F.struct("rank", *_BLOCK.names[3:]))
            .groupBy("conv_id", F.expr(f"rank div {BLOCKS_JOINED}").alias("rank"), F.ceil(F.col("blocks") / BLOCKS_JOINED).alias("blocks"))
            .agg(F.array_sort(F.collect_list("_part")).alias("parts"))
        )
        solved = solved.where("blocks = 1").unionByName(_solved(joined, of_turns=False))
    found = saved(solved, "repairs").select(
        "conv_id",
        F.coalesce(F.col("last_turn") - F.col("first_turn") + 1 - F.col("n_turns"), F.lit(0)).alias("gaps"),
        "blank", "duplicate", "truncated", "illegal", F.col("steps")[0]["cost"].alias("cost"), F.col("steps")[0]["audit"].alias("audit"),
    )
    return Repair(found, _edited(turns, found))


_EDITED = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), *((c, pa.string()) for c in ("role", "text", "edit"))])


def _edited(turns: DataFrame, found: DataFrame) -> DataFrame:
    """The turns after their conversation's edits; the audit travels ahead of the turns it is for."""
    plans = found.select("conv_id", F.lit(None).cast("long").alias("turn"), F.lit(None).cast("string").alias("role"), F.col("audit").alias("text"))
    rows = plans.withColumn("is_turn", F.lit(False)).unionByName(turns.withColumn("is_turn", F.lit(True)))
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", "is_turn", *_ORDER[1:])

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        audit, at, place, last = "", 0, 0, ""

        def inserted(conv_id) -> Iterator[tuple]:
            nonlocal at, place, last
            while at < len(audit) and audit[at] == "I":
                last = _NEXT[last]
                yield conv_id, place, _ROLES[last], "", "I"
                at, place = at + 1, place + 1

        for batch in batches:
            out = []
            for conv_id, is_turn, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "is_turn", "role", "text")), strict=True):
                if not is_turn:
                    audit, at, place, last = text, 0, 0, ""
                    out += inserted(conv_id)
                    continue
                letter, at = audit[at], at + 1
                if letter != "D":
                    role = _ROLES[_NEXT[last]] if letter == "R" else role
                    last = role[0]
                    out.append((conv_id, place, role, text, letter))
                    place += 1
                out += inserted(conv_id)
            if out:
                columns = zip(*out, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _EDITED.types, strict=True)], schema=_EDITED)

    return rows.mapInArrow(edit, "conv_id long, place long, role string, text string, edit string")


def turn_digests(repair: Repair) -> DataFrame:
    """(conv_id, sha256) over the repaired ``role:text`` lines of each conversation that has any turn left."""

    def lines(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text")), strict=True)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for conv_id, rows in groupby(lines(batches), key=lambda row: row[0]):
            total = hashlib.sha256()
            for k, (_, role, text) in enumerate(rows):
                total.update(f"{chr(10) if k else ''}{role}:{text}".encode())
            yield pa.RecordBatch.from_arrays([pa.array([conv_id], pa.int64()), pa.array([total.hexdigest()])], names=["conv_id", "sha256"])

    return repair.turns.mapInArrow(digest, "conv_id long, sha256 string")
