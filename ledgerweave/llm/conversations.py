"""Repair of conversations whose turns are missing, doubled, cut or misattributed.

A well-formed conversation has an optional system turn and then pairs of user
and assistant.  Turns can be kept, given another role or deleted, and empty
ones inserted, each at a cost; the cheapest edits win.

What the turns from some place on cost depends only on the state reached there
(nothing yet, after system, after user, after assistant), so the rest of a
conversation is one vector of four costs.  Less their minimum only a few
vectors exist, and blocks of ``BLOCK`` turns turn one into another.  These
steps are worked out once for each vector and block: a conversation is read
from its end by one lookup per block, then each block is expanded backward to
trace its edits forward, taking the least letter where several are cheapest.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .textarrays import column_types

BLOCK = 4
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5
START, SYSTEM, USER, ASSISTANT = range(4)
#: The state after a turn of the role that is due next; inserted turns and
#: turns with a new role are always of that role.
_DUE = (USER, USER, ASSISTANT, USER)
#: Symbols are the role's state, plus 4 for truncated turns; roles other than
#: the three count as START, which no kept turn leads to.
GONE = 8

Costs = tuple[int, int, int, int]


def _edits(symbol: int, state: int) -> Iterator[tuple[str, int, int]]:
    """Letter, cost and next state of every edit of a turn."""
    yield "D", DELETE, state
    if symbol != GONE:
        role, extra = symbol % 4, TRUNCATED * (symbol // 4)
        if role == _DUE[state] or (role == SYSTEM and state == START):
            yield "K", KEEP + extra, role
        yield "R", REROLE + extra, _DUE[state]


def _with_inserts(costs: list[int]) -> Costs:
    for _ in range(2):  # no repair inserts more than two turns in a row
        costs = [min(cost, INSERT + costs[_DUE[state]]) for state, cost in enumerate(costs)]
    return tuple(costs)


_END = _with_inserts([0, 1 << 20, 1 << 20, 0])


@lru_cache(maxsize=None)
def _before(symbol: int, after: Costs) -> Costs:
    return _with_inserts([min(cost + after[to] for _, cost, to in _edits(symbol, state)) for state in range(4)])


@lru_cache(maxsize=None)
def _block_step(block: bytes, after: Costs) -> tuple[int, Costs]:
    """The costs before a block: their minimum, and what each exceeds it by."""
    for symbol in reversed(block):
        after = _before(symbol, after)
    least = min(after)
    return least, tuple(cost - least for cost in after)


@lru_cache(maxsize=None)
def _block_trace(block: bytes, after: Costs, state: int) -> tuple[str, int]:
    """The least letters among the cheapest edits of a block, and the state behind it."""
    costs = [after]
    for symbol in reversed(block):
        costs.append(_before(symbol, costs[-1]))
    letters = ""
    for symbol, rest in zip(block, reversed(costs[:-1])):
        here = _before(symbol, rest)
        while True:
            steps = [(letter, to) for letter, cost, to in _edits(symbol, state) if cost + rest[to] == here[state]]
            if here[state] == INSERT + here[_DUE[state]]:
                steps.append(("I", None))
            letter, to = min(steps)
            letters += letter
            if to is not None:
                state = to
                break
            state = _DUE[state]
    return letters, state


def cheapest_edits(symbols: bytes) -> tuple[int, str]:
    """The least cost of a repair, and its edits in order: D(elete), I(nsert),
    K(eep), R(erole); the least string of all that cost the same."""
    blocks = [symbols[at:at + BLOCK] for at in range(0, len(symbols), BLOCK)]
    least = min(_END)
    total, rests = least, [tuple(cost - least for cost in _END)]
    for block in reversed(blocks):
        cost, rest = _block_step(block, rests[-1])
        total += cost
        rests.append(rest)
    total += rests.pop()[START]
    letters, state = [], START
    for block in blocks:
        found, state = _block_trace(block, rests.pop(), state)
        letters.append(found)
    while state in (SYSTEM, USER):
        letters.append("I")
        state = _DUE[state]
    return total, "".join(letters)


def _audit(turns: array, unnumbered: int, roles: bytearray, faults: bytearray, contents: array) -> tuple:
    """Gaps, faults, adjacent roles out of order, cost and edits of one conversation."""
    numbers = np.frombuffer(turns, np.int64)[unnumbered:]
    gaps = int(numbers[-1] - numbers[0] + 1 - np.count_nonzero(np.diff(numbers)) - 1) if len(numbers) else 0
    role, fault = np.frombuffer(roles, np.uint8), np.frombuffer(faults, np.uint8)
    again = np.ones(len(role), dtype=bool)
    again[np.unique(np.frombuffer(contents, np.int64), return_index=True)[1]] = False
    blank, cut = fault == 2, fault == 1
    again &= ~blank
    cut &= ~again
    pair = role[:-1] * 4 + role[1:]
    illegal = np.count_nonzero(~np.isin(pair, (SYSTEM * 4 + USER, USER * 4 + ASSISTANT, ASSISTANT * 4 + USER)))
    symbols = np.where(blank | again, GONE, role + 4 * cut).astype(np.uint8)
    return (gaps, *(int(np.count_nonzero(flags)) for flags in (blank, again, cut)), int(illegal),
            *cheapest_edits(symbols.tobytes()))


_REPORT = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")


def _audit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reports on conversations that arrive turn by turn, across batches."""
    def out():
        ids, reports = zip(*done)
        return pa.RecordBatch.from_arrays(
            [pa.array(ids, kind), *(pa.array(column) for column in zip(*reports))], names=["conv_id", *_REPORT])

    done, current, held, kind = [], None, None, None
    for batch in batches:
        kind = batch.schema.field("conv_id").type
        for conv, turn, role, fault, content in zip(*(batch.column(name).to_pylist() for name in (
                "conv_id", "turn", "role", "fault", "content"))):
            if held is None or conv != current:
                if held is not None:
                    done.append((current, _audit(*held)))
                current, held = conv, [array("q"), 0, bytearray(), bytearray(), array("q")]
            held[0].append(turn or 0)
            held[1] += turn is None
            held[2].append(role)
            held[3].append(fault)
            held[4].append(content)
        if done:
            yield out()
            done = []
    if held is not None:
        done.append((current, _audit(*held)))
        yield out()


def _in_order(turns: DataFrame, *keys: str) -> DataFrame:
    """Every conversation in one partition, one turn after the other.  Spark
    sorts on disk where needed, so no conversation has to fit in memory."""
    return turns.repartition("conv_id").sortWithinPartitions("conv_id", *keys, "turn", "role", "text")


def audit_conversations(turns: DataFrame) -> DataFrame:
    """``(conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit)`` for
    each conversation of ``turns(conv_id, turn, role, text)``.

    Turns are taken by number, those without one first, ties by role and text.
    A turn counts for its first fault: ``blank`` (no text but white space),
    ``duplicate`` (its role and text came before) or ``truncated`` (doesn't end
    in a full stop, exclamation or question mark).  ``gaps`` are missing turn
    numbers, ``illegal`` adjacent turns whose roles can't follow each other.
    ``audit`` lists the cheapest edits, of ``cost`` in all.  Null texts are
    blank, null roles none of the three; rows without a ``conv_id`` form one
    conversation.  A task holds some twenty bytes for each turn of the
    conversation at hand, never its texts.
    """
    text, initial = F.coalesce("text", F.lit("")), F.substring("role", 1, 1)
    role = F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT).otherwise(START)
    fault = (F.when(~text.rlike(r"[^\x20\x09-\x0D]"), 2)
             .when(~text.rlike(r"[.!?][\x20\x09-\x0D]*\z"), 1).otherwise(0))
    return _in_order(turns.select("conv_id", F.col("turn").cast("long").alias("turn"), "role", "text")).select(
        "conv_id", "turn", role.alias("role"), fault.alias("fault"), F.xxhash64("role", "text").alias("content")
        ).mapInArrow(_audit_batches, column_types(turns, ["conv_id"]) + ", gaps long, blank long, duplicate long, "
                     "truncated long, illegal long, cost long, audit string")


def _repair_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turns after their edits; a conversation's edits come before its turns."""
    out, edits, at, current, last = [], "", 0, None, ""

    def due():
        return "assistant" if last == "u" else "user"
    for batch in batches:
        for conv, is_turn, role, text in zip(*(batch.column(name).to_pylist() for name in (
                "conv_id", "is_turn", "role", "text"))):
            if not is_turn:
                for _ in range(len(edits) - at):
                    out.append((current, due(), ""))
                    last = out[-1][1][0]
                edits, at, current, last = text, 0, conv, ""
                continue
            while edits[at] == "I":
                out.append((conv, due(), ""))
                last = out[-1][1][0]
                at += 1
            if edits[at] != "D":
                out.append((conv, role if edits[at] == "K" else due(), text))
                last = out[-1][1][0]
            at += 1
        if out:
            yield pa.RecordBatch.from_pylist([dict(zip(("conv_id", "role", "text"), row)) for row in out],
                                             schema=_turn_schema(batch))
            out = []
    for _ in range(len(edits) - at):
        out.append((current, due(), ""))
        last = out[-1][1][0]
    if out:
        yield pa.RecordBatch.from_pylist([dict(zip(("conv_id", "role", "text"), row)) for row in out],
                                         schema=_turn_schema(batch))


def _turn_schema(batch: pa.RecordBatch) -> pa.Schema:
    return pa.schema([batch.schema.field("conv_id"), ("role", pa.string()), ("text", pa.string())])


def repaired_conversations(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """``(conv_id, role, text)``: the turns after the edits of their audits.

    ``audits`` are those of ``audit_conversations`` for the same turns.  Each
    conversation lies in one partition, in order; texts pass through one by one.
    """
    rows = turns.select("conv_id", F.lit(True).alias("is_turn"), F.col("turn").cast("long").alias("turn"), "role", "text")
    edits = audits.select("conv_id", F.lit(False), F.lit(None), F.lit(None), "audit")
    return _in_order(rows.union(edits), "is_turn").select("conv_id", "is_turn", "role", "text").mapInArrow(
        _repair_batches, column_types(turns, ["conv_id"]) + ", role string, text string")


def _digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current, digest = None, None
    for batch in batches:
        done = []
        for conv, role, text in zip(*(column.to_pylist() for column in batch.columns)):
            if digest is None or conv != current:
                if digest is not None:
                    done.append((current, digest.hexdigest()))
                current, digest = conv, hashlib.sha256()
            else:
                digest.update(b"\n")
            digest.update(f"{role}:{text}".encode())
        kind = batch.schema.field("conv_id").type
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(column, t) for column, t in zip(zip(*done), (kind, pa.string()))],
                                             names=["conv_id", "sha256"])
    if digest is not None:
        yield pa.RecordBatch.from_arrays([pa.array([current], kind), pa.array([digest.hexdigest()])],
                                         names=["conv_id", "sha256"])


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """``(conv_id, sha256)`` of ``role:text`` lines, for the conversations of
    ``repaired_conversations`` that have any turns left."""
    return repaired.mapInArrow(_digest_batches, column_types(repaired, ["conv_id"]) + ", sha256 string")
