"""Conversation repair against exhaustive search, on made-up turns."""

import hashlib
import heapq
import random
import re
from itertools import groupby

import pytest

from ledgerweave.llm import conversations as conv

COLUMNS = "conv_id long, turn long, role string, text string, cost string, audit double"


def searched(turns):
    """Cheapest edits by uniform-cost search over whole edit strings; ``turns``
    are (role initial, must go, truncated)."""
    queue = [(0, "", 0, "")]
    while True:
        cost, edits, at, roles = heapq.heappop(queue)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, edits
        options = [("I", 5, role, 0) for role in "ua"]
        if at < len(turns):
            role, gone, cut = turns[at]
            options.append(("D", 2, "", 1))
            if not gone:
                options += [("K", 5 * cut, role, 1)] + [("R", 1 + 5 * cut, new, 1) for new in "ua"]
        for letter, more, role, step in options:
            if re.fullmatch("s?(ua)*u?", roles + role):
                heapq.heappush(queue, (cost + more, edits + letter, at + step, roles + role))


def test_cheapest_edits_equal_exhaustive_search():
    rng = random.Random(5)
    for size in (0, 1, 2, 3, 4, 5, 6, 7, 9) * 12:
        turns = [(rng.choice("suax"), rng.random() < 0.2, rng.random() < 0.3) for _ in range(size)]
        symbols = bytes(conv.GONE if gone else "xsua".index(role) + 4 * cut for role, gone, cut in turns)
        assert conv.cheapest_edits(symbols) == searched(turns), turns


def expected(rows):
    rows = sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0, row[1] or "", row[2] or ""))
    seen, turns, counts = set(), [], {"blank": 0, "duplicate": 0, "truncated": 0}
    for _, role, text in rows:
        shown = re.sub(r"[\x20\x09-\x0D]+$", "", text or "")
        fault = ("blank" if not shown.lstrip(" \t\n\v\f\r") else "duplicate" if (role, text) in seen
                 else None if shown[-1] in ".!?" else "truncated")
        seen.add((role, text))
        if fault:
            counts[fault] += 1
        turns.append(((role or "x")[:1], fault in ("blank", "duplicate"), fault == "truncated"))
    numbers = [row[0] for row in rows if row[0] is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    cost, audit = searched(turns)
    out, rest = [], iter(rows)
    for letter in audit:
        due = "assistant" if out and out[-1][0][0] == "u" else "user"
        _, role, text = (None, due, "") if letter == "I" else next(rest)
        if letter != "D":
            out.append((role if letter == "K" else due, text))
    return (gaps, *counts.values(), illegal, cost, audit), out


@pytest.fixture(scope="module")
def turns(spark):
    rng = random.Random(6)
    texts = ["Yes.", "No", "What is it? \n", " \t", "", None, "Two lines.\nEnd!", "Wait, no..", "é?"]
    rows = [(number % 70, rng.choice([None, *range(9)]), rng.choice(["user", "assistant", "assistant", "system", None, "bot"]),
             rng.choice(texts)) for number in range(420)]
    rows += [(None, 3, "user", "No id."), (None, 4, "assistant", "None here."), (900, 1, "user", "x" * 100_000 + ".")]
    return rows, spark.createDataFrame([(*row, "c", 0.5) for row in rows], COLUMNS)


def test_reports_and_repaired_turns(turns):
    rows, frame = turns
    audits = conv.audit_conversations(frame)
    found = {row[0]: tuple(row[1:]) for row in audits.collect()}
    repaired = conv.repaired_conversations(frame, audits)
    digests = {row.conv_id: row.sha256 for row in conv.conversation_digests(repaired).collect()}
    kept = {key: [(row.role, row.text) for row in group]
            for key, group in groupby(repaired.collect(), key=lambda row: row.conv_id)}
    rows = sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0))
    for key, group in groupby(rows, key=lambda row: row[0]):
        report, out = expected([row[1:] for row in group])
        assert found.pop(key) == report
        assert kept.get(key, []) == out
        if out:
            lines = "\n".join(f"{role}:{text}" for role, text in out)
            assert digests[key] == hashlib.sha256(lines.encode()).hexdigest()
    assert not found


def test_empty_table(spark):
    nothing = spark.createDataFrame([], COLUMNS)
    audits = conv.audit_conversations(nothing)
    assert audits.count() == 0
    assert conv.conversation_digests(conv.repaired_conversations(nothing, audits)).count() == 0
