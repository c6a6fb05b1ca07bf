"""Removal of repeated passages, and the audit of filter orders, against brute
force on made-up rows: nulls, odd white space, repeats and repeated ids."""

import random
import re
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from ledgerweave.llm import filteraudit, passages

COLUMNS = "doc_id long, text string, n_words string, spans double, owner string, lang string"


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(3)
    parts = [" ".join(rng.choice("abcdefgh") for _ in range(size)) for size in (4, 7, 12, 30, 90)]
    parts += ["x " * 40, "é ü\x1fö", "\t\n\v ", "Ab# c", "one\ttwo\nthree"]
    rows = [(number, " ".join(rng.choice(parts) for _ in range(rng.randrange(7)))) for number in range(400)]
    rows += [(1000, None), (1001, ""), (1002, "w " * 60_000), (1003, rows[9][1]), (5, parts[4] + " again"),
             (None, parts[3] + " " + parts[4]), (1003, rows[9][1])]
    rng.shuffle(rows)
    frame = spark.createDataFrame([(*row, "n", 0.5, "o", rng.choice(["de", "en", None])) for row in rows], COLUMNS)
    return frame.repartition(5).cache()


@pytest.mark.parametrize("length, slice_bytes", [(20, 1 << 23), (20, 2000), (3, 1 << 23)])
def test_removed_passages(docs, length, slice_bytes, monkeypatch):
    monkeypatch.setattr(passages, "SLICE_BYTES", slice_bytes)
    rows = docs.select("doc_id", "text", F.hash("text").alias("twin")).collect()
    seen, expected = {}, Counter()
    results = {}
    for doc, text, twin in sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0, row[2])):
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode())
        gone = bytearray(len(words))
        for at in range(len(words) - length + 1):
            if seen.setdefault(tuple(words[at:at + length]), (doc, twin, at)) != (doc, twin, at):
                gone[at:at + length] = b"\1" * length
        removed = tuple(match.span() for match in re.finditer(b"\1+", gone))
        kept = b" ".join(word for word, flag in zip(words, gone) if not flag).decode()
        expected[doc, len(words), removed, kept] += 1
    found = Counter((row.doc_id, row.n_words, tuple(map(tuple, row.removed)), row.kept)
                    for row in passages.without_repeated_passages(docs, length).collect())
    assert found == expected


def test_no_documents(spark):
    nothing = spark.createDataFrame([], COLUMNS)
    assert passages.without_repeated_passages(nothing).count() == 0


def test_path_counts():
    edges = filteraudit.path_counts(4)
    taken = Counter((sum(1 << f for f in order[:step]), order[step])
                    for order in permutations(range(4)) for step in range(4))
    assert edges == taken


def test_every_order(spark, docs):
    marks = spark.createDataFrame([(number, number % 3 == 0) for number in range(300)], "doc_id long, good boolean")
    failures = {"S": F.length(F.coalesce("text", F.lit(""))) < 60, "H": F.coalesce("text", F.lit("")).contains("#")}
    groups = filteraudit.count_failures(docs, failures, F.coalesce("lang", F.lit("")), marks)
    found = {(row.part, row.filter_order, row.step): tuple(row[3:])
             for row in filteraudit.audit_orders(groups, "SHC", ["good"]).collect()}
    rows = [(row.doc_id, row.text or "", row.lang or "") for row in docs.collect()]
    first = {}
    for doc, text, _ in sorted((row for row in rows if row[0] is not None), key=lambda row: row[0]):
        first.setdefault(text, doc)
    parts = {}
    for doc, text, part in rows:
        fails = {"S": len(text) < 60, "H": "#" in text, "C": doc is not None and doc > first[text]}
        parts.setdefault(part, []).append((fails, doc is not None and doc < 300 and doc % 3 == 0))
    expected, shapley = {}, Counter()
    for part, members in parts.items():
        for order in permutations("SHC"):
            alive = members
            for step, name in enumerate(order, 1):
                gone = [member for member in alive if member[0][name]]
                alive = [member for member in alive if not member[0][name]]
                failing = [member for member in members if member[0][name]]
                shapley[part, name] += len(gone)
                expected[part, "".join(order), step] = (
                    len(alive), len(gone), len(failing) - len(gone),
                    sum(sum(fails.values()) == 1 for fails, _ in failing), sum(good for _, good in gone))
    assert found == {key: (*row, shapley[key[0], key[1][key[2] - 1]]) for key, row in expected.items()}
    nothing = filteraudit.count_failures(docs.limit(0), failures, F.lit("all"), marks)
    assert filteraudit.audit_orders(nothing, "SHC", ["good"]).count() == 0
