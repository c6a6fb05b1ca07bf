"""Streaming jobs: final results equal the batch jobs, across restarts."""

import datetime
import os
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

from ledgerweave.plans.collation import collate
from ledgerweave.sources.landed import read_landed_files
from ledgerweave.streaming.financials import read_collated_output, start_financials_collation
from ledgerweave.streaming.landed import (read_collated_batches, read_loaded,
                                          start_landed_collation, start_landed_loader)

COUNTRIES = ["Netherlands", "United Kingdom"]
T0 = datetime.datetime(2026, 3, 1)


def _financial_file(folder, name, rows):
    table = pa.table({
        "id": pa.array([r[0] for r in rows], pa.int64()),
        "btc_a": [r[1] for r in rows], "cc_t": [r[2] for r in rows],
        "cc_n": [None] * len(rows), "amount": pa.array([1.0] * len(rows), pa.float64()),
        "recorded_at": pa.array([T0 - datetime.timedelta(days=r[3]) for r in rows], pa.timestamp("us")),
        "ingested_at": pa.array([T0] * len(rows), pa.timestamp("us")),
    })
    pq.write_table(table, os.path.join(folder, name))


def _multiset(df):
    return Counter(tuple(r) for r in df.collect())


def test_financial_stream_resumes_without_loss_or_doubles(spark, scratch):
    clients = spark.createDataFrame(
        [(1, "a@x.test", "Netherlands"), (1, "a2@x.test", "Netherlands"),
         (2, "b@x.test", "United Kingdom"), (3, "c@x.test", "France"), (None, "n@x.test", "Netherlands")],
        "id long, email string, country string")
    source, out, checkpoint = (os.path.join(scratch, n) for n in ("in", "out", "cp"))
    os.makedirs(source)
    first = [(1, "w1", "visa", 0), (2, "w2", "jcb", 40), (None, "w0", "visa", 0)]
    second = [(1, "w3", None, 90), (1, "w3", None, 90), (3, "w4", "visa", 0), (9, "w9", "visa", 0)]
    _financial_file(source, "a.parquet", first)
    start_financials_collation(spark, source, clients, out, checkpoint, COUNTRIES).awaitTermination()
    _financial_file(source, "b.parquet", second)
    # A restart from the same checkpoint takes only the new file.
    start_financials_collation(spark, source, clients, out, checkpoint, COUNTRIES).awaitTermination()
    start_financials_collation(spark, source, clients, out, checkpoint, COUNTRIES).awaitTermination()
    every = spark.read.parquet(source)
    expected = collate(clients, every, COUNTRIES)
    assert _multiset(read_collated_output(spark, out)) == _multiset(expected)
    assert sum(_multiset(expected).values()) == 7


def test_financial_stream_joins_clients_that_arrive_while_it_runs(spark, scratch):
    source, table, out, checkpoint = (os.path.join(scratch, n) for n in ("in", "clients", "out", "cp"))
    os.makedirs(source)
    schema = "id long, email string, country string"
    spark.createDataFrame([(1, "", "Netherlands")], schema).write.parquet(table)
    opened = []

    def clients(session):
        opened.append(1)
        if len(opened) == 3:  # the first call checks the paths, the second is batch 0
            session.createDataFrame([(2, None, "Netherlands")], schema).write.mode("append").parquet(table)
        return session.read.parquet(table)

    for number, rows in enumerate([[(1, "w1", "visa", 0)] * 40, [(1, "", None, 0), (2, "w2", "", 0)]]):
        _financial_file(source, f"{number}.parquet", rows)
        os.utime(os.path.join(source, f"{number}.parquet"), (1_700_000_000 + number,) * 2)
    start_financials_collation(spark, source, clients, out, checkpoint, COUNTRIES,
                               max_files_per_trigger=1).awaitTermination()
    assert _multiset(read_collated_output(spark, out)) == {
        (1, "", "Netherlands", "w1", "visa"): 40, (1, "", "Netherlands", "", None): 1,
        (2, None, "Netherlands", "w2", ""): 1}


# Made-up landed files; the financial file lands before the client file
# that matches it, and one client record spans two lines.
CLIENT_FILE = ["id,first_name,last_name,email,country",
               '1,Ann,Lee,a@x.test,Netherlands', '2,"Bo\nb",Fox,b@x.test,United Kingdom',
               '3,Cy,Gil,c@x.test,France', '007,Di,Ho,d@x.test,Netherlands']
FINANCIAL_FILE = ["id,cc_t,btc_a,cc_n", "1,visa,w1,4111", "2,jcb,w2,", "7,visa,w7,", ",visa,w0,"]
LATE_FINANCIAL_FILE = ["id,btc_a,cc_t,cc_n", "1,w9,mastercard,", "5,w5,visa,"]


def _lines_file(folder, name, files):
    rows = [(f, i + 1, line) for f, lines in files.items()
            for i, line in enumerate("\n".join(lines).split("\n"))]
    pq.write_table(pa.table({"file_name": [r[0] for r in rows],
                             "line_no": pa.array([r[1] for r in rows], pa.int64()),
                             "line": [r[2] for r in rows]}), os.path.join(folder, name))


def test_landed_collation_joins_across_arrival_order(spark, scratch):
    source, state, out, checkpoint = (os.path.join(scratch, n) for n in ("in", "st", "out", "cp"))
    os.makedirs(source)
    arrivals = [{"financials/1.csv": FINANCIAL_FILE}, {"clients/1.csv": CLIENT_FILE},
                {"financials/2.csv": LATE_FINANCIAL_FILE}]
    for i, files in enumerate(arrivals):
        _lines_file(source, f"{i}.parquet", files)
        start_landed_collation(spark, source, state, out, checkpoint, COUNTRIES).awaitTermination()
    start_landed_collation(spark, source, state, out, checkpoint, COUNTRIES).awaitTermination()
    lines = spark.read.parquet(source)
    expected = collate(read_landed_files(lines, "clients", ["id", "email", "country"]),
                       read_landed_files(lines, "financials", ["id", "btc_a", "cc_t"]), COUNTRIES)
    got = _multiset(read_collated_batches(spark, out))
    assert got == _multiset(expected)
    assert sorted(k[0] for k in got.elements()) == [1, 1, 2, 7]


def test_landed_loader_reads_each_file_once(spark, scratch):
    source, out, checkpoint = (os.path.join(scratch, n) for n in ("in", "out", "cp"))
    os.makedirs(source)
    _lines_file(source, "0.parquet", {"clients/1.csv": CLIENT_FILE})
    start_landed_loader(spark, source, out, checkpoint).awaitTermination()
    _lines_file(source, "1.parquet", {"clients/2.csv": CLIENT_FILE[:2], "financials/1.csv": FINANCIAL_FILE})
    start_landed_loader(spark, source, out, checkpoint).awaitTermination()
    start_landed_loader(spark, source, out, checkpoint).awaitTermination()
    expected = read_landed_files(spark.read.parquet(source), "clients")
    assert _multiset(read_loaded(spark, out)) == _multiset(expected)
    assert sum(_multiset(expected).values()) == 5


def test_landed_collation_opens_only_the_buckets_it_needs(spark, scratch):
    """Stored files of other buckets are spoiled on purpose: nobody may read them."""
    source, state, out, checkpoint = (os.path.join(scratch, n) for n in ("in", "st", "out", "cp"))
    os.makedirs(source)
    _lines_file(source, "0.parquet", {"clients/1.csv": CLIENT_FILE, "financials/1.csv": FINANCIAL_FILE})
    start_landed_collation(spark, source, state, out, checkpoint, COUNTRIES).awaitTermination()
    needed = spark.sql("SELECT pmod(hash(1L), 64) AS b").first().b
    spoiled = 0
    for folder, _, names in os.walk(state):
        for name in names:
            if name.endswith(".parquet") and f"bucket={needed}" not in folder.split(os.sep):
                os.remove(os.path.join(folder, f".{name}.crc"))
                with open(os.path.join(folder, name), "w") as file:
                    file.write("not a Parquet file")
                spoiled += 1
    assert spoiled > 2
    _lines_file(source, "1.parquet", {"financials/2.csv": LATE_FINANCIAL_FILE[:2]})
    start_landed_collation(spark, source, state, out, checkpoint, COUNTRIES).awaitTermination()
    assert sorted(row.bitcoin_address for row in read_collated_batches(spark, out).collect()) == ["w1", "w2", "w7", "w9"]
