"""The landed-line parser against Python's csv module as a brute force."""

import csv
import io
import os
import re
from collections import Counter, defaultdict

import duckdb
import pytest

from ledgerweave.sources.landed import parsed_records

from ledgerweave.sources.landed import (header_report, landed_records, malformed_report,
                                        read_landed_files)

EXPECTED = {"clients": ["id", "first_name", "last_name", "email", "country"],
            "financials": ["id", "btc_a", "cc_t", "cc_n"]}

# Made-up landed files: a byte order mark, reordered header, quoted commas,
# doubled quotes, a value spanning three lines, empty lines, ragged rows,
# ids with leading zeros, blanks and junk.
FILES = {
    "clients/a.csv": [
        "\ufeffid,first_name,last_name,email,country",
        '00712,"Ann, Jr",Lee,ann@example.com,Netherlands',
        "",
        ',Bob,"Say ""hi""",bob@example.com, United Kingdom',
        'n/a,"multi',
        "",
        'line",Cruz,c@example.com,France',
        "42,Dee,Fox,d@example.com",
        "43,Eve,Gil,e@example.com,Spain,extra",
        "99999999999999999999,Fay,Hu,f@example.com,Italy",
    ],
    "clients/b.csv": [
        "email,country,id,last_name,first_name",
        'g@example.com,"Curaçao",7,Ito,"Gus"',
        '"",,8,,',
    ],
    "clients/c.csv": ["id,name,email", "1,Zed,z@example.com"],
    "financials/x.csv": [
        "id,cc_t,btc_a,cc_n",
        "1,visa,1AbC,4111 1111",
        '2," visa","bc1q",',
        "007,jcb",
    ],
}


def _lines_frame(spark, files):
    rows = [(name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


def _to_long(value):
    if value is not None and re.fullmatch(r"[0-9]+", value) and int(value) < 2 ** 63:
        return int(value)
    return None


def brute_force(files):
    """Parse each file with csv.reader; returns typed rows and malformed rows."""
    typed = defaultdict(Counter)
    malformed = Counter()
    for name, lines in files.items():
        kind = name.split("/")[0]
        reader = csv.reader(io.StringIO("\n".join(lines), newline=""))
        records, consumed = [], 0
        for record in reader:
            first = consumed + 1
            consumed = reader.line_num
            if record:
                records.append((first, record))
        header = [records[0][1][0].lstrip("\ufeff")] + records[0][1][1:]
        for line_no, record in records[1:]:
            if len(record) < len(header):
                malformed[(name, line_no, "too_few_fields")] += 1
            if len(record) > len(header):
                malformed[(name, line_no, "too_many_fields")] += 1
            pos = header.index("id") if "id" in header else None
            raw = record[pos] if pos is not None and pos < len(record) else None
            if not raw:
                malformed[(name, line_no, "missing_id")] += 1
            elif _to_long(raw) is None:
                malformed[(name, line_no, "bad_id")] += 1
            wanted = EXPECTED[kind]
            if all(c in header for c in wanted):
                values = []
                for c in wanted:
                    i = header.index(c)
                    v = record[i] if i < len(record) and record[i] != "" else None
                    values.append(_to_long(v) if c == "id" else v)
                typed[kind][(name, *values)] += 1
    return typed, malformed


@pytest.mark.parametrize("chunk_lines", [2, 3, 1 << 16])
def test_parser_matches_csv_module(spark, chunk_lines):
    lines = _lines_frame(spark, FILES)
    typed, malformed = brute_force(FILES)
    for kind in ("clients", "financials"):
        got = Counter(tuple(r) for r in read_landed_files(lines, kind, chunk_lines=chunk_lines)
                      .collect())
        assert got == typed[kind]
    got = Counter(tuple(r) for r in malformed_report(lines, chunk_lines).collect())
    assert got == malformed


def test_multi_line_record_keeps_line_breaks(spark):
    lines = _lines_frame(spark, FILES)
    records = {(r.file_name, r.record_line): r.record for r in landed_records(lines, 2)[0].collect()}
    assert records[("clients/a.csv", 5)] == 'n/a,"multi\n\nline",Cruz,c@example.com,France'
    assert ("clients/a.csv", 3) not in records


def test_header_report(spark):
    report = {r.file_name: r for r in header_report(_lines_frame(spark, FILES)).collect()}
    a, b, c = report["clients/a.csv"], report["clients/b.csv"], report["clients/c.csv"]
    assert a.header_columns == EXPECTED["clients"] and a.has_all and a.in_order
    assert a.data_records == 6
    assert b.has_all and not b.in_order and b.data_records == 2
    assert not c.has_all and not c.in_order
    assert report["financials/x.csv"].kind == "financials"


def test_selected_columns_only(spark):
    out = read_landed_files(_lines_frame(spark, FILES), "clients", columns=["id", "email", "country"])
    assert out.columns == ["id", "email", "country"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_parser_on_landed_tables(spark, data_root, folder):
    path = os.path.join(data_root, folder, "landing_lines.parquet")
    files = defaultdict(list)
    for name, _, line in duckdb.sql(
            f"SELECT file_name, line_no, line FROM read_parquet('{path}') ORDER BY 1, 2").fetchall():
        files[name].append(line)
    typed, malformed = brute_force(files)
    lines = spark.read.parquet(path)
    for kind in ("clients", "financials"):
        got = Counter(tuple(r) for r in read_landed_files(lines, kind).collect())
        assert got == typed[kind]
    assert Counter(tuple(r) for r in malformed_report(lines).collect()) == malformed


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_landed_collation_matches_brute_force(spark, data_root, folder):
    from ledgerweave.plans import jobs

    path = os.path.join(data_root, folder, "landing_lines.parquet")
    files = defaultdict(list)
    for name, _, line in duckdb.sql(
            f"SELECT file_name, line_no, line FROM read_parquet('{path}') ORDER BY 1, 2").fetchall():
        files[name].append(line)
    typed, _ = brute_force(files)
    financial_by_id = defaultdict(list)
    for (_, fid, btc, cct, _), n in typed["financials"].items():
        if fid is not None:
            financial_by_id[fid] += [(btc, cct)] * n
    expected = Counter()
    for (_, cid, _, _, email, country), n in typed["clients"].items():
        if cid is not None and country in ("Netherlands", "United Kingdom"):
            for btc, cct in financial_by_id[cid]:
                expected[(cid, email, country, btc, cct)] += n
    got = Counter(tuple(r) for r in jobs.collate_landed_files(spark, os.path.join(data_root, folder))
                  .collect())
    assert got == expected


def test_load_reconciliation(spark):
    from ledgerweave.sources.landed import load_reconciliation

    _, malformed = brute_force(FILES)
    report = {r.file_name: r for r in load_reconciliation(_lines_frame(spark, FILES)).collect()}
    for name in FILES:
        quarantined = len({(f, n) for f, n, _ in malformed if f == name})
        assert report[name].quarantined == quarantined
    assert report["clients/a.csv"].data_records == report["clients/a.csv"].loaded == 6
    assert report["clients/c.csv"].data_records == 1 and report["clients/c.csv"].loaded == 0
    assert report["financials/x.csv"].kind == "financials"


def _tables_files(data_root, folder):
    path = os.path.join(data_root, folder, "landing_lines.parquet")
    files = defaultdict(list)
    for name, _, line in duckdb.sql(
            f"SELECT file_name, line_no, line FROM read_parquet('{path}') ORDER BY 1, 2").fetchall():
        files[name].append(line)
    return path, files


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_header_report_matches_brute_force(spark, data_root, folder):
    from ledgerweave.plans import jobs

    _, files = _tables_files(data_root, folder)
    got = {r.file_name: r for r in jobs.check_landed_headers(spark, os.path.join(data_root, folder))
           .collect()}
    assert set(got) == set(files)
    for name, lines in files.items():
        kind = name.split("/")[0]
        header = lines[0].lstrip("\ufeff").split(",")
        records = [r for r in csv.reader(io.StringIO("\n".join(lines), newline="")) if r]
        row = got[name]
        assert row.kind == kind and row.header_columns == header
        assert row.has_all == all(c in header for c in EXPECTED[kind])
        assert row.in_order == (header == EXPECTED[kind])
        assert row.data_records == len(records) - 1


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_landed_stage_counts_match_brute_force(spark, data_root, folder):
    from ledgerweave.plans import jobs

    _, files = _tables_files(data_root, folder)
    typed, _ = brute_force(files)
    clients = typed["clients"]
    financial_ids = Counter()
    for (_, fid, _, _, _), n in typed["financials"].items():
        if fid is not None:
            financial_ids[fid] += n
    countries = ("Netherlands", "United Kingdom")
    filtered = sum(n for (_, _, _, _, _, country), n in clients.items() if country in countries)
    joined = sum(n * financial_ids[cid] for (_, cid, _, _, _, country), n in clients.items()
                 if country in countries and cid is not None)
    got = {r.stage: r.row_count for r in
           jobs.landed_collation_stage_counts(spark, os.path.join(data_root, folder)).collect()}
    assert got == {"clients": sum(clients.values()), "financials": sum(typed["financials"].values()),
                   "filtered": filtered, "joined": joined}


@pytest.mark.parametrize("chunk_lines", [2, 3, 1000])
def test_quotes_follow_the_csv_rule(spark, chunk_lines):
    """Made-up records: quotes inside plain fields, and a value of many quotes."""
    import csv
    text = ('id,first_name,last_name,email,country\n1,Ann 5" x,b,c,d\n2,"two\nlines, ""x""",b,c,d\n'
            '3,a"b"c",d,e,f\n4,"",b,"x\n\ny",d\n5,b,c,d"e,"' + '""' * 50_000 + '"\n6,a,b,c,d')
    lines = spark.createDataFrame([("clients/a.csv", n, line) for n, line in enumerate(text.split("\n"), 1)],
                                  "file_name string, line_no long, line string")
    found = [row["values"] for row in parsed_records(lines, chunk_lines=chunk_lines).orderBy("line_no").collect()]
    assert found == list(csv.reader(text.splitlines(keepends=True)))[1:]


def test_lines_without_quotes_are_read_once_and_never_shuffled(spark, data_root):
    from ledgerweave.plans import jobs

    found = jobs.read_client_files(spark, os.path.join(data_root, "sf0.01"))
    found.collect()
    plan = found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert plan.count("FileScan parquet") == 1
    # The scan's branch of the union, up to the next branch, has no exchange.
    branch = plan[:plan.index("FileScan parquet")].splitlines()
    union = max(number for number, line in enumerate(branch) if "Union" in line)
    assert not [line for line in branch[union:] if "Exchange" in line or "ShuffleQueryStage" in line]


def test_fields_that_run_over_chunks_and_to_the_end(spark):
    """Made-up files: a quoted field over several chunks with blank lines in it,
    and one that is never closed."""
    texts = {"clients/a.csv": 'id,first_name\n1,"a\n\nb\nc,""d""\n\n\n"\n2,b\n\n3,"x\ny"\n4,z',
             "clients/b.csv": 'id,first_name\n1,a\n2,"b\nc\n\nd,e'}
    rows = [(name, n, line) for name, text in texts.items() for n, line in enumerate(text.split("\n"), 1)]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    for chunk_lines in (1, 2, 3, 100):
        found = {(row.file_name, row.record_line): row.record for row in landed_records(lines, chunk_lines)[0].collect()}
        assert found == {
            ("clients/a.csv", 1): "id,first_name", ("clients/a.csv", 2): '1,"a\n\nb\nc,""d""\n\n\n"',
            ("clients/a.csv", 9): "2,b", ("clients/a.csv", 11): '3,"x\ny"', ("clients/a.csv", 13): "4,z",
            ("clients/b.csv", 1): "id,first_name", ("clients/b.csv", 2): "1,a", ("clients/b.csv", 3): '2,"b\nc\n\nd,e'}
