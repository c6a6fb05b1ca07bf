"""Jobs over client history, persons and the nightly run, against plain Python
over whole tables."""

import os
import re
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from ledgerweave.plans import jobs
from ledgerweave.plans.nightly import nightly_run
from ledgerweave.sources.landed import clean_records, malformed_report

COUNTRIES = ("Netherlands", "United Kingdom")
NAMES = ("client_profiles", "client_financials", "campaign_targets")


def null_last(value):
    return (value is None, value or "")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(spark, data_root, request):
    folder = os.path.join(data_root, request.param)
    rows = {name: spark.read.parquet(os.path.join(folder, f"{name}.parquet")).collect() for name in NAMES}
    exports, records = defaultdict(set), defaultdict(list)
    for row in rows["client_profiles"]:
        if row.id is not None:
            exports[row.id].add((row.exported_at, row.email, row.country))
    for row in rows["client_financials"]:
        if row.id is not None:
            records[row.id].append(row)
    return folder, rows, exports, records


def latest(exports, until=None):
    """A client's record at a time, or None."""
    known = [export for export in exports if until is None or export[0] <= until]
    if known:
        last = max(export[0] for export in known)
        return min((export for export in known if export[0] == last), key=lambda e: (null_last(e[1]), null_last(e[2])))


def audience(exports, records, campaign, then):
    until = campaign.requested_at if then else None
    found = {}
    for client, rows in exports.items():
        export = latest(rows, until)
        if (export and export[2] is not None and export[2] in (campaign.countries or []) and re.search(r"\S", export[1] or "")
                and any(until is None or row.ingested_at <= until for row in records[client])):
            found[client] = export[1]
    return found


def test_clients_as_recorded(spark, tables):
    folder, _, exports, records = tables
    expected = Counter()
    for client, rows in records.items():
        for row in rows if exports[client] else ():
            export = latest(exports[client], row.recorded_at)
            if not export:
                first = min(export[0] for export in exports[client])
                export = latest(exports[client], first)
            if export[2] in COUNTRIES:
                expected[client, export[1], export[2], row.btc_a, row.cc_t, row.recorded_at] += 1
    assert Counter(map(tuple, jobs.collate_as_recorded(spark, folder).collect())) == expected


def test_list_changes(spark, tables):
    folder, rows, exports, records = tables
    expected = set()
    for campaign in rows["campaign_targets"]:
        old, new = (audience(exports, records, campaign, then) for then in (True, False))
        for client in old.keys() | new.keys():
            before, after = old.get(client), new.get(client)
            if before != after:
                change = "joined" if before is None else "left" if after is None else "changed"
                expected.add((campaign.campaign_id, client, change, before, after))
    found = [tuple(row) for row in jobs.campaign_list_changes(spark, folder).collect()]
    assert len(found) == len(expected) and set(found) == expected


def test_response(spark, tables):
    folder, rows, exports, records = tables
    found = {row.campaign_id: tuple(row[1:]) for row in jobs.campaign_response(spark, folder).collect()}
    assert len(found) == len(rows["campaign_targets"])
    for campaign in rows["campaign_targets"]:
        clients = audience(exports, records, campaign, True)
        active, amounts = [0, 0], [0.0, 0.0]
        for client in clients:
            for late in (0, 1):
                start = campaign.requested_at - timedelta(days=30 * (1 - late))
                traded = [row for row in set(records[client]) if start <= row.recorded_at < start + timedelta(days=30)]
                active[late] += bool(traded)
                amounts[late] += sum(row.amount or 0 for row in traded)
        assert found[campaign.campaign_id] == (len(clients), *active, *(pytest.approx(amount) for amount in amounts))


def persons(pairs, ids):
    root = {client: client for client in ids}

    def find(client):
        while root[client] != client:
            client = root[client]
        return client
    first = {}
    for client, address in sorted(pairs):
        a, b = find(client), find(first.setdefault(address, client))
        root[max(a, b)] = min(a, b)
    return {client: find(client) for client in ids}


def test_persons(spark, tables):
    folder, rows, _, _ = tables
    pairs = [(row.id, ("email", row.email.lower().strip())) for row in rows["client_profiles"]
             if row.id is not None and "@" in (row.email or "")]
    pairs += [(row.id, ("wallet", row.btc_a.strip())) for row in rows["client_financials"]
              if row.id is not None and (row.btc_a or "").strip()]
    ids = {row.id for name in NAMES[:2] for row in rows[name]} - {None}
    found = {row.client_identifier: row.person_identifier for row in jobs.link_client_ids(spark, folder).collect()}
    assert found == persons(pairs, ids)


def test_persons_over_long_chains_and_shared_addresses(spark):
    """Made-up clients: a chain of shared wallets, and an address that most share."""
    from ledgerweave.plans.persons import link_client_ids

    clients = spark.createDataFrame([(n, " Shared@X.test" if n % 3 else f"{n}@x.test") for n in range(300)] + [(7, None), (None, "a@b")],
                                    "id long, email string")
    chain = [(n, f"w{n // 2}") for n in range(1000, 1200)] + [(n, f"v{(n + 1) // 2}") for n in range(1000, 1200)]
    money = spark.createDataFrame(chain + [(5000, " "), (5001, " ")], "id long, btc_a string")
    found = {row.client_identifier: row.person_identifier for row in link_client_ids(clients, money).collect()}
    assert found == {**{n: 1 if n % 3 else n for n in range(300)}, **{n: 1000 for n in range(1000, 1200)}, 5000: 5000, 5001: 5001}


def test_nightly_run_and_its_rerun(spark, tables, scratch):
    folder, rows, _, _ = tables
    lines = spark.read.parquet(os.path.join(folder, "landing_lines.parquet"))
    campaigns = spark.read.parquet(os.path.join(folder, "campaign_targets.parquet"))
    found = [tuple(map(str, row)) for row in jobs.nightly_campaign_run(spark, folder, os.path.join(scratch, "first")).collect()]
    money = defaultdict(list)
    for row in [*rows["client_financials"], *clean_records(lines, "financials").collect()]:
        money[row.id].append(row)
    expected = []
    for client in jobs.refresh_client_table(spark, folder).collect():
        for campaign in rows["campaign_targets"]:
            if (client.country is not None and client.country in (campaign.countries or []) and client.id in money
                    and re.search(r"\S", client.email or "")):
                expected.append(tuple(map(str, (
                    campaign.campaign_id, client.id, client.email, client.country,
                    len({row.btc_a for row in money[client.id]} - {None}),
                    sorted({row.cc_t for row in money[client.id]} - {None})))))
    assert sorted(found) == sorted(expected)
    # The next night starts from the written tables and finds the same files.
    stored = [spark.read.parquet(os.path.join(scratch, "first", "tables", name)) for name in ("clients", "financials")]
    again = nightly_run(*stored, lines, campaigns, os.path.join(scratch, "second"), os.path.join(scratch, "first", "lists"))
    assert sorted(tuple(map(str, row)) for row in again.collect()) == sorted(expected)
    assert spark.read.parquet(os.path.join(scratch, "second", "financials")).count() == stored[1].count()
    assert spark.read.parquet(os.path.join(scratch, "second", "quarantine")).count() == malformed_report(lines).count()
    # A campaign that nobody matches any more gets an empty list.
    nobody = campaigns.selectExpr("campaign_id", "array('Nowhere') countries")
    assert nightly_run(*stored, lines, nobody, os.path.join(scratch, "third"), os.path.join(scratch, "first", "lists")).count() == 0
    assert len([name for name in os.listdir(os.path.join(scratch, "first", "lists")) if "=" in name]) == campaigns.count()
