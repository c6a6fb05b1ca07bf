"""The collation plan end to end on small built tables, and its counts."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.testing import assertDataFrameEqual

from ledgerweave.operators.audit import collation_counts, preview
from ledgerweave.plans import collation
from ledgerweave.plans.collation import (campaign_counts, campaign_reach, collate,
                                         collate_campaigns, collate_to_csv, preview_collation)
from ledgerweave.sources.csv import read_csv

COUNTRIES = ["Netherlands", "United Kingdom"]


@pytest.fixture
def clients(spark):
    return spark.createDataFrame(
        [(1, "A", "a@example.com", "Netherlands"), (2, "B", "b@example.com", "United Kingdom"),
         (3, "C", "c@example.com", "France"), (4, "D", "d@example.com", "netherlands"),
         (5, "E", "e@example.com", ""), (6, "F", "f@example.com", "Netherlands"),
         (None, "G", "g@example.com", "Netherlands")],
        "id long, full_name string, email string, country string")


@pytest.fixture
def financials(spark):
    return spark.createDataFrame(
        [(1, "addr1", "visa", 10.0), (2, "addr2a", "jcb", 20.0), (2, "addr2b", None, 30.0),
         (3, "addr3", "visa", 40.0), (4, "addr4", "visa", 50.0), (5, "addr5", "visa", 60.0),
         (9, "addr9", "visa", 70.0), (None, "addr0", "visa", 80.0)],
        "id long, btc_a string, cc_t string, amount double")


EXPECTED = [(1, "a@example.com", "Netherlands", "addr1", "visa"),
            (2, "b@example.com", "United Kingdom", "addr2a", "jcb"),
            (2, "b@example.com", "United Kingdom", "addr2b", None)]


def test_collate_end_to_end(spark, clients, financials):
    out = collate(clients, financials, COUNTRIES)
    assert out.columns == ["client_identifier", "email", "country", "bitcoin_address",
                           "credit_card_type"]
    assert sorted(tuple(r) for r in out.collect()) == EXPECTED


def test_empty_country_list_gives_no_rows(clients, financials):
    assert collate(clients, financials, []).count() == 0


def test_stage_counts(clients, financials):
    counts = {r.stage: r.row_count for r in collation_counts(clients, financials, COUNTRIES).collect()}
    assert counts == {"clients": 7, "financials": 8, "filtered": 4, "joined": 3}
    empty = {r.stage: r.row_count for r in collation_counts(clients, financials, []).collect()}
    assert empty == {"clients": 7, "financials": 8, "filtered": 0, "joined": 0}


def test_collate_to_csv_round_trip_and_guard(spark, clients, financials, scratch):
    out = os.path.join(scratch, "extract")
    collate_to_csv(clients, financials, out, COUNTRIES)
    back = read_csv(spark, out, multi_line=True,
                    schema="client_identifier long, email string, country string, "
                           "bitcoin_address string, credit_card_type string")
    assert sorted(tuple(r) for r in back.collect()) == EXPECTED
    source = os.path.join(scratch, "inputs")
    clients.write.parquet(os.path.join(source, "clients"))
    stored = spark.read.parquet(os.path.join(source, "clients"))
    with pytest.raises(ValueError):
        collate_to_csv(stored, financials, source, COUNTRIES)
    assert spark.read.parquet(os.path.join(source, "clients")).count() == 7


def test_preview_is_ordered_and_bounded(spark):
    df = spark.range(25).select((24 - F.col("id")).alias("id"))
    assert sorted(r.id for r in preview(df, 20, order_by=["id"]).collect()) == list(range(20))
    assert preview(df, 20).count() == 20


@pytest.fixture
def campaigns(spark):
    return spark.createDataFrame(
        [(10, ["Netherlands", "United Kingdom"]), (11, ["Netherlands", "Netherlands"]),
         (12, []), (13, None), (14, ["UK", None]), (15, [""])],
        "campaign_id long, countries array<string>")


def test_campaigns_match_single_collations(spark, clients, financials, campaigns):
    out = collate_campaigns(clients, financials, campaigns)
    per = {cid: sorted(tuple(r)[1:] for r in out.where(F.col("campaign_id") == cid).collect())
           for cid in (10, 11, 12, 13, 14, 15)}
    assert per[10] == EXPECTED
    assert per[11] == [EXPECTED[0]]
    assert per[12] == per[13] == per[14] == []
    assert per[15] == [(5, "e@example.com", "", "addr5", "visa")]


def test_campaign_counts_and_reach(clients, financials, campaigns):
    counts = {(r.campaign_id, r.stage): r.row_count
              for r in campaign_counts(clients, financials, campaigns).collect()}
    assert counts[(10, "filtered")] == 4 and counts[(10, "joined")] == 3
    assert counts[(11, "filtered")] == 3 and counts[(11, "joined")] == 1
    assert counts[(12, "filtered")] == 0 and counts[(13, "joined")] == 0
    reach = {r.campaign_id: r.approx_clients
             for r in campaign_reach(clients, financials, campaigns).collect()}
    assert reach == {10: 2, 11: 1, 12: 0, 13: 0, 14: 0, 15: 1}


def test_campaign_folders_and_single_campaign_rerun(spark, clients, financials, campaigns, scratch):
    from ledgerweave.plans.collation import write_campaign_extracts

    out = os.path.join(scratch, "campaigns")
    write_campaign_extracts(clients, financials, campaigns, out)
    schema = ("client_identifier long, email string, country string, bitcoin_address string, "
              "credit_card_type string")
    for cid, n in [(10, 3), (11, 1), (12, 0), (13, 0), (14, 0), (15, 1)]:
        folder = os.path.join(out, f"campaign_id={cid}")
        assert read_csv(spark, folder, schema=schema, multi_line=True).count() == n
        assert any(open(os.path.join(folder, f), encoding="utf-8").readline().startswith(
            "client_identifier,") for f in os.listdir(folder) if f.startswith("part-"))
    before = sorted(os.listdir(os.path.join(out, "campaign_id=10")))
    fewer = financials.where(F.col("id") != 2)
    write_campaign_extracts(clients, fewer, campaigns, out, campaign_ids=[11, 14])
    assert sorted(os.listdir(os.path.join(out, "campaign_id=10"))) == before
    assert read_csv(spark, os.path.join(out, "campaign_id=11"), schema=schema).count() == 1


def test_preview_any_is_a_sub_multiset(spark, sf001):
    from collections import Counter

    from ledgerweave.plans import jobs

    whole = Counter(tuple(r) for r in jobs.collate_marketing_export(spark, sf001).collect())
    glance = Counter(tuple(r) for r in jobs.preview_any(spark, sf001).collect())
    assert sum(glance.values()) == min(20, sum(whole.values()))
    assert not glance - whole


def test_hot_key_split_gives_the_same_rows(spark, clients, financials, scratch):
    from ledgerweave.sources.csv import read_csv as read

    out = os.path.join(scratch, "hot")
    plain = collate(clients, financials, COUNTRIES)
    split = collate_to_csv(clients, financials, out, COUNTRIES, hot_key_share=0.2)
    assertDataFrameEqual(split, plain)
    back = read(spark, out, multi_line=True,
                schema="client_identifier long, email string, country string, "
                       "bitcoin_address string, credit_card_type string")
    assert sorted(tuple(r) for r in back.collect()) == EXPECTED


def test_collation_job_logs_its_stage_counts(spark, clients, financials, scratch, caplog):
    import logging

    with caplog.at_level(logging.INFO, logger="ledgerweave.collation"):
        collate_to_csv(clients, financials, os.path.join(scratch, "logged"), COUNTRIES)
    logged = " ".join(r.getMessage() for r in caplog.records)
    for stage, n in [("clients", 7), ("financials", 8), ("filtered", 4), ("joined", 3)]:
        assert f"collation stage {stage}: {n} rows" in logged


def test_hot_keys_are_split_when_the_session_cannot(spark, clients, financials, scratch):
    saved = spark.conf.get("spark.sql.adaptive.skewJoin.enabled")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "false")
    try:
        out = collate_to_csv(clients, financials, os.path.join(scratch, "noskew"), COUNTRIES)
        assert "Union" in out._jdf.queryExecution().analyzed().toString()
        assert sorted(tuple(r) for r in out.collect()) == EXPECTED
    finally:
        spark.conf.set("spark.sql.adaptive.skewJoin.enabled", saved)


def test_campaigns_without_adaptive_skew_handling(spark, clients, financials, campaigns):
    expected = sorted(tuple(r) for r in collate_campaigns(clients, financials, campaigns).collect())
    saved = spark.conf.get("spark.sql.adaptive.skewJoin.enabled")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "false")
    try:
        got = sorted(tuple(r) for r in collate_campaigns(clients, financials, campaigns).collect())
    finally:
        spark.conf.set("spark.sql.adaptive.skewJoin.enabled", saved)
    assert got == expected


def test_a_preview_reads_only_part_of_the_input(spark, sf001, scratch):
    """Both tables in 60 files each: an unordered preview starts few tasks."""
    clients = spark.read.parquet(os.path.join(sf001, "client_profiles.parquet"))
    financials = spark.read.parquet(os.path.join(sf001, "client_financials.parquet"))
    clients.repartition(60).write.parquet(os.path.join(scratch, "clients"))
    financials.repartition(60).write.parquet(os.path.join(scratch, "financials"))
    opened = [spark.read.schema(frame.schema).parquet(os.path.join(scratch, name))
              for name, frame in (("clients", clients), ("financials", financials))]
    bytes_of_splits = spark.conf.get("spark.sql.files.openCostInBytes")
    spark.conf.set("spark.sql.files.openCostInBytes", spark.conf.get("spark.sql.files.maxPartitionBytes"))
    spark.sparkContext.setJobGroup("glance", "preview")
    try:
        rows = preview_collation(*opened, ["Netherlands", "United Kingdom"], ordered=False).collect()
    finally:
        spark.sparkContext.setJobGroup("", "")
        spark.conf.set("spark.sql.files.openCostInBytes", bytes_of_splits)
    tracker = spark.sparkContext.statusTracker()
    stages = {stage for job in tracker.getJobIdsForGroup("glance") for stage in tracker.getJobInfo(job).stageIds}
    assert len(rows) == 20
    assert sum(tracker.getStageInfo(stage).numCompletedTasks for stage in stages if tracker.getStageInfo(stage)) < 60


@pytest.mark.parametrize("first", [1, 2, 5])
def test_previews_widen_until_they_have_their_rows(spark, monkeypatch, first):
    """Made-up clients: most have no record, and one id repeats."""
    monkeypatch.setattr(collation, "PREVIEW_CLIENTS", first)
    clients = spark.createDataFrame([(n // 3, f"{n}@x.test", "Spain") for n in range(120)] + [(None, "n", "Spain")],
                                    "id long, email string, country string")
    records = spark.createDataFrame([(n, f"w{k}", None) for n in (None, 7, 30, 39, 50) for k in range(3)],
                                    "id long, btc_a string, cc_t string")
    every = collate(clients, records, ["Spain"]).collect()
    assert len(every) == 27
    order = sorted(tuple("" if value is None else value for value in row) for row in every)
    for n in (5, 27, 40):
        found = preview_collation(clients, records, ["Spain"], n).collect()
        assert sorted(tuple("" if value is None else value for value in row) for row in found) == order[:n]
        glance = preview_collation(clients, records, ["Spain"], n, ordered=False).collect()
        assert len(glance) == min(n, 27) and not Counter(glance) - Counter(every)
    assert preview_collation(clients, records, []).count() == 0


def test_a_second_run_replaces_the_output(spark, sf001, scratch):
    from ledgerweave.plans import jobs

    for job in (jobs.collate_marketing_export, jobs.export_profiles_csv, jobs.campaign_extract_folders):
        out = os.path.join(scratch, job.__name__)
        first = job(spark, sf001, out).count()
        files = set(os.listdir(out))
        assert job(spark, sf001, out).count() == first
        assert len(os.listdir(out)) == len(files)
