"""Plan checks: pushdown, pruning, no jobs at build time, and the command line."""

import glob
import os

from ledgerweave import cli
from ledgerweave.plans import jobs
from ledgerweave.plans.collation import collate
from ledgerweave.sources.csv import read_csv


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_filter_and_key_check_reach_the_scan(spark, sf001):
    plan = _plan(jobs.marketing_extract(spark, sf001))
    assert "PushedFilters: [In(country, [Netherlands,United Kingdom]), IsNotNull(id)]" in plan
    assert "ReadSchema: struct<id:bigint,email:string,country:string>" in plan
    assert "ReadSchema: struct<id:bigint,btc_a:string,cc_t:string>" in plan
    assert "phone" not in plan and "cc_n" not in plan


def test_building_the_plan_starts_no_job(spark, sf001):
    tracker = spark.sparkContext.statusTracker()
    # Reading the Parquet footers for the schemas may run jobs; the
    # collation's own steps must not.
    clients = spark.read.parquet(os.path.join(sf001, "client_profiles.parquet"))
    financials = spark.read.parquet(os.path.join(sf001, "client_financials.parquet"))
    spark.sparkContext.setJobGroup("plan-only", "building the collation")
    try:
        collate(clients, financials, ["Netherlands"])
        assert list(tracker.getJobIdsForGroup("plan-only")) == []
    finally:
        spark.sparkContext.setJobGroup("", "")


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as handle:
        handle.write(text)


def test_command_line_collates_csv_files(spark, scratch):
    # Made-up client and financial exports.
    _write(os.path.join(scratch, "c", "clients.csv"),
           "id,full_name,email,country\n1,A,a@example.com,Netherlands\n"
           "2,B,b@example.com,United Kingdom\n3,C,c@example.com,France\n"
           ",G,g@example.com,Netherlands\n")
    _write(os.path.join(scratch, "f", "financials.csv"),
           "id,btc_a,cc_t,amount\n1,addr1,visa,10\n2,addr2a,jcb,20\n2,addr2b,,30\n9,addr9,visa,70\n")
    out = os.path.join(scratch, "out")
    cli.main(["collate", "--clients", os.path.join(scratch, "c"),
              "--financials", os.path.join(scratch, "f"), "--out", out,
              "--countries", "Netherlands", "United Kingdom"])
    rows = read_csv(spark, out, schema="client_identifier string, email string, country string, "
                                       "bitcoin_address string, credit_card_type string").collect()
    assert sorted(tuple(r) for r in rows) == [
        ("1", "a@example.com", "Netherlands", "addr1", "visa"),
        ("2", "b@example.com", "United Kingdom", "addr2a", "jcb"),
        ("2", "b@example.com", "United Kingdom", "addr2b", None)]
    assert len(glob.glob(os.path.join(out, "part-*"))) == 1


def test_command_line_without_countries_writes_only_a_header(spark, scratch):
    _write(os.path.join(scratch, "c", "clients.csv"), "id,email,country\n1,a@x.test,Netherlands\n")
    _write(os.path.join(scratch, "f", "financials.csv"), "id,btc_a,cc_t\n1,w,visa\n")
    out = os.path.join(scratch, "out")
    cli.main(["collate", "--clients", os.path.join(scratch, "c"),
              "--financials", os.path.join(scratch, "f"), "--out", out])
    parts = glob.glob(os.path.join(out, "part-*"))
    with open(parts[0], encoding="utf-8") as handle:
        assert handle.read().strip() == (
            "client_identifier,email,country,bitcoin_address,credit_card_type")


def test_no_pairwise_joins_or_python_in_job_plans(spark, data_root):
    smallest = os.path.join(data_root, "sf0.001")
    forbidden = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
                 "ArrowEvalPython")
    for job in (jobs.marketing_extract, jobs.collation_stage_counts, jobs.campaign_stage_counts,
                jobs.approx_campaign_reach, jobs.join_fanout_by_client,
                jobs.unmatched_financial_ids, jobs.join_key_profile, jobs.validate_collation_specs,
                jobs.read_client_files, jobs.check_landed_headers, jobs.malformed_landed_records,
                jobs.landed_load_reconciliation):
        plan = _plan(job(spark, smallest))
        assert not [name for name in forbidden if name in plan], job.__name__


def test_command_line_collates_landed_lines(spark, scratch):
    # Made-up landed files, one line per row; a financial id has leading zeros.
    rows = [("clients/a.csv", 1, "id,first_name,last_name,email,country"),
            ("clients/a.csv", 2, "7,Ann,Lee,a@x.test,Netherlands"),
            ("clients/a.csv", 3, "8,Bo,Fox,b@x.test,France"),
            ("financials/b.csv", 1, "id,cc_t,btc_a,cc_n"),
            ("financials/b.csv", 2, "007,visa,w7,4111"),
            ("financials/b.csv", 3, "8,jcb,w8,")]
    lines_path = os.path.join(scratch, "lines")
    spark.createDataFrame(rows, "file_name string, line_no long, line string") \
        .write.parquet(lines_path)
    out = os.path.join(scratch, "out")
    cli.main(["collate-landed", "--lines", lines_path, "--out", out,
              "--countries", "Netherlands", "United Kingdom"])
    got = read_csv(spark, out, schema="client_identifier long, email string, country string, "
                                      "bitcoin_address string, credit_card_type string").collect()
    assert [tuple(r) for r in got] == [(7, "a@x.test", "Netherlands", "w7", "visa")]
