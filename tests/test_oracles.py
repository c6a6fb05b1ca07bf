"""Every job with a SQL statement of its result, compared with DuckDB."""

import os
from collections import Counter

import duckdb
import pytest

from ledgerweave.plans import jobs
from ledgerweave.plans.audience import MAILING_LIST_SQL, MISSED_SPELLINGS_SQL
from ledgerweave.plans.oracles import ORACLES

JOBS = {
    "collate_marketing_export": jobs.collate_marketing_export,
    "collation_stage_counts": jobs.collation_stage_counts,
    "preview_collated": jobs.preview_collated,
    "collate_standard_spec": jobs.collate_standard_spec,
    "collate_all_campaigns": jobs.collate_all_campaigns,
    "campaign_stage_counts": jobs.campaign_stage_counts,
    "select_client_columns": jobs.select_client_columns,
    "filter_countries": jobs.filter_countries,
    "filter_card_types": jobs.filter_card_types,
    "filter_predicate": jobs.filter_predicate,
    "join_clients_financials": jobs.join_clients_financials,
    "join_on_named_key": jobs.join_on_named_key,
    "rename_financial_columns": jobs.rename_financial_columns,
    "rename_chained_entries": jobs.rename_chained_entries,
    "rename_ignoring_bad_entries": jobs.rename_ignoring_bad_entries,
    "rename_by_mapping": jobs.rename_by_mapping_job,
    "drop_columns_if_present": jobs.drop_columns_if_present,
    "join_fanout_by_client": jobs.join_fanout_by_client,
    "unmatched_financial_ids": jobs.unmatched_financial_ids,
    "join_key_profile": jobs.join_key_profile,
    "export_collated_csv": jobs.export_collated_csv,
    "export_collated_single_file": jobs.export_collated_single_file,
    "export_profiles_csv": jobs.export_profiles_csv,
    "validate_collation_specs": jobs.validate_collation_specs,
}


def _norm(value):
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, list):
        return tuple(_norm(v) for v in value)
    return value


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    folder = os.path.join(data_root, request.param)
    con = duckdb.connect()
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{folder}/{name}')")
    return folder, con


@pytest.mark.parametrize("job, statement", [(jobs.campaign_mailing_list, MAILING_LIST_SQL),
                                            (jobs.missed_country_spellings, MISSED_SPELLINGS_SQL)])
def test_audience_matches_sql(spark, tables, job, statement):
    folder, con = tables
    relation = con.sql(statement)
    found = job(spark, folder)
    assert found.columns == list(relation.columns)
    want = Counter(tuple(_norm(v) for v in row) for row in relation.fetchall())
    assert want and Counter(tuple(_norm(v) for v in row) for row in found.collect()) == want


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql(spark, tables, name):
    folder, con = tables
    df = JOBS[name](spark, folder)
    relation = con.sql(ORACLES[name])
    assert df.columns == list(relation.columns)
    got = Counter(tuple(_norm(v) for v in row) for row in df.collect())
    want = Counter(tuple(_norm(v) for v in row) for row in relation.fetchall())
    assert got == want


def test_campaign_reach_within_five_percent(spark, tables):
    folder, con = tables
    from ledgerweave.plans.oracles import CAMPAIGN_REACH_EXACT_SQL
    exact = dict(con.sql(CAMPAIGN_REACH_EXACT_SQL).fetchall())
    approx = {r.campaign_id: r.approx_clients
              for r in jobs.approx_campaign_reach(spark, folder).collect()}
    assert approx.keys() == exact.keys()
    for campaign, n in exact.items():
        if n == 0:
            assert approx[campaign] == 0
        else:
            assert abs(approx[campaign] - n) <= 0.05 * n
