"""Collation specs: the Spark check agrees with the Python check."""

import pytest

from ledgerweave.plans.collation import collate
from ledgerweave.plans.spec import STANDARD_SPEC, CollationSpec
from ledgerweave.plans.validation import validate_specs

CLIENT_COLUMNS = ["id", "first_name", "last_name", "email", "country", "phone"]
FINANCIAL_COLUMNS = ["id", "btc_a", "cc_t", "cc_n"]

SPECS = [
    (1, ["id", "email", "country"], ["id", "btc_a", "cc_t"], "country", "id",
     [("id", "client_identifier"), ("btc_a", "bitcoin_address"), ("cc_t", "credit_card_type")]),
    (2, [], None, "country", "id", None),
    (3, ["id", "EMAIL", "Country"], ["ID", "cc_t"], "country", "id",
     [("EMAIL", "e_mail"), ("", "blank"), ("missing", "x"), (None, "y")]),
    (4, ["id", "email", "country"], ["id", "btc_a"], "country", "id", [("email", "country")]),
    (5, ["id", "email", "country"], ["id", "cc_t"], "country", "id",
     [("email", "cc_t"), ("cc_t", "email")]),
    (6, ["id", "email", "phone"], ["id", "btc_a"], "country", "id", None),
    (7, ["id", "email", "nope"], ["id", "phone", "zzz"], "country", "key", None),
]

EXPECTED = {
    1: [], 2: [], 3: [], 4: ["name_collision"], 5: ["name_collision"],
    6: ["filter_not_kept"],
    7: ["unknown_client_column", "unknown_financial_column", "filter_not_kept", "key_not_kept",
        "shared_column", "name_collision"],
}


@pytest.fixture
def spec_table(spark):
    rows = [(i, c, f, fc, k, [{"original_name": o, "new_name": n} for o, n in r] if r else r, None)
            for i, c, f, fc, k, r in SPECS]
    return spark.createDataFrame(
        rows, "spec_id long, clients_columns array<string>, financials_columns array<string>, "
              "filter_column string, join_key string, "
              "renames array<struct<original_name:string,new_name:string>>, "
              "drop_columns array<string>")


def test_spark_and_python_checks_agree(spec_table):
    checked = {r.spec_id: (r.is_valid, r.problems)
               for r in validate_specs(spec_table, CLIENT_COLUMNS, FINANCIAL_COLUMNS).collect()}
    for row in spec_table.collect():
        spec = CollationSpec.from_dict(row.asDict(recursive=True))
        python = spec.problems(CLIENT_COLUMNS, FINANCIAL_COLUMNS)
        assert python == EXPECTED[row.spec_id]
        assert checked[row.spec_id] == (not python, python)


def test_bad_spec_fails_before_reading(spark):
    clients = spark.createDataFrame([(1, "a", "Netherlands")], "id long, email string, country string")
    financials = spark.createDataFrame([(1, "w")], "id long, btc_a string")
    bad = CollationSpec(renames=(("email", "country"),), drop_columns=())
    with pytest.raises(ValueError):
        collate(clients, financials, ["Netherlands"], bad)
    with pytest.raises(ValueError):
        collate(clients, financials, ["Netherlands"], STANDARD_SPEC)


def test_spec_runs_match_sql(spark, sf001):
    import json
    import os
    from collections import Counter

    import duckdb

    from ledgerweave.plans import jobs

    con = duckdb.connect()
    for name in ("client_profiles", "client_financials"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM "
                    f"read_parquet('{os.path.join(sf001, name + '.parquet')}')")
    con.execute(f"CREATE VIEW requests AS SELECT DISTINCT campaign_id, country FROM (SELECT campaign_id, "
                f"unnest(countries) AS country FROM read_parquet('{os.path.join(sf001, 'campaign_targets.parquet')}'))")
    rows = jobs.collate_by_spec(spark, sf001).collect()
    by_spec = {}
    for row in rows:
        by_spec.setdefault(row.spec_id, Counter())[row.campaign_id, *json.loads(row.row).items()] += 1
    # Spec 1: the standard collation; spec 7: first names with card types and amounts.
    wanted = {
        1: f"SELECT r.campaign_id, c.id AS client_identifier, c.email, c.country, f.btc_a AS bitcoin_address, "
           f"f.cc_t AS credit_card_type FROM client_profiles c JOIN client_financials f "
           f"ON c.id = f.id JOIN requests r ON r.country = c.country",
        7: f"SELECT r.campaign_id, c.id, c.first_name, c.country, f.cc_t, f.amount FROM client_profiles c "
           f"JOIN client_financials f ON c.id = f.id JOIN requests r ON r.country = c.country",
    }
    for spec_id, sql in wanted.items():
        rel = con.sql(sql)
        expected = Counter(
            (r[0], *zip(rel.columns[1:], r[1:])) for r in rel.fetchall())
        assert by_spec[spec_id] == expected
    assert set(by_spec) == {1, 2, 3, 4, 7}


def test_a_null_column_name_is_a_reported_problem():
    spec = CollationSpec(clients_columns=("id", None, "country"))
    assert "unknown_client_column" in spec.problems(["id", "country"], ["id", "btc_a", "cc_t"])


def test_specs_share_one_join(spark, sf001):
    """All specs of one key run over one scan of each input, and give the rows
    that each spec gives on its own."""
    import json
    import os
    from collections import Counter

    from ledgerweave.plans import collation, jobs

    tables = [spark.read.parquet(os.path.join(sf001, f"{name}.parquet"))
              for name in ("client_profiles", "client_financials", "campaign_targets", "collation_specs")]
    specs = [CollationSpec.from_dict(row.asDict(recursive=True)) for row in tables[3].collect()]
    # Made-up spec with another filter column: no last name is a country.
    specs.append(CollationSpec(("id", "last_name"), ("id", "cc_t"), "last_name", "ID", (), (), spec_id=99))
    rows = collation.collate_specs(*tables[:3], specs)
    found = Counter((row.spec_id, row.campaign_id, *json.loads(row.row)) for row in rows.collect())
    expected = Counter()
    for spec in specs:
        if not spec.problems(tables[0].columns, tables[1].columns):
            alone = collation.collate_campaigns(*tables[:3], spec)
            for campaign, count in alone.groupBy("campaign_id").count().collect():
                expected[spec.spec_id, campaign, *alone.columns[1:]] += count
    assert found == expected
    shared = jobs.collate_by_spec(spark, sf001)
    shared.collect()
    plan = shared._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert plan.count("FileScan parquet") == 3  # both inputs and the campaigns
