"""Plain SQL statements of what the jobs in ``jobs`` return.

Each constant states one job's result over the tables registered as views
under their own names.  The SQL is written for DuckDB and serves as an
independent check of the Spark jobs; ``ORACLES`` maps job names to it.
"""

MARKETING_EXPORT_SQL = """
SELECT c.id AS client_identifier, c.email, c.country,
       f.btc_a AS bitcoin_address, f.cc_t AS credit_card_type
FROM client_profiles c JOIN client_financials f ON c.id = f.id
WHERE c.country IN ('Netherlands', 'United Kingdom')
"""

STAGE_COUNTS_SQL = """
SELECT 'clients' AS stage, count(*) AS row_count FROM client_profiles
UNION ALL SELECT 'financials', count(*) FROM client_financials
UNION ALL SELECT 'filtered', count(*) FROM client_profiles
          WHERE country IN ('Netherlands', 'United Kingdom')
UNION ALL SELECT 'joined', count(*) FROM client_profiles c JOIN client_financials f ON c.id = f.id
          WHERE c.country IN ('Netherlands', 'United Kingdom')
"""

PREVIEW_ORDERED_SQL = f"""
SELECT * FROM ({MARKETING_EXPORT_SQL}) t
ORDER BY client_identifier NULLS FIRST, email NULLS FIRST, country NULLS FIRST,
         bitcoin_address NULLS FIRST, credit_card_type NULLS FIRST
LIMIT 20
"""

CAMPAIGN_PAIRS_SQL = """
SELECT DISTINCT campaign_id, value
FROM (SELECT campaign_id, unnest(countries) AS value FROM campaign_targets)
WHERE value IS NOT NULL
"""

ALL_CAMPAIGNS_SQL = f"""
SELECT p.campaign_id, c.id AS client_identifier, c.email, c.country,
       f.btc_a AS bitcoin_address, f.cc_t AS credit_card_type
FROM ({CAMPAIGN_PAIRS_SQL}) p
JOIN client_profiles c ON c.country = p.value
JOIN client_financials f ON c.id = f.id
"""

CAMPAIGN_COUNTS_SQL = f"""
WITH filtered AS (
  SELECT p.campaign_id, count(*) AS n
  FROM ({CAMPAIGN_PAIRS_SQL}) p JOIN client_profiles c ON c.country = p.value
  GROUP BY p.campaign_id),
joined AS (
  SELECT campaign_id, count(*) AS n FROM ({ALL_CAMPAIGNS_SQL}) GROUP BY campaign_id)
SELECT t.campaign_id, 'filtered' AS stage, coalesce(filtered.n, 0) AS row_count
FROM campaign_targets t LEFT JOIN filtered USING (campaign_id)
UNION ALL
SELECT t.campaign_id, 'joined', coalesce(joined.n, 0)
FROM campaign_targets t LEFT JOIN joined USING (campaign_id)
"""

CAMPAIGN_REACH_EXACT_SQL = f"""
SELECT t.campaign_id, coalesce(r.n, 0) AS approx_clients
FROM campaign_targets t LEFT JOIN (
  SELECT campaign_id, count(DISTINCT client_identifier) AS n
  FROM ({ALL_CAMPAIGNS_SQL}) GROUP BY campaign_id) r USING (campaign_id)
"""

CLIENT_COLUMNS_SQL = "SELECT id, email, country FROM client_profiles"

COUNTRY_FILTER_SQL = """
SELECT * FROM client_profiles WHERE country IN ('Netherlands', 'United Kingdom')
"""

CARD_TYPE_FILTER_SQL = "SELECT * FROM client_financials WHERE cc_t IN ('visa', 'mastercard')"

PREDICATE_FILTER_SQL = "SELECT * FROM client_financials WHERE id IN (1, 10)"

KEPT_COLUMNS_JOIN_SQL = """
SELECT c.id, c.email, c.country, f.btc_a, f.cc_t
FROM client_profiles c JOIN client_financials f ON c.id = f.id
"""

WHOLE_TABLES_JOIN_SQL = """
SELECT c.*, f.btc_a, f.cc_t, f.cc_n, f.amount, f.recorded_at, f.ingested_at
FROM client_profiles c JOIN client_financials f ON c.id = f.id
"""

FINANCIAL_RENAMES_SQL = """
SELECT id AS client_identifier, btc_a AS bitcoin_address, cc_t AS credit_card_type,
       cc_n, amount, recorded_at, ingested_at
FROM client_financials
"""

CHAINED_RENAMES_SQL = """
SELECT id, first_name, last_name, email AS mail, country, phone, postal_address, exported_at
FROM client_profiles
"""

SKIPPED_RENAMES_SQL = """
SELECT id, first_name, last_name, email AS e_mail, country, phone, postal_address, exported_at
FROM client_profiles
"""

MAPPING_RENAME_SQL = """
SELECT id, first_name, last_name, email AS contact, country, phone, postal_address, exported_at
FROM client_profiles
"""

DROP_PERSONAL_SQL = """
SELECT id, first_name, last_name, email, country, exported_at FROM client_profiles
"""

JOIN_FANOUT_SQL = """
SELECT c.id, c.n AS client_rows, f.n AS financial_rows, c.n * f.n AS joined_rows
FROM (SELECT id, count(*) AS n FROM client_profiles WHERE id IS NOT NULL GROUP BY id) c
JOIN (SELECT id, count(*) AS n FROM client_financials WHERE id IS NOT NULL GROUP BY id) f
  ON c.id = f.id
"""

UNMATCHED_IDS_SQL = """
SELECT id, count(*) AS financial_rows FROM client_financials
WHERE id IS NULL OR id NOT IN (SELECT id FROM client_profiles WHERE id IS NOT NULL)
GROUP BY id
"""

KEY_PROFILE_SQL = """
WITH per_key AS (
  SELECT 'client_profiles' AS table_name, id, count(*) AS n FROM client_profiles GROUP BY id
  UNION ALL
  SELECT 'client_financials', id, count(*) FROM client_financials GROUP BY id)
SELECT table_name, sum(n) AS row_count,
       coalesce(sum(n) FILTER (WHERE id IS NULL), 0) AS null_ids,
       count(*) FILTER (WHERE id IS NOT NULL) AS distinct_ids,
       count(*) FILTER (WHERE id IS NOT NULL AND n >= 2) AS repeated_ids,
       coalesce(max(n) FILTER (WHERE id IS NOT NULL), 0) AS max_rows_per_id
FROM per_key GROUP BY table_name
"""

EXPORT_READ_BACK_SQL = """
SELECT c.id AS client_identifier, nullif(c.email, '') AS email, nullif(c.country, '') AS country,
       nullif(f.btc_a, '') AS bitcoin_address, nullif(f.cc_t, '') AS credit_card_type
FROM client_profiles c JOIN client_financials f ON c.id = f.id
WHERE c.country IN ('Netherlands', 'United Kingdom')
"""

PROFILES_READ_BACK_SQL = """
SELECT id, nullif(first_name, '') AS first_name, nullif(last_name, '') AS last_name,
       nullif(email, '') AS email, nullif(country, '') AS country, nullif(phone, '') AS phone,
       nullif(postal_address, '') AS postal_address, exported_at
FROM client_profiles
"""

SPEC_CHECK_SQL = """
WITH RECURSIVE
cc AS (SELECT list(lower(column_name)) AS names, list(column_name) AS raw FROM (DESCRIBE client_profiles)),
fc AS (SELECT list(lower(column_name)) AS names, list(column_name) AS raw FROM (DESCRIBE client_financials)),
kept AS (
  SELECT s.spec_id, lower(s.filter_column) AS filter_column, lower(s.join_key) AS join_key,
         coalesce(s.renames, []) AS renames,
         CASE WHEN s.clients_columns IS NULL OR len(s.clients_columns) = 0
              THEN cc.raw ELSE s.clients_columns END AS kept_c,
         CASE WHEN s.financials_columns IS NULL OR len(s.financials_columns) = 0
              THEN fc.raw ELSE s.financials_columns END AS kept_f,
         cc.names AS all_c, fc.names AS all_f
  FROM collation_specs s, cc, fc),
renamed AS (
  SELECT spec_id, 1 AS step, renames,
         list_concat(kept_c, list_filter(kept_f, lambda n: lower(n) <> join_key)) AS names
  FROM kept
  UNION ALL
  SELECT spec_id, step + 1, renames,
         CASE WHEN coalesce(renames[step].original_name, '') = ''
                OR coalesce(renames[step].new_name, '') = '' THEN names
              ELSE list_transform(names, lambda n: CASE WHEN lower(n) = lower(renames[step].original_name)
                                                   THEN renames[step].new_name ELSE n END) END
  FROM renamed WHERE step <= len(renames)),
final_names AS (
  SELECT spec_id, list_transform(names, lambda n: lower(n)) AS names
  FROM renamed WHERE step = len(renames) + 1),
checks AS (
  SELECT k.spec_id, [
    CASE WHEN len(list_filter(k.kept_c, lambda n: NOT list_contains(k.all_c, lower(n)))) > 0
         THEN 'unknown_client_column' END,
    CASE WHEN len(list_filter(k.kept_f, lambda n: NOT list_contains(k.all_f, lower(n)))) > 0
         THEN 'unknown_financial_column' END,
    CASE WHEN NOT list_contains(list_transform(k.kept_c, lambda n: lower(n)), k.filter_column)
         THEN 'filter_not_kept' END,
    CASE WHEN NOT (list_contains(list_transform(k.kept_c, lambda n: lower(n)), k.join_key)
                   AND list_contains(list_transform(k.kept_f, lambda n: lower(n)), k.join_key))
         THEN 'key_not_kept' END,
    CASE WHEN len(list_filter(list_transform(k.kept_c, lambda n: lower(n)),
                              lambda n: n <> k.join_key
                                   AND list_contains(list_transform(k.kept_f, lambda m: lower(m)), n))) > 0
         THEN 'shared_column' END,
    CASE WHEN len(list_distinct(f.names)) < len(f.names) THEN 'name_collision' END
  ] AS flags
  FROM kept k JOIN final_names f USING (spec_id))
SELECT spec_id, len(list_filter(flags, lambda p: p IS NOT NULL)) = 0 AS is_valid,
       list_filter(flags, lambda p: p IS NOT NULL) AS problems
FROM checks
"""

ORACLES = {
    "collate_marketing_export": MARKETING_EXPORT_SQL,
    "collation_stage_counts": STAGE_COUNTS_SQL,
    "preview_collated": PREVIEW_ORDERED_SQL,
    "collate_standard_spec": MARKETING_EXPORT_SQL,
    "collate_all_campaigns": ALL_CAMPAIGNS_SQL,
    "campaign_stage_counts": CAMPAIGN_COUNTS_SQL,
    "select_client_columns": CLIENT_COLUMNS_SQL,
    "filter_countries": COUNTRY_FILTER_SQL,
    "filter_card_types": CARD_TYPE_FILTER_SQL,
    "filter_predicate": PREDICATE_FILTER_SQL,
    "join_clients_financials": KEPT_COLUMNS_JOIN_SQL,
    "join_on_named_key": WHOLE_TABLES_JOIN_SQL,
    "rename_financial_columns": FINANCIAL_RENAMES_SQL,
    "rename_chained_entries": CHAINED_RENAMES_SQL,
    "rename_ignoring_bad_entries": SKIPPED_RENAMES_SQL,
    "rename_by_mapping": MAPPING_RENAME_SQL,
    "drop_columns_if_present": DROP_PERSONAL_SQL,
    "join_fanout_by_client": JOIN_FANOUT_SQL,
    "unmatched_financial_ids": UNMATCHED_IDS_SQL,
    "join_key_profile": KEY_PROFILE_SQL,
    "export_collated_csv": EXPORT_READ_BACK_SQL,
    "export_collated_single_file": EXPORT_READ_BACK_SQL,
    "export_profiles_csv": PROFILES_READ_BACK_SQL,
    "validate_collation_specs": SPEC_CHECK_SQL,
}
