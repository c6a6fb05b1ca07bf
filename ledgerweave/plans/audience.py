"""Who a campaign reaches: mailing lists, and clients missed by spelling."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from .collation import campaign_pairs, small_campaign_pairs

#: Structs of ages sort latest exports first.
AGE = "TIMESTAMP_NTZ'9999-01-01' - exported_at"
#: A text that holds more than white space.
HAS_TEXT = r"(?U)\S"

MAILING_LIST_SQL = r"""
WITH latest AS (
  SELECT id, email, country FROM client_profiles WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY exported_at DESC, email NULLS LAST, country NULLS LAST) = 1),
money AS (
  SELECT id, count(DISTINCT btc_a) AS wallet_count,
         coalesce(list_sort(list(DISTINCT cc_t) FILTER (cc_t IS NOT NULL)), []) AS card_types
  FROM client_financials WHERE id IS NOT NULL GROUP BY id)
SELECT campaign_id, id AS client_identifier, email, country, wallet_count, card_types
FROM campaign_targets JOIN latest ON list_contains(countries, country) JOIN money USING (id)
WHERE regexp_matches(email, '\S')
"""

MISSED_SPELLINGS_SQL = r"""
WITH records AS (SELECT id, count(*) AS n FROM client_financials GROUP BY id),
typed AS (
  SELECT country, count(*) AS client_rows, CAST(coalesce(sum(n), 0) AS BIGINT) AS missed_rows
  FROM client_profiles LEFT JOIN records USING (id) WHERE country IS NOT NULL GROUP BY country),
listed AS (SELECT campaign_id, countries, unnest(countries) AS name FROM campaign_targets)
SELECT DISTINCT campaign_id, country, client_rows, missed_rows
FROM listed JOIN typed ON trim(regexp_replace(nfc_normalize(lower(name)), '\s+', ' ', 'g'))
                        = trim(regexp_replace(nfc_normalize(lower(country)), '\s+', ' ', 'g'))
WHERE NOT coalesce(list_contains(countries, country), false)
"""


def mailing_list(clients: DataFrame, financials: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Every client of each campaign once, by their latest record.

    The latest record alone decides about country and e-mail address, so
    clients who moved away are left out; of equally late ones the smallest
    e-mail, then country counts, nulls last.  Clients need an e-mail address
    that isn't blank and a financial record.
    """
    latest = clients.where("id IS NOT NULL").groupBy("id").agg(F.min(F.struct(
        F.expr(AGE).alias("age"), F.isnull("email").alias("no_email"), "email",
        F.isnull("country").alias("no_country"), "country")).alias("record"))
    audience = (latest.select("id", "record.email", "record.country").where(F.col("email").rlike(HAS_TEXT))
                .join(small_campaign_pairs(campaigns), F.col("country") == F.col("__value")))
    money = financials.where("id IS NOT NULL").groupBy("id").agg(
        F.count_distinct("btc_a").alias("wallet_count"), F.array_sort(F.collect_set("cc_t")).alias("card_types"))
    return audience.join(money, "id").select(
        "campaign_id", F.col("id").alias("client_identifier"), "email", "country", "wallet_count", "card_types")


@F.pandas_udf(StringType())
def plain_spelling(names: pd.Series) -> pd.Series:
    """Lower case, composed characters, single spaces."""
    return names.map(lambda name: " ".join(unicodedata.normalize("NFC", name.lower()).split()), na_action="ignore")


def missed_spellings(clients: DataFrame, financials: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Countries as typed that a campaign misses only by case, spacing or
    Unicode form, with their client rows and the extract rows lost.

    Rows are counted per id and country first; only distinct spellings are
    compared.
    """
    records = financials.where("id IS NOT NULL").groupBy("id").agg(F.count("*").alias("n"))
    typed = (clients.where("country IS NOT NULL").groupBy("id", "country").agg(F.count("*").alias("m"))
             .join(records, "id", "left").groupBy("country").agg(
                 F.sum("m").alias("client_rows"), F.coalesce(F.sum(F.col("m") * F.col("n")), F.lit(0)).alias("missed_rows")))
    pairs = campaign_pairs(campaigns)
    wanted = pairs.select("campaign_id", plain_spelling("__value").alias("plain")).distinct()
    alike = typed.withColumn("plain", plain_spelling("country")).join(wanted, "plain")
    return (alike.join(pairs.withColumnRenamed("__value", "country"), ["campaign_id", "country"], "left_anti")
            .select("campaign_id", "country", "client_rows", "missed_rows"))
