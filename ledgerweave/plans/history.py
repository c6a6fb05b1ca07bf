"""Collations that look at clients as they stood at some time.

A client table keeps every export of a client.  ``client_versions`` turns them
into periods, each with the e-mail and country that held in it, so a question
about the past is a join on the client and a point in time.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.filters import in_values
from ..operators.joins import broadcast_if_small
from .audience import HAS_TEXT, mailing_list

#: The periods before and after a campaign whose trades are compared.
RESPONSE_DAYS = 30


def client_versions(clients: DataFrame) -> DataFrame:
    """``(id, email, country, since, until, first)``: what held from ``since``
    until just before ``until``, which is null for the latest version.

    Of several exports made at once, the smallest e-mail, then country counts,
    nulls last.  ``first`` marks a client's earliest version.
    """
    exports = clients.where("id IS NOT NULL").groupBy("id", F.col("exported_at").alias("since")).agg(F.min(F.struct(
        F.isnull("email").alias("no_email"), "email", F.isnull("country").alias("no_country"), "country")).alias("record"))
    order = Window.partitionBy("id").orderBy("since")
    return exports.select("id", "record.email", "record.country", "since", F.lead("since").over(order).alias("until"),
                          (F.row_number().over(order) == 1).alias("first"))


def _held_at(time: str):
    """Whether a version held at the time in a column."""
    return (F.col("since") <= F.col(time)) & (F.isnull("until") | (F.col(time) < F.col("until")))


def collate_as_recorded(clients: DataFrame, financials: DataFrame, countries: Iterable | None) -> DataFrame:
    """The extract with every financial record once, and the client's e-mail and
    country as they stood when it was made.

    Records older than the client's first export take that one.  A record
    counts if the country of that very version is one of ``countries``.  Only
    clients who ever lived in one of them are joined.
    """
    listed = in_values(F.col("country"), countries)
    ever = F.max(F.coalesce(listed, F.lit(False))).over(Window.partitionBy("id"))
    versions = client_versions(clients).withColumn("ever", ever).where("ever")
    records = financials.where("id IS NOT NULL").select("id", "btc_a", "cc_t", "recorded_at")
    held = _held_at("recorded_at") | (F.col("first") & (F.col("recorded_at") < F.col("since")))
    return records.join(versions, "id").where(held & listed).select(
        F.col("id").alias("client_identifier"), "email", "country", F.col("btc_a").alias("bitcoin_address"),
        F.col("cc_t").alias("credit_card_type"), "recorded_at")


def audience_when_requested(clients: DataFrame, financials: DataFrame, campaigns: DataFrame) -> DataFrame:
    """``(campaign_id, requested_at, id, email)``: each campaign's mailing list as it
    was when the campaign was requested, from what had been exported and
    ingested by then."""
    requests = campaigns.select("campaign_id", "requested_at", F.explode("countries").alias("country")).distinct()
    arrived = financials.where("id IS NOT NULL").groupBy("id").agg(F.min("ingested_at").alias("arrived"))
    return (client_versions(clients).where(F.col("email").rlike(HAS_TEXT))
            .join(broadcast_if_small(requests), "country").where(_held_at("requested_at"))
            .join(arrived, "id").where("arrived <= requested_at")
            .select("campaign_id", "requested_at", "id", "email"))


def mailing_list_changes(clients: DataFrame, financials: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Clients who joined or left a campaign's mailing list since it was
    requested, or whose e-mail changed, with the address on either list."""
    old = audience_when_requested(clients, financials, campaigns).select(
        "campaign_id", F.col("id").alias("client_identifier"), F.col("email").alias("old_email"))
    new = mailing_list(clients, financials, campaigns).select(
        "campaign_id", "client_identifier", F.col("email").alias("new_email"))
    change = (F.when(F.isnull("old_email"), "joined").when(F.isnull("new_email"), "left")
              .when(F.col("old_email") != F.col("new_email"), "changed"))
    return (old.join(new, ["campaign_id", "client_identifier"], "full_outer").withColumn("change", change)
            .where("change IS NOT NULL").select("campaign_id", "client_identifier", "change", "old_email", "new_email"))


def campaign_response(clients: DataFrame, financials: DataFrame, campaigns: DataFrame) -> DataFrame:
    """For each campaign, its clients when it was requested, and how many of them
    traded, and for how much, in the ``RESPONSE_DAYS`` before and after.

    A record falls into a period by when it was made, however late it came in.
    Exact copies of a record count once; null amounts add nothing.
    """
    audience = audience_when_requested(clients, financials, campaigns)
    span = F.expr(f"INTERVAL {24 * RESPONSE_DAYS} HOURS")
    after = F.col("recorded_at") >= F.col("requested_at")
    trades = (financials.distinct().select("id", "amount", "recorded_at").join(audience, "id")
              .where((F.col("recorded_at") >= F.col("requested_at") - span)
                     & (F.col("recorded_at") < F.col("requested_at") + span))
              .groupBy("campaign_id", "id").agg(
                  F.max(F.when(~after, 1)).alias("before"), F.max(F.when(after, 1)).alias("after"),
                  F.sum(F.when(~after, F.col("amount"))).alias("amount_before"),
                  F.sum(F.when(after, F.col("amount"))).alias("amount_after"))
              .groupBy("campaign_id").agg(
                  F.count("before").alias("active_before"), F.count("after").alias("active_after"),
                  F.sum("amount_before").alias("amount_before"), F.sum("amount_after").alias("amount_after")))
    sizes = audience.groupBy("campaign_id").agg(F.count("*").alias("clients"))
    counts = ("clients", "active_before", "active_after", "amount_before", "amount_after")
    return (campaigns.select("campaign_id").join(sizes, "campaign_id", "left").join(trades, "campaign_id", "left")
            .fillna(0, counts).select("campaign_id", *counts))
