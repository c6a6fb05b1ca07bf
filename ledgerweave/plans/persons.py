"""Client ids that belong to one person."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.components import components, join_evenly
from ..session import saved


def link_client_ids(clients: DataFrame, financials: DataFrame) -> DataFrame:
    """``(client_identifier, person_identifier)`` for every client id of either table.

    Ids that share an e-mail address, whatever its case and surrounding white
    space, or a wallet address belong to one person, and so do ids linked over
    others.  The smallest of them identifies the person.  Blank texts and
    addresses without ``@`` link nothing.  Each shared address links its ids to
    the smallest one, never to each other, so an address that many ids share
    gives as many links as ids.
    """
    def trimmed(name):
        return F.regexp_replace(name, r"(?U)^\s+|\s+$", "")
    emails = clients.select("id", F.lower(trimmed("email")).alias("text")).where("contains(text, '@')")
    wallets = financials.select("id", trimmed("btc_a").alias("text")).where("text <> ''")
    shared = saved(emails.select("id", F.concat(F.lit("email "), "text").alias("address"))
                   .union(wallets.select("id", F.concat(F.lit("wallet "), "text"))).where("id IS NOT NULL").distinct())
    least = shared.groupBy("address").agg(F.min("id").alias("least"), F.count("*").alias("n")).where("n > 1")
    links = join_evenly(shared, least, "address", shared.count()).select(F.col("id").alias("a"), F.col("least").alias("b"))
    persons = components(links).select(F.col("node").alias("id"), "root")
    ids = clients.select("id").union(financials.select("id")).where("id IS NOT NULL").distinct()
    return ids.join(persons, "id", "left").select(
        F.col("id").alias("client_identifier"), F.coalesce("root", "id").alias("person_identifier"))
