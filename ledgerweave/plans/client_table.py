"""The client table brought up to date from landed client files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.landed import clean_records
from .audience import AGE

FIELDS = ("first_name", "last_name", "email", "country")


def refresh_clients(clients: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per client id: its latest export, taken whole.

    Exports are the rows of ``clients`` and the landed client records without
    a problem, made on the date in their file's name.  At equal times a landed
    record wins, the last one of the greatest file name; among table rows the
    smallest names, e-mail and country win, nulls last.  ``file_name`` is null
    for table rows.  Both sides are reduced to a row per id before they meet.
    """
    day = F.regexp_replace(F.regexp_extract("file_name", "/([0-9-]+)", 1), "-", "")
    landed = (clean_records(lines, "clients").where("id IS NOT NULL")
              .withColumn("exported_at", F.try_to_date(day, "yyyyMMdd").cast("timestamp_ntz"))
              .groupBy("id").agg(F.max(F.struct("exported_at", "file_name", "line_no", *FIELDS)).alias("landed")))
    order = [column for name in FIELDS for column in (F.isnull(name).alias(f"no_{name}"), F.col(name))]
    stored = clients.where("id IS NOT NULL").groupBy("id").agg(
        F.min(F.struct(F.expr(AGE).alias("age"), *order, "exported_at")).alias("stored"))
    newer = F.coalesce(F.col("landed.exported_at") >= F.col("stored.exported_at"), F.isnull("stored"))
    pick = lambda name: F.when(newer, F.col(f"landed.{name}")).otherwise(F.col(f"stored.{name}")).alias(name)
    return landed.join(stored, "id", "full_outer").select(
        "id", *map(pick, FIELDS), pick("exported_at"), F.when(newer, F.col("landed.file_name")).alias("file_name"))
