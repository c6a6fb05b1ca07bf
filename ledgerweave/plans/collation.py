"""The collation plan and its campaign-wide forms.

``collate`` composes select -> filter -> join -> rename -> drop into one lazy
plan.  Catalyst pushes the value-list filter and the join's implied
``IS NOT NULL(key)`` into the Parquet scans and prunes both scans to the kept
columns; no step runs a Spark job.

The campaign forms run the collation for many country lists at once: the
requested (campaign, country) pairs are a small table joined to the clients,
so every input is scanned once however many campaigns there are.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..functions.columns import drop_columns, rename_columns, renamed_names, select_columns
from ..functions.names import col, require, resolve
from ..operators.audit import collation_counts, preview
from ..operators.filters import filter_in
from ..operators.joins import broadcast_if_small, find_hot_keys, join_on
from ..sources.csv import WRITE_OPTIONS, check_output_path, write_csv
from .spec import STANDARD_SPEC, CollationSpec

log = logging.getLogger("ledgerweave.collation")

COLLATED_COLUMNS = ("client_identifier", "email", "country", "bitcoin_address",
                    "credit_card_type")
# Without adaptive skew handling, a key is joined apart from so many average
# shuffle partitions on.
HOT_KEY_PARTITIONS = 4
# Client rows that a preview joins at first, and at most before it joins all.
PREVIEW_CLIENTS = 128
MOST_PREVIEW_CLIENTS = 1 << 16


def fallback_hot_key_share(df: DataFrame) -> float:
    """Share of the rows from which a key would swell its shuffle partition."""
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return min(0.05, HOT_KEY_PARTITIONS / partitions)


def adaptive_skew_join_enabled(df: DataFrame) -> bool:
    """Whether the session splits skewed join partitions at run time."""
    conf = df.sparkSession.conf
    return (conf.get("spark.sql.adaptive.enabled", "true").lower() == "true"
            and conf.get("spark.sql.adaptive.skewJoin.enabled", "true").lower() == "true")


def check_spec(spec: CollationSpec, clients: DataFrame, financials: DataFrame) -> None:
    """Raise ``ValueError`` naming every problem of ``spec`` for these inputs."""
    found = spec.problems(clients.columns, financials.columns)
    if found:
        raise ValueError(f"collation spec {spec.spec_id} cannot run: {', '.join(found)}")


def collate(clients: DataFrame, financials: DataFrame, countries: Iterable | None,
            spec: CollationSpec = STANDARD_SPEC, hot_keys: Sequence | None = None) -> DataFrame:
    """Clients whose filter column is one of ``countries``, joined to their
    financial records, renamed and trimmed as ``spec`` says.

    An empty or missing ``countries`` list gives no rows.  The spec is
    checked against the input schemas first, so a bad spec fails before any
    data is read.
    """
    check_spec(spec, clients, financials)
    kept_clients = select_columns(clients, spec.clients_columns)
    kept_financials = select_columns(financials, spec.financials_columns)
    audience = filter_in(kept_clients, spec.filter_column, countries)
    joined = join_on(audience, kept_financials, spec.join_key, hot_keys=hot_keys)
    return drop_columns(rename_columns(joined, spec.renames), spec.drop_columns)


def collate_evenly(clients: DataFrame, financials: DataFrame, countries: Iterable | None,
                   spec: CollationSpec = STANDARD_SPEC) -> DataFrame:
    """``collate``, with hot keys joined apart where the session can't split
    skewed joins itself.  Finding them reads the financial keys once more."""
    hot = None
    if not adaptive_skew_join_enabled(clients):
        hot = find_hot_keys(select_columns(financials, spec.financials_columns),
                            spec.join_key, fallback_hot_key_share(financials))
    return collate(clients, financials, countries, spec, hot_keys=hot)


def _few_rows(spark: SparkSession, rows: list[Row], schema: StructType) -> DataFrame:
    """Collected rows as a table that Spark keeps in the plan, without a job."""
    columns = zip(*rows) if rows else ([] for _ in schema)
    return spark.createDataFrame(pa.table([pa.array(column) for column in columns], names=schema.names), schema)


def preview_collation(clients: DataFrame, financials: DataFrame, countries: Iterable | None,
                      n: int = 20, ordered: bool = True, spec: CollationSpec = STANDARD_SPEC) -> DataFrame:
    """Up to ``n`` rows of the collation; with ``ordered`` the first ones by all
    columns, which needs the join key to be the first column kept.

    A few matching clients are joined first, and more only while rows are
    lacking.  Spark reads the splits of a table a few at a time until a limit
    is met, so an unordered preview touches a small part of both inputs.  An
    ordered one takes the lowest keys, each with all its client rows.
    """
    check_spec(spec, clients, financials)
    audience = filter_in(select_columns(clients, spec.clients_columns), spec.filter_column, countries)
    key = require(audience, spec.join_key, "join key")
    audience = audience.where(col(key).isNotNull())
    right = col(require(financials, spec.join_key, "join key"))
    wanted = PREVIEW_CLIENTS
    while wanted <= MOST_PREVIEW_CLIENTS:
        some = (audience.orderBy(col(key)) if ordered else audience).limit(wanted).collect()
        every = len(some) < wanted
        if ordered and not every:  # the last key may have more rows
            some = [row for row in some if row[key] != some[-1][key]]
        if some or every:
            few = _few_rows(clients.sparkSession, some, audience.schema)
            # The lowest keys lie close together, which Parquet's statistics can use.
            records = financials.where(right.between(some[0][key], some[-1][key])) if ordered and some else financials
            joined = collate(F.broadcast(few), records, countries, spec)
            rows = preview(joined, n, order_by=joined.columns if ordered else None).collect()
            if every or len(rows) == n:
                return _few_rows(clients.sparkSession, rows, joined.schema)
        wanted *= 16
    rows = collate(clients, financials, countries, spec)
    return preview(rows, n, order_by=rows.columns if ordered else None)


def log_stage_counts(clients: DataFrame, financials: DataFrame, countries: Iterable | None,
                     spec: CollationSpec = STANDARD_SPEC) -> dict[str, int]:
    """Log the four stage counts, computed in one aggregate job, and return them."""
    counts = collation_counts(clients, financials, countries,
                              spec.filter_column, spec.join_key).collect()
    result = {row["stage"]: row["row_count"] for row in counts}
    for stage in ("clients", "financials", "filtered", "joined"):
        log.info("collation stage %s: %d rows", stage, result[stage])
    return result


def collate_to_csv(clients: DataFrame, financials: DataFrame, out_path: str,
                   countries: Iterable | None, spec: CollationSpec = STANDARD_SPEC,
                   single_file: bool = False, log_counts: bool = True,
                   hot_key_share: float | None = None) -> DataFrame:
    """Run the collation and write it as CSV with a header into ``out_path``.

    Earlier content of ``out_path`` is replaced; an ``out_path`` that is or
    holds an input file is refused before anything runs.  The rows are
    written by the executors; Spark's commit protocol publishes the files
    only when the whole job succeeds, so a rerun after a failure leaves one
    complete output.  ``hot_key_share`` (for example 0.05) first finds the
    keys holding at least that share of the financial records and joins them
    apart (see ``operators.joins``).  Left unset, ``collate_evenly`` decides.
    Returns the collated DataFrame.
    """
    check_output_path(out_path, [clients, financials])
    if hot_key_share:
        hot = find_hot_keys(select_columns(financials, spec.financials_columns),
                            spec.join_key, hot_key_share)
        result = collate(clients, financials, countries, spec, hot_keys=hot)
    else:
        result = collate_evenly(clients, financials, countries, spec)
    if log_counts:
        log_stage_counts(clients, financials, countries, spec)
    write_csv(result, out_path, single_file=single_file, guard_inputs=[clients, financials])
    return result


def campaign_pairs(campaigns: DataFrame, id_column: str = "campaign_id",
                   list_column: str = "countries", distinct: bool = True) -> DataFrame:
    """Distinct ``(campaign_id, country)`` pairs of the requested lists.

    Null lists, empty lists and null elements give no pair; a value listed
    twice gives one pair.
    """
    pairs = (campaigns
             .select(col(id_column).alias("campaign_id"),
                     F.explode(col(list_column)).alias("__value"))
             .where(F.col("__value").isNotNull()))
    return pairs.distinct() if distinct else pairs


def small_campaign_pairs(campaigns: DataFrame) -> DataFrame:
    """Campaign pairs, broadcast when their measured size allows.

    The undeduplicated pairs bound the distinct ones and are measured in a
    single map-only pass over the campaign requests.
    """
    return broadcast_if_small(campaign_pairs(campaigns),
                              bound=campaign_pairs(campaigns, distinct=False))


def collate_campaigns(clients: DataFrame, financials: DataFrame, campaigns: DataFrame,
                      spec: CollationSpec = STANDARD_SPEC) -> DataFrame:
    """The collation of every campaign's country list, in one plan.

    Each output row carries its ``campaign_id`` first.  Matching stays exact;
    a client row selected by two campaigns appears once under each.  The
    pairs table is as small as the campaign requests; it is broadcast after
    its size is measured, so the clients are never shuffled to meet it.  As
    in ``collate_to_csv``, hot keys are joined apart when the session cannot
    split skewed joins itself.
    """
    check_spec(spec, clients, financials)
    kept_clients = select_columns(clients, spec.clients_columns)
    kept_financials = select_columns(financials, spec.financials_columns)
    filter_col = require(kept_clients, spec.filter_column, "filter column")
    pairs = small_campaign_pairs(campaigns)
    audience = (kept_clients
                .join(pairs, col(filter_col) == F.col("__value"), "inner")
                .select("campaign_id", *[col(c) for c in kept_clients.columns]))
    hot = None
    if not adaptive_skew_join_enabled(financials):
        hot = find_hot_keys(kept_financials, spec.join_key, fallback_hot_key_share(financials))
    joined = join_on(audience, kept_financials, spec.join_key, hot_keys=hot)
    return drop_columns(rename_columns(joined, spec.renames), spec.drop_columns)


def _packed_row(spec: CollationSpec, clients: DataFrame, financials: DataFrame) -> Column:
    """The row that ``spec`` makes of the structs ``client`` and ``record``, as JSON."""
    kept_clients, kept_records = spec.kept(clients.columns, financials.columns)
    sources = [("client", resolve(clients.columns, name)) for name in kept_clients]
    sources += [("record", resolve(financials.columns, name)) for name in kept_records
                if name.lower() != spec.join_key.lower()]
    names = renamed_names([name for _, name in sources], spec.renames)
    dropped = {name.lower() for name in spec.drop_columns}
    return F.to_json(F.struct(*(F.col(side)[source].alias(name) for (side, source), name in zip(sources, names)
                                if name.lower() not in dropped)), {"ignoreNullFields": "false"})


def collate_specs(clients: DataFrame, financials: DataFrame, campaigns: DataFrame,
                  specs: Iterable[CollationSpec]) -> DataFrame:
    """``(spec_id, campaign_id, row)``: every spec run for every campaign.

    Specs with the same join key, usually all, share one join, so both inputs
    are read once however many specs there are; each joined pair is then packed
    into a JSON object for every spec that wants it, nulls kept.  Filter columns
    are compared as text.  Invalid specs are skipped.
    """
    by_key: dict[str, list[CollationSpec]] = {}
    for spec in specs:
        if not spec.problems(clients.columns, financials.columns):
            by_key.setdefault(spec.join_key.lower(), []).append(spec)
    out = clients.sparkSession.createDataFrame([], "spec_id bigint, campaign_id bigint, row string")
    for key, mine in by_key.items():
        filters = list(dict.fromkeys(spec.filter_column.lower() for spec in mine))
        choices = F.array(*(F.struct(F.lit(place).alias("filter"), col(require(clients, name)).cast("string").alias("value"))
                            for place, name in enumerate(filters)))
        audience = (clients.select(col(require(clients, key)).alias("__key"), F.struct("*").alias("client"),
                                   F.explode(choices).alias("choice"))
                    .join(small_campaign_pairs(campaigns), F.col("choice.value") == F.col("__value"))
                    .select("__key", "client", "campaign_id", "choice.filter"))
        records = financials.select(col(require(financials, key)).alias("__key"), F.struct("*").alias("record"))
        hot = None
        if not adaptive_skew_join_enabled(financials):
            hot = find_hot_keys(records, "__key", fallback_hot_key_share(financials))
        packed = F.array(*(F.when(F.col("filter") == filters.index(spec.filter_column.lower()), F.struct(
            F.lit(spec.spec_id).cast("bigint").alias("spec_id"), _packed_row(spec, clients, financials).alias("row")))
            for spec in mine))
        rows = join_on(audience, records, "__key", hot_keys=hot).select("campaign_id", F.explode(packed).alias("made"))
        out = out.union(rows.where("made IS NOT NULL").select("made.spec_id", "campaign_id", "made.row"))
    return out


def campaign_counts(clients: DataFrame, financials: DataFrame, campaigns: DataFrame,
                    spec: CollationSpec = STANDARD_SPEC) -> DataFrame:
    """``filtered`` and ``joined`` row counts of every campaign.

    Counts come from per-(campaign, key) and per-key partial aggregates, so
    the campaign extracts are never materialised: ``joined`` is the sum over
    keys of client rows times financial rows.  Campaigns without pairs or
    matches get zeros.
    """
    fcol = require(clients, spec.filter_column, "filter column")
    ckey = require(clients, spec.join_key, "join key")
    fkey = require(financials, spec.join_key, "join key")
    pairs = small_campaign_pairs(campaigns)
    # The pairs (as small as the campaign requests) select the clients first,
    # so only clients some campaign asks for are aggregated.
    per_campaign_key = (clients.select(col(fcol).alias("__value"), col(ckey).alias("__key"))
                        .join(pairs, "__value", "inner")
                        .groupBy("campaign_id", "__key").agg(F.count(F.lit(1)).alias("m")))
    per_key = financials.where(col(fkey).isNotNull()).groupBy(col(fkey).alias("__key")).agg(
        F.count(F.lit(1)).alias("n"))
    # One left join gives both counts: null keys and keys without financial
    # records add to ``filtered`` only.
    totals = (per_campaign_key.join(per_key, "__key", "left")
              .groupBy("campaign_id")
              .agg(F.sum("m").alias("filtered"),
                   F.sum(F.col("m") * F.coalesce(F.col("n"), F.lit(0))).alias("joined")))
    ids = campaigns.select(F.col("campaign_id")).distinct()
    wide = (ids.join(totals, "campaign_id", "left")
            .select("campaign_id",
                    F.coalesce("filtered", F.lit(0)).cast("bigint").alias("filtered"),
                    F.coalesce("joined", F.lit(0)).cast("bigint").alias("joined")))
    return wide.select("campaign_id", F.expr(
        "stack(2, 'filtered', filtered, 'joined', joined) AS (stage, row_count)"))


def campaign_reach(clients: DataFrame, financials: DataFrame, campaigns: DataFrame,
                   spec: CollationSpec = STANDARD_SPEC, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct clients each campaign's extract reaches.

    A client is reached when its key matches at least one financial record,
    so the extract itself is not built: matching client keys are semi-joined
    to the distinct financial keys (deduplicated on the map side first, so a
    key with millions of records ships once per task) and counted with
    HyperLogLog sketches merged across partitions.  ``lg_config_k=14`` gives
    a relative standard error near 0.8%; small counts are exact.  Campaigns
    that reach nobody get exactly 0.
    """
    fcol = require(clients, spec.filter_column, "filter column")
    ckey = require(clients, spec.join_key, "join key")
    fkey = require(financials, spec.join_key, "join key")
    pairs = small_campaign_pairs(campaigns)
    audience = (clients.where(col(ckey).isNotNull())
                .select(col(fcol).alias("__value"), col(ckey).alias("__key"))
                .join(pairs, "__value", "inner"))
    fin_keys = financials.where(col(fkey).isNotNull()).select(col(fkey).alias("__key")).distinct()
    reached = audience.join(fin_keys, "__key", "left_semi")
    estimate = reached.groupBy("campaign_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("__key", lg_config_k)).alias("approx_clients"))
    ids = campaigns.select(F.col("campaign_id")).distinct()
    return ids.join(estimate, "campaign_id", "left").select(
        "campaign_id", F.coalesce("approx_clients", F.lit(0)).cast("bigint").alias("approx_clients"))


def write_campaign_extracts(clients: DataFrame, financials: DataFrame, campaigns: DataFrame,
                            out_root: str, spec: CollationSpec = STANDARD_SPEC,
                            campaign_ids: Sequence | None = None) -> DataFrame:
    """Write every campaign's extract as CSV into ``out_root/campaign_id=ID``.

    All campaigns are computed and written in one job, partitioned by
    campaign.  Dynamic partition overwrite replaces only the folders of the
    campaigns being written, so ``campaign_ids=[...]`` reruns just those
    campaigns and leaves the others' folders untouched.  A campaign without
    rows still gets a folder holding a header-only file.  The write itself
    observes which campaigns had rows (a set, so retried tasks cannot skew
    it); only if that observation is unavailable are the campaigns counted
    in a separate aggregate job.  Returns the campaigns' rows (lazy).
    """
    if campaign_ids is not None:
        campaigns = campaigns.where(F.col("campaign_id").isin(list(campaign_ids)))
    check_output_path(out_root, [clients, financials, campaigns])
    rows = collate_campaigns(clients, financials, campaigns, spec)
    seen = Observation("campaigns_written")
    # Rebalancing makes the file count follow each campaign's size.
    (rows.observe(seen, F.collect_set("campaign_id").alias("ids")).hint("rebalance", "campaign_id")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("campaign_id").options(**WRITE_OPTIONS).csv(out_root))
    # Campaign requests are configuration (one row per request), so their
    # ids are few; each campaign without rows gets a header-only file.
    requested = {row["campaign_id"] for row in campaigns.select("campaign_id").collect()}
    try:
        written = set(seen.get["ids"])
    except Exception:
        counts = campaign_counts(clients, financials, campaigns, spec)
        written = {row["campaign_id"] for row in
                   counts.where((F.col("stage") == "joined") & (F.col("row_count") > 0))
                   .select("campaign_id").collect()}
    header_only = rows.drop("campaign_id").limit(0)
    for campaign_id in sorted(requested - written):
        write_csv(header_only, f"{out_root.rstrip('/')}/campaign_id={campaign_id}")
    return rows
