"""Credentials in documents, told apart from widely copied examples.

Three patterns always count: values assigned to a password-like name, access
key ids and long hexadecimal strings.  Other long tokens that mix letters and
digits are candidates only.  How many distinct repositories and owners hold a
value decides about it: a credential that lives in a few places of one owner
looks live; one that many owners share, or that its owners copied into many
repositories each, is a published example.  Candidate tokens that
look live are added to the spans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .graph import saved
from .spans import apart, count_of, described, no_spans, pattern_spans

ASSIGN = (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
          r"([A-Za-z0-9+/_.=-]+)")
ACCESS = "AKIA[A-Z0-9]{12,}"
HEX = "[0-9a-f]{32,}"
#: Prefixed service tokens, and signed web tokens of two or more parts.
TOKEN = (r"\b(?:gh[a-z]_|glpat-|xox[a-z]-|sk_live_|sk-)[A-Za-z0-9_-]{16,}+"
         r"|\beyJ[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_.-]{8,}+")
TOKEN_HINT = "gh[a-z]_|glpat-|xox[a-z]-|sk_live_|sk-|eyJ"

#: From so many distinct owners on, a value is a published example.
EXAMPLE_OWNERS = 3
#: And from so many distinct repositories for each owner on.
EXAMPLE_REPOSITORIES = 20


def _long_value(match: Column) -> Column:
    return F.length(F.regexp_extract(match, ASSIGN, 1)) >= 8


def _secret_of(span: Column) -> Column:
    """The credential itself: without the name it is assigned to."""
    return F.when(span["kind"] == "assign", F.regexp_extract(span["value"], ASSIGN, 1)).otherwise(span["value"])


def find_secrets(docs: DataFrame, repository: str = "doc_id", owner: str = "source",
                 example_owners: int = EXAMPLE_OWNERS, example_repositories: int = EXAMPLE_REPOSITORIES
                 ) -> DataFrame:
    """One row per row of ``docs(doc_id, text, <repository>, <owner>)``.

    ``base`` and ``added`` are arrays of spans, ``n_live`` and ``n_examples``
    count the values by ownership.  Null texts count as empty; a null owner or
    repository is none; repeated rows are reported each but count once.
    """
    text = F.coalesce("text", F.lit(""))
    base = F.concat(
        pattern_spans(text, "assign", 0, ASSIGN, "(?i)passw|secret|token|api_?key", _long_value),
        pattern_spans(text, "access", 1, ACCESS, ACCESS), pattern_spans(text, "hex", 2, HEX, HEX))
    found = saved(docs.select(
        "doc_id", F.col(repository).cast("string").alias("repository"), F.col(owner).cast("string").alias("owner"),
        base.alias("base"), pattern_spans(text, "token", 3, TOKEN, TOKEN_HINT).alias("tokens"))
        .withColumn("tokens", apart(F.col("tokens"), F.col("base")))
        .withColumn("row", F.monotonically_increasing_id()))
    # Rows without a candidate stay out of every shuffle.
    values = (found.where("size(base) + size(tokens) > 0")
              .select("row", "repository", "owner", F.explode(F.concat("base", "tokens")).alias("span"))
              .withColumn("secret", F.sha2(_secret_of(F.col("span")), 256)))
    spread = (values.groupBy("secret", "owner", "repository").agg(F.lit(1).alias("one"))
              .groupBy("secret", "owner").agg(F.count("repository").alias("repositories"))
              .groupBy("secret").agg(F.count("owner").alias("owners"), F.sum("repositories").alias("repositories")))
    live = (F.col("owners") < example_owners) & (
        F.col("repositories") < example_repositories * F.greatest("owners", F.lit(1)))
    judged = (values.join(spread, "secret").groupBy("row").agg(
        F.count_if(live).alias("n_live"), F.count_if(~live).alias("n_examples"),
        F.collect_list(F.when(live & (F.col("span.kind") == "token"), F.col("span"))).alias("added")))
    plain = found.where("size(base) + size(tokens) = 0").select(
        "doc_id", "base", no_spans().alias("added"), F.lit(0).cast("long").alias("n_live"),
        F.lit(0).cast("long").alias("n_examples"))
    return plain.union(found.where("size(base) + size(tokens) > 0").join(judged, "row")
                       .select("doc_id", "base", "added", "n_live", "n_examples"))


def secret_report(docs: DataFrame) -> DataFrame:
    """Counts, a digest of the base spans, and all spans of every document."""
    return find_secrets(docs).select(
        "doc_id", *(count_of(F.col("base"), kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
        F.sha2(described(F.col("base")), 256).alias("base_sha256"),
        described(F.concat("base", "added")).alias("spans"), "n_live", "n_examples")
