"""URL verdicts by rules, and by a tree of path templates where no rule fits.

Rules name a host with all its subdomains and a path prefix; the longest one
that fits decides.  Their verdicts are also the labels from which templates
are judged.  Per host, the paths form a tree.  Where the segments below a node
vary almost as much as the paths do, like titles, they become wildcards; where
paths share them, like languages or sections, they stay.  Runs of digits are
always wildcards.  Sibling branches whose labelled purity doesn't differ
significantly from their pooled purity are merged.  A branch without labels
takes the purity of its merged siblings, if there are at least two and its host
has both allowed and blocked paths: where only some sections are labelled, all
alike, they say nothing about those beside them.  A template is rejected
when its share of blocked paths, smoothed towards a half, is at least
``REJECT_SHARE``, so templates without any evidence are kept.

Evidence is counted in distinct paths, so pages that are listed repeatedly
don't change a verdict.  Everything works on distinct path shapes with their
path counts, of which a host has far fewer than pages.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .graph import saved

#: Distinct segments below a node, as a share of the paths there, that make wildcards.
VARIED_SHARE = 0.5
SMOOTHING = 10.0
REJECT_SHARE = 0.7
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Wildcards and segments without letters, but for a file extension.
_UNNAMED = r"^\P{L}*(?:\.[A-Za-z]+)?$"
_PARTS = r"(?s)^.*?://([^/?#]*+)([^?#]*+)"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash."""
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def rule_for(host: Column, path: Column, rules: Iterable[tuple[str, str]]) -> Column:
    """The longest rule (``host/path``) that fits, or null."""
    found = F.lit(None).cast("string")
    for rule in sorted({rule for _, rule in rules}, key=lambda rule: (len(rule), rule)):
        name, _, rest = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{rest}")
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _templates(shapes: DataFrame) -> DataFrame:
    """``(site, shape, reject)`` for ``shapes(site, shape, paths, labelled, blocked)``."""
    # A running hash names each node: the path from the root down to it.
    segments = F.split("shape", "/")
    nodes = F.aggregate(
        segments, F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<long>").alias("all")),
        lambda state, segment: F.struct(
            F.xxhash64(state["at"], segment).alias("at"),
            F.concat(state["all"], F.array(F.xxhash64(state["at"], segment))).alias("all")),
        lambda state: state["all"])
    parents = F.concat(F.array(F.lit(0).cast("long")), F.slice(nodes, 1, F.size(segments) - 1))
    placed = shapes.select("*", F.posexplode(F.arrays_zip(
        segments.alias("segment"), nodes.alias("node"), parents.alias("parent"))).alias("depth", "step"))
    placed = placed.select("site", "shape", "paths", "depth", "step.segment", "step.node", "step.parent")
    varied = (placed.groupBy("site", "parent", "node").agg(F.sum("paths").alias("below"))
              .groupBy("site", "parent").agg((F.count("*") / F.sum("below") >= VARIED_SHARE).alias("varied")))
    named = (placed.join(varied, ["site", "parent"])
             .select("site", "shape", F.struct("depth", F.when(
                 F.col("varied") & ~F.col("segment").rlike(_UNNAMED), "*").otherwise(F.col("segment"))
                 .alias("name")).alias("step"))
             .groupBy("site", "shape").agg(F.array_sort(F.collect_list("step")).alias("steps"))
             .select("site", "shape", F.col("steps.name").alias("names")))
    # The branch above the last kept name is what similar siblings merge into.
    last = F.array_max(F.transform("names", lambda name, place: F.when(
        ~name.rlike(_UNNAMED), place)))
    leaves = shapes.join(named, ["site", "shape"]).select(
        "site", "shape", "labelled", "blocked", F.array_join("names", "/").alias("template"),
        F.array_join(F.transform("names", lambda name, place: F.when(place == last, "*").otherwise(name)),
                     "/").alias("branch"))
    own = leaves.groupBy("site", "branch", "template").agg(F.sum("labelled").alias("n"), F.sum("blocked").alias("k"))
    pooled = own.groupBy("site", "branch").agg((F.sum("k") / F.greatest(F.sum("n"), F.lit(1))).alias("rate"))
    n, k, rate = F.col("n"), F.col("k"), F.col("rate")
    mixed = own.groupBy("site").agg((F.sum("k").between(1, F.sum("n") - 1)).alias("mixed"))
    compared = own.join(pooled, ["site", "branch"]).join(mixed, "site").withColumn(
        "similar", (n > 0) & (F.abs(k - n * rate) <= 2 * F.sqrt(n * rate * (1 - rate))))
    merged = compared.where("similar").groupBy("site", "branch").agg(
        F.count("*").alias("siblings"), F.sum("n").alias("merged_n"), F.sum("k").alias("merged_k"))
    joins = F.coalesce(F.col("similar") | ((n == 0) & F.col("mixed") & (F.col("siblings") > 1)), F.lit(False))
    n, k = F.when(joins, F.col("merged_n")).otherwise(n), F.when(joins, F.col("merged_k")).otherwise(k)
    judged = compared.join(merged, ["site", "branch"], "left").select(
        "site", "template", "branch", ((k + SMOOTHING / 2) / (n + SMOOTHING) >= REJECT_SHARE).alias("reject"))
    return leaves.join(judged, ["site", "template", "branch"]).select("site", "shape", "reject")


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str]]) -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` for every row of ``pages(page_id, url)``.

    ``rules`` are pairs of ``allow`` or ``block`` and ``host/path``.  Null
    URLs and those without ``://`` have an empty host and path and are judged
    by their (empty) template; repeated rows are judged each.
    """
    rules = list(rules)
    blocked = sorted(rule for verdict, rule in rules if verdict == "block")
    parsed = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    parsed = saved(parsed.withColumn("rule", rule_for(F.col("host"), F.col("path"), rules)))
    shape = F.regexp_replace("path", "[0-9]++", "0").alias("shape")
    paths = parsed.select("host", "path", "rule").distinct()
    shapes = saved(paths.groupBy(F.col("host").alias("site"), shape).agg(
        F.count("*").alias("paths"), F.count("rule").alias("labelled"),
        F.count_if(F.col("rule").isin(blocked)).alias("blocked")))
    open_pages = parsed.where("rule is null").select("*", shape)
    # Pages that a rule decides need no template, and stay out of the join.
    by_template = open_pages.join(_templates(shapes).withColumnRenamed("site", "host"),
                                  ["host", "shape"], "left")
    verdict = lambda reject: F.when(reject, "block").otherwise("allow").alias("verdict")
    return parsed.where("rule is not null").select(
        "page_id", "host", "path", "rule", verdict(F.col("rule").isin(blocked))).union(
        by_template.select("page_id", "host", "path", "rule", verdict(F.coalesce("reject", F.lit(False)))))
