"""Personal data in documents, by votes of weak labelers.

E-mail addresses, IP addresses, payment cards and phone numbers that match
their patterns always count.  Stricter forms are candidates where the general
pattern failed, as when a phone number runs into the digits behind it.

Three kinds of labelers vote on every span or abstain: the format itself, a
gazetteer (issuer prefixes, area codes, special address ranges) and the words
in front of it.  Expectation-maximisation over the few distinct vote patterns
estimates how reliable each labeler is and how likely each pattern is
personal data.  These probabilities train the final classifier, naive Bayes
over a span's kind, size and surroundings, which decides about the candidates.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .graph import saved
from .spans import (SPAN, apart, count_of, described, digits_of, luhn_valid, no_spans,
                    pattern_spans)

# Runs that cannot match from their start cannot match from their middle
# either, so a search begins at the start of a run or after the last match.
EMAIL = (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
STRICT_CARD = r"(?<![0-9])[3-6][0-9]{3}(?:[0-9]{12}|(?:\x20[0-9]{4}){3}|(?:-[0-9]{4}){3})(?![0-9])"
STRICT_PHONE = r"(?:\+1\x20?)?\([2-9][0-9]{2}\)\x20?[0-9]{3}-[0-9]{4}(?![0-9])"
KINDS = ("email", "ip", "card", "phone")
CUES = "(?i)(?:e-?mail|mail|contact|phone|call|tel|mobile|fax|card|visa|ip|address|host)[^A-Za-z0-9]*$"
VOTES = ("format_vote", "gazetteer_vote", "context_vote")
FEATURES = ("kind", "digits", "before", "after")


def _ip_parts(match: Column) -> Column:
    return F.forall(F.split(match, r"\."), lambda part: F.ltrim(part, F.lit("0")).rlike(
        "^(?:|[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))


def _card_number(match: Column) -> Column:
    digits = digits_of(match)
    return F.when(F.length(digits).between(12, 19), luhn_valid(digits)).otherwise(False)


def _phone_number(match: Column) -> Column:
    return F.length(digits_of(match)).between(9, 15)


def base_spans(text: Column) -> Column:
    return F.concat(
        pattern_spans(text, "email", 0, EMAIL, "@"),
        pattern_spans(text, "ip", 1, IP, r"[0-9]\.[0-9]++\.[0-9]++\.[0-9]", _ip_parts),
        pattern_spans(text, "card", 2, CARD, r"[0-9](?:[\x20-]?[0-9]){11}", _card_number),
        pattern_spans(text, "phone", 3, PHONE, r"\+[0-9]", _phone_number))


def estimate(patterns: Iterable[tuple[tuple[int | None, ...], int]], rounds: int = 100
             ) -> dict[tuple[int | None, ...], float]:
    """Probability that each pattern of votes is personal data.

    ``patterns`` are votes (1, 0 or None for none) with their counts; each
    labeler has one rate of votes on true and one on false spans.
    """
    patterns = list(patterns)
    labelers = len(patterns[0][0]) if patterns else 0
    truth = {votes: (1 + sum(v == 1 for v in votes)) / (2 + sum(v is not None for v in votes))
             for votes, _ in patterns}
    for _ in range(rounds):
        right = sum(truth[votes] * count for votes, count in patterns)
        total = sum(count for _, count in patterns)
        share = (right + 1) / (total + 2)
        rates = []
        for labeler in range(labelers):
            said = [(votes, count) for votes, count in patterns if votes[labeler] is not None]
            yes = [(votes, count) for votes, count in said if votes[labeler]]
            # Priors of a labeler that is mostly right keep the two classes apart.
            rates.append((
                (sum(truth[v] * n for v, n in yes) + 8) / (sum(truth[v] * n for v, n in said) + 10),
                (sum((1 - truth[v]) * n for v, n in yes) + 2) / (sum((1 - truth[v]) * n for v, n in said) + 10)))
        for votes, _ in patterns:
            odds = math.log(share / (1 - share))
            for vote, (hit, miss) in zip(votes, rates):
                if vote is not None:
                    odds += math.log(hit / miss) if vote else math.log((1 - hit) / (1 - miss))
            truth[votes] = 1 / (1 + math.exp(-max(-30, min(30, odds))))
    return truth


def _features(span: Column, left: Column, right: Column) -> list[Column]:
    """The classifier's features of a span and the labelers' votes on it, from
    the span and the text on either side."""
    value, kind = span["value"], span["kind"]
    digits = digits_of(value)
    return [
        kind.alias("kind"), F.least(F.length(digits), F.lit(20)).alias("digits"),
        F.when(left == "", "edge").when(left.rlike(r"\s$"), "space")
        .when(left.rlike("[0-9]$"), "digit").otherwise("other").alias("before"),
        F.when(right == "", "edge").when(right.rlike(r"^\s"), "space")
        .when(right.rlike("^[0-9]"), "digit").otherwise("other").alias("after"),
        F.when(kind == "card", value.rlike(f"^{STRICT_CARD}$") & luhn_valid(digits))
        .when(kind == "phone", value.rlike(f"^{STRICT_PHONE}$") | F.length(digits).between(10, 13))
        .when(kind == "email", value.rlike(r"\.[A-Za-z]{2,}$"))
        .otherwise(~value.rlike(r"(?:^|\.)0[0-9]")).cast("int").alias("format_vote"),
        F.when(kind == "card", digits.rlike("^(?:4|5[1-5]|2[2-7]|3[47]|6011|65)"))
        .when(kind == "phone", ~digits.rlike("^1?[01]"))
        .when(kind == "ip", ~value.rlike(r"^(?:0|127|255)\."))
        .cast("int").alias("gazetteer_vote"),
        F.when(left.rlike(CUES), 1).when(left.rlike("(?i)(?:version|order|item|no\\.|#)\\s*$"), 0).alias("context_vote")]


def _classified(spans: DataFrame) -> DataFrame:
    """Adds ``chance``, the final classifier's probability of each span."""
    voted = saved(spans.select("*", *_features(F.col("span"), F.col("left"), F.col("right"))))
    patterns = [(tuple(row[name] for name in VOTES), row["count"])
                for row in voted.groupBy(*VOTES).count().collect()]  # 27 rows at most
    truth = estimate(sorted(patterns, key=str))
    chance = F.lit(0.5)
    for votes, probability in truth.items():
        same = F.lit(True)
        for name, vote in zip(VOTES, votes):
            same &= F.col(name).eqNullSafe(F.lit(vote).cast("int"))
        chance = F.when(same, F.lit(probability)).otherwise(chance)
    soft = voted.withColumn("truth", chance)
    # Every feature has a few dozen values at most, whatever the corpus.
    seen = soft.select("truth", F.explode(F.array(*(
        F.concat(F.lit(f"{name}="), F.col(name).cast("string")) for name in FEATURES))).alias("feature"))
    sums = {row.feature: (row.yes, row.no) for row in seen.groupBy("feature").agg(
        F.sum("truth").alias("yes"), F.sum(1 - F.col("truth")).alias("no")).collect()}
    yes, no = (sum(sums[name][k] for name in sums if name.startswith("kind=")) for k in (0, 1))
    odds = F.lit(math.log((yes + 1) / (no + 1)))
    for name in FEATURES:
        part = F.lit(0.0)
        for feature, (hit, miss) in sorted(sums.items()):
            if feature.startswith(f"{name}="):
                part = F.when(F.col(name).cast("string") == feature.partition("=")[2],
                              F.lit(math.log((hit + 1) / (yes + 2)) - math.log((miss + 1) / (no + 2)))).otherwise(part)
        odds += part
    votes = F.log(F.col("truth") / (1 - F.col("truth")))
    return soft.withColumn("chance", 1 / (1 + F.exp(-(odds + votes) / 2)))


def _strict_spans(text: Column, base: Column) -> Column:
    """Candidates: stricter forms where the general patterns found nothing."""
    return apart(F.concat(
        pattern_spans(text, "card", 2, STRICT_CARD, STRICT_CARD, lambda value: luhn_valid(digits_of(value))),
        pattern_spans(text, "phone", 3, STRICT_PHONE, r"\([2-9][0-9]{2}\)\x20?[0-9]{3}-")), base)


def _surrounded(text: Column, spans: Column) -> Column:
    """Each span with the text on either side of it."""
    return F.transform(spans, lambda span: F.struct(
        span.alias("span"),
        F.substring(text, F.greatest(span["start"] - 19, F.lit(1)), F.least(span["start"], F.lit(20))).alias("left"),
        F.substring(text, span["end"] + 1, F.lit(1)).alias("right")))


def _matches(docs: DataFrame, keep: Iterable[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Base spans and candidates of every row, and one row for each of them."""
    text = F.coalesce("text", F.lit(""))
    found = docs.select("doc_id", "text", *keep, base_spans(text).alias("base"))
    found = found.withColumn("strict", _strict_spans(text, F.col("base")))
    found = saved(found.select(
        "doc_id", *keep, "base", F.size("strict").alias("open"),
        _surrounded(text, F.concat("base", "strict")).alias("near"), F.monotonically_increasing_id().alias("row")))
    return found, found.where("size(near) > 0").select(
        "row", (F.col("open") > 0).alias("open"), F.size("base").alias("n_base"),
        F.posexplode("near").alias("place", "near")).select("row", "open", "n_base", "place", "near.*")


def find_personal_data(docs: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """``(doc_id, *keep, base, added)`` for every row of ``docs(doc_id, text)``:
    the spans of the four patterns, and the candidates the classifier accepts.

    Null texts count as empty; repeated rows are reported each.
    """
    found, spans = _matches(docs, keep)
    added = (_classified(spans).where("open and place >= n_base and chance >= 0.5")
             .groupBy("row").agg(F.collect_list("span").alias("added")))
    settled = found.where("open = 0").select("doc_id", *keep, "base", no_spans().alias("added"))
    return settled.union(found.where("open > 0").join(added, "row", "left").select(
        "doc_id", *keep, "base", F.coalesce(F.col("added").cast(f"array<{SPAN}>"), no_spans()).alias("added")))


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Counts, a digest of the base spans, and all spans of every document."""
    return find_personal_data(docs).select(
        "doc_id", *(count_of(F.col("base"), kind).alias(f"n_{kind}") for kind in KINDS),
        F.sha2(described(F.col("base")), 256).alias("base_sha256"),
        described(F.concat("base", "added")).alias("spans"))


def redacted(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in square brackets;
    overlapping spans are replaced together, by the kind of the first."""
    def add(state, span):
        fresh = span["start"] >= state["at"]
        gap = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"),
                        F.when(fresh, F.concat(state["out"], gap, F.lit("["), span["kind"], F.lit("]")))
                        .otherwise(state["out"]).alias("out"))
    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(
        F.array_sort(spans), F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), add,
        lambda state: F.concat(state["out"], F.substring(text, state["at"] + 1, F.char_length(text)))))


def _form(features: list[Column]) -> Column:
    """All that the classifier sees of a span, as one text."""
    return F.concat_ws("|", *(F.coalesce(feature.cast("string"), F.lit("-")) for feature in features))


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by its kind in brackets.

    The classifier learns from all rows first.  What it accepts is then a short
    list of forms, so every row is redacted by itself: ids may be null, repeat
    or be missing.  ``n_chars``, where the frame has it, is counted anew for
    changed texts.  Null texts stay null.
    """
    _, spans = _matches(docs.select(F.lit(None).alias("doc_id"), "text"))
    # A few thousand forms exist: kinds, digits, surroundings and votes.
    forms = [row.form for row in _classified(spans).where("open and place >= n_base and chance >= 0.5").select(
        _form([F.col(name) for name in FEATURES + VOTES]).alias("form")).distinct().collect()]
    text, base, found = F.coalesce("text", F.lit("")), *(f"{name}_of_{'_'.join(docs.columns)}" for name in ("base", "found"))
    accepted = F.filter(_surrounded(text, _strict_spans(text, F.col(base))), lambda near: _form(
        _features(near["span"], near["left"], near["right"])).isin(forms))
    spans = F.concat(base, F.transform(accepted, lambda near: near["span"])) if forms else F.col(base)
    rows = docs.withColumn(base, base_spans(text)).withColumn(found, spans)
    clean = redacted(F.col("text"), F.col(found)).alias("text")
    counted = F.when(F.size(found) == 0, F.col("n_chars")).otherwise(F.char_length("text"))
    rows = rows.select(*(clean if name == "text" else name for name in docs.columns), found)
    return rows.select(*(counted.cast(docs.schema[name].dataType).alias(name) if name == "n_chars" else name
                         for name in docs.columns))
