"""Verdicts on URLs and credentials that depend on counts over the corpus, and
their patterns against plain regular expressions, on made-up rows."""

import hashlib
import random
import re

from ledgerweave.llm import pii, secrets, urls

RULES = [("block", "net/es/"), ("block", "net/fr/"), ("allow", "com/"), ("block", "com/shop/"), ("allow", "a.com/")]


def test_unlabelled_sections_keep_their_verdict_as_a_host_grows(spark):
    for size in (5, 50, 500):
        paths = [f"http://x.net/{lang}/t{n}" for lang in ("es", "fr", "en", "de") for n in range(size)]
        pages = spark.createDataFrame(list(enumerate(paths)), "page_id long, url string")
        found = {row.path.split("/")[1]: set() for row in urls.judge_urls(pages, RULES).collect()}
        for row in urls.judge_urls(pages, RULES).collect():
            found[row.path.split("/")[1]].add(row.verdict)
        assert found == {"es": {"block"}, "fr": {"block"}, "en": {"allow"}, "de": {"allow"}}


def test_hosts_paths_and_rules(spark):
    rng = random.Random(1)
    hosts = ["x.net", "NET", "a.com", "b.a.com", "xcom", "com", "", "com:80"]
    found = [rng.choice(["http://", "//", "HTTPS://", "a://b://", ""]) + rng.choice(hosts)
             + rng.choice(["", "/", "/es/", "/es", "/shop/1?x=/es/", "?/es/", "#/", "/fr/é\n/b"]) for _ in range(400)]
    pages = spark.createDataFrame([*enumerate([*found, "", None])], "page_id long, url string")
    rows = {row.page_id: row for row in urls.judge_urls(pages, RULES).collect()}
    for number, url in enumerate([*found, "", None]):
        host = path = ""
        if url and "://" in url:
            host, path = re.match(r"(?s)([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups()
            host = re.sub("[A-Z]", lambda letter: letter[0].lower(), host)
        fits = [(len(rule), rule, verdict) for verdict, rule in RULES
                if (host == rule.split("/")[0] or host.endswith("." + rule.split("/")[0]))
                and path.startswith("/" + rule.split("/", 1)[1])]
        row = rows[number]
        assert (row.host, row.path) == (host, path)
        assert row.rule == (max(fits)[1] if fits else None)
        if fits:
            assert row.verdict == max(fits)[2]
    assert urls.judge_urls(pages.limit(0), RULES).count() == 0


def test_examples_copied_within_one_source_are_not_live(spark):
    """Made-up keys: one in 60 documents of one source, one in two."""
    shared, own = "AKIA" + "EXAMPLE" * 2, "AKIA" + "OWNERSKEY123"
    rows = [(n, f"key {shared}", "docs") for n in range(60)] + [(n, f"key {own}", "docs") for n in (100, 101)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {row.doc_id: (row.n_live, row.n_examples) for row in secrets.find_secrets(frame).collect()}
    assert found == {n: (0, 1) if n < 60 else (1, 0) for n, _, _ in rows}


def digest(found):
    return hashlib.sha256(",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(found)).encode()).hexdigest()


def test_patterns_equal_plain_expressions(spark):
    """Made-up credentials and contacts, cut together at random."""
    rng = random.Random(9)
    parts = ["password", "Token", "api_key", '"', "'", " ", "=", ": ", "hunter22", "AKIA", "ABCD1234", "0a1b2c3d" * 4, "é", "\n",
             "a.b", "@", "x.org", "10.0.0.1", "256.1.1.1", ".", "4111111111111111", "4111-1111 1111 1111", "+1", "269 555", "(3)", "-7"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(40))) for _ in range(500)]
    frame = spark.createDataFrame([(n, text, "s") for n, text in enumerate(texts)], "doc_id long, text string, source string")
    kept = {row.doc_id: row.base_sha256 for row in secrets.secret_report(frame).collect()}
    personal = {row.doc_id: row.base_sha256 for row in pii.personal_data_report(frame).collect()}

    def luhn(number):
        return sum(sum(divmod(int(digit) * (1 + place % 2), 10)) for place, digit in enumerate(reversed(number))) % 10 == 0
    base = [("assign", r"""(?:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
             lambda match: len(match[1]) >= 8),
            ("access", "AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 16), ("hex", "[0-9a-f]+", lambda match: len(match[0]) >= 32)]
    contacts = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda match: True),
                ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda match: all(int(n) < 256 for n in match[0].split("."))),
                ("card", r"[0-9]([\x20-]?[0-9])+", lambda match: 12 <= len(re.sub("[^0-9]", "", match[0])) <= 19
                 and luhn(re.sub("[^0-9]", "", match[0]))),
                ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda match: 9 <= len(re.sub("[^0-9]", "", match[0])) <= 15)]
    for number, text in enumerate(texts):
        for kinds, results in ((base, kept), (contacts, personal)):
            found = [(match.start(), rank, match.end(), kind) for rank, (kind, pattern, valid) in enumerate(kinds)
                     for match in re.finditer(pattern, text) if valid(match)]
            assert results[number] == digest(found), text
