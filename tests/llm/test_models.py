"""Neighbour search, language scores, URL verdicts and pieces."""

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import sentencepiece

from ledgerweave.llm import language, neighbours, pieces, urls
from ledgerweave.llm.queries import piece_model
from pyspark.sql import functions as F


def test_recall_against_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(6000, 16)) + 3 * rng.normal(size=(40, 16))[rng.integers(0, 40, 6000)]
    vectors[5000:5100] = vectors[0]
    rows = [(n, vector.tolist()) for n, vector in enumerate(vectors)]
    odd = [(9000, None), (9001, [0.0] * 16), (9002, [float("nan")] * 16), (9003, [None] * 16), (9004, [1.0])]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = neighbours.search(frame, frame.where("vec_id % 50 = 0"), count=10).toPandas()
    hits = []
    for query, mine in found.groupby("query_id"):
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        hits.append(len(set(np.argsort(-scores)[:10]) & set(mine.vec_id)) / 10)
        assert mine["rank"].tolist() == list(range(1, 11)) and mine.score.is_monotonic_decreasing
    assert len(hits) == 120 and np.mean(hits[1:]) > 0.9
    assert neighbours.search(frame.limit(0), frame.limit(0)).count() == 0


def test_language_scores(spark):
    rng = random.Random(6)
    tongues = [[f"{stem}{end}" for stem in stems for end in ends]
               for stems, ends in (("ba be bi bo".split(), "rt st".split()), ("ka ke ki ko".split(), "ng nd".split()))]
    rows = [(n, " ".join(rng.choice(tongues[n % 2]) for _ in range(rng.randrange(60)))) for n in range(300)]
    rows += [(900, None), (901, ""), (902, "UNSEEN Bart")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    found = {row.doc_id: row for row in language.score_texts(frame, F.col("doc_id") < 250).collect()}
    tokens = {key: [*re.findall(r"\S+", (text or "").lower()), None] for key, text in rows}
    counts = Counter(token for key in tokens if key < 250 for token in tokens[key])
    total, size = sum(counts.values()), len(counts)
    for key, mine in tokens.items():
        base = sum(math.log10((counts[token] + 0.5) / (total + 0.5 * (size + 1))) for token in mine)
        assert math.isclose(found[key].base_score, base, rel_tol=1e-9)
        assert (found[key].n_tokens, found[key].n_known) == (len(mine), sum(counts[token] > 0 for token in mine))
    held = [found[key] for key in tokens if 250 <= key < 900]
    assert sum(row.score for row in held) > sum(row.base_score for row in held) * 0.9


def test_every_pair_of_classes_has_weights_of_its_own():
    rows = language.features(np.arange(language.CLASSES ** 2))
    assert len(np.unique(rows[3])) == language.CLASSES ** 2
    assert rows.max() == language.FEATURES - 1 and not np.isin(rows[3], rows[:3]).any()


def test_url_verdicts(spark):
    rules = [("allow", "com/"), ("block", "bad.com/x/"), ("block", "org/spam/")]
    pages = ["http://A.com/x", "http://w.bad.com/x/1", "https://xbad.com/x/1", "http://bad.com?x/", "no url", None, ""]
    pages += [f"http://p.org/spam/{n}" for n in range(40)] + ["http://p.org/spam", "http://p.org/fine/9#a?b"]
    frame = spark.createDataFrame(list(enumerate(pages)), "page_id long, url string")
    found = {row.page_id: tuple(row[1:]) for row in urls.judge_urls(frame, rules).collect()}
    assert found[0] == ("a.com", "/x", "com/", "allow") and found[1][2:] == ("bad.com/x/", "block")
    assert found[2][2:] == ("com/", "allow") and found[3] == ("bad.com", "", None, "allow")
    assert found[4] == found[5] == found[6] == ("", "", None, "allow")
    assert found[len(pages) - 1] == ("p.org", "/fine/9", None, "allow") and len(found) == len(pages)


def test_url_verdicts_do_not_depend_on_table_size(spark):
    """Sections without a rule are blocked like those beside them only on hosts
    that have allowed paths too (d.net)."""
    rules = [("block", "net/es/"), ("block", "net/fr/"), ("block", "org/spam/"),
             ("block", "d.net/news/es/"), ("block", "d.net/news/fr/"), ("allow", "d.net/blog/")]
    def verdicts(numbers, times):
        rng = random.Random(4)
        title = lambda: "".join(rng.choice("abcdefgh") for _ in range(12))
        pages = [f"http://a.net/{part}/{n}{end}" for part in ("es", "fr", "en") for n in numbers for end in ("", ".html")]
        pages += [f"http://b.net/{part}/{title()}" for part in ("es", "fr", "en") for _ in numbers]
        pages += [f"http://c.org/{part}/{n}" for part in ("spam", "fine") for n in numbers]
        pages += [f"http://d.net/{part}/{n}" for part in ("news/es", "news/fr", "news/en", "blog") for n in numbers]
        frame = spark.createDataFrame(list(enumerate(pages * times)), "page_id long, url string")
        found = urls.judge_urls(frame, rules).where("rule is null")
        return {(row.host, row.path.split("/")[1], row.verdict) for row in found.collect()}
    expected = {("a.net", "en", "allow"), ("b.net", "en", "allow"), ("c.org", "fine", "allow"), ("d.net", "news", "block")}
    assert verdicts(range(12), 1) == verdicts(range(12), 10) == verdicts(range(120), 1) == expected


def test_pieces_equal_the_library(spark):
    model = piece_model(os.environ["TOKENIZER_DIR"])
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    encoder = pieces.PieceEncoder(model)
    rng = random.Random(1)
    letters = " " * 6 + "▁\n\t\0aeio thn<s>/é漢字😀​ 123"
    texts = ["".join(rng.choice(letters) for _ in range(rng.randrange(25))) for _ in range(3000)]
    texts += ["", " ", "  ", "▁", "<s>", "a " * 20_000, "x" * 20_000]
    for text in texts:
        expected = library.encode(text)
        ids, _, decoded = encoder.encode(text)
        assert (ids.tolist(), decoded) == (expected, library.decode(expected))
        spans = [(piece.id, piece.begin, piece.end) for piece in library.encode(text, return_type="proto").pieces]
        assert encoder.spans(text) == spans


def test_encoded_documents_have_byte_bounds(spark):
    model = piece_model(os.environ["TOKENIZER_DIR"])
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    texts = ["Plain words, one space apart", " two  spaces\n漢字 😀é", "", None]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    digests = {row.doc_id: row for row in pieces.piece_digests(frame, model).collect()}
    for row in pieces.encode(frame, model).collect():
        found = library.encode(texts[row.doc_id] or "", return_type="proto").pieces
        assert row.ids == [piece.id for piece in found] and row.n_tokens == len(found)
        assert row.bounds == [0, *(piece.end for piece in found)]
        assert digests[row.doc_id].bounds_sha256 == hashlib.sha256(
            ",".join(map(str, row.bounds)).encode()).hexdigest()


def test_character_map_replaces_the_longest_prefix():
    library = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc", add_dummy_prefix=False,
                                                    escape_whitespaces=False, remove_extra_whitespaces=False)
    proto = sentencepiece.sentencepiece_model_pb2.ModelProto.FromString(library.serialized_model_proto()) \
        if hasattr(sentencepiece, "sentencepiece_model_pb2") else None
    encoder = pieces.PieceEncoder(piece_model(os.environ["TOKENIZER_DIR"]))
    encoder.map, encoder.prefix = pieces.CharacterMap(proto.normalizer_spec.precompiled_charsmap), False
    for text in ("ﬁne ＡＢＣ ①½ é ㌔", "plain"):
        normal, origin = encoder.normalise(text)
        assert normal.replace("▁", " ") == library.normalize(text) and origin[-1] == len(text.encode())
