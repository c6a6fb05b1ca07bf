"""Word pairs in the language model, on made-up texts."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerweave.llm import language


def test_chances_after_a_word_add_up(spark, monkeypatch):
    """Whatever stands before, the chances of all words that may follow sum to one,
    whether a pair's count is held by the task or joined."""
    rng = random.Random(2)
    letters = [*"abcdefgh"]
    texts = [" ".join(rng.choice(letters[:rng.randrange(2, 9)]) for _ in range(30)) for _ in range(20)]
    frame = spark.createDataFrame([(text,) for text in texts], "text string")
    data = " ".join(letters).encode()
    hashes, _, _ = language.tokens(np.frombuffer(data, np.uint8), np.array([0, len(data)]))
    words = np.sort(hashes)
    tokens = [token for text in texts for token in [*text.split(), None]]
    name = dict(zip(hashes.tolist(), [*letters, None]))
    counts = np.array([tokens.count(name[word]) for word in words.tolist()], np.float64)
    own = np.log10(counts / counts.sum())
    for share in (5e-7, 0.03, 1.0):
        monkeypatch.setattr(language, "PAIR_SHARE", share)
        pairs, others = language.learn_pairs(frame, words, counts, len(tokens))
        joined = {row.word: row.n for row in others.collect()}
        assert bool(joined) == (share > 5e-7) and bool(len(pairs.numbers)) == (share < 1)
        model = language.Model(None, None, None, words, None, pairs)
        keys = {row.pair: row.key for row in spark.range(len(words) + 1).crossJoin(spark.range(len(words)).toDF("w")).select(
            F.expr(f"id * {1 << language.PAIR_BITS} + w AS pair")).select("pair", F.xxhash64("pair").alias("key")).collect()}
        for first in range(len(words)):
            total = 0.0
            for word in range(len(words)):
                places = np.array([first, word])
                steps, at, numbers, floor = language.pair_steps(model, places, np.array([0, 2]), own[places], np.zeros(2))
                value = own[word] + steps[1]
                for place, number, least in zip(at, numbers, floor):
                    if place == 1:
                        count = joined.get(keys[number], 0)
                        value += np.log10(least + (count - language.DISCOUNT if count else 0))
                total += 10 ** value
            assert total == pytest.approx(1)


def test_more_text_gives_better_scores(spark):
    """Rare words that always follow each other are learned once they occur."""
    rng = random.Random(3)
    follower = {f"w{n}": f"w{(7 * n + 3) % 400}" for n in range(400)}

    def text():
        word, found = f"w{rng.randrange(400)}", []
        for _ in range(40):
            found.append(word)
            word = follower[word] if rng.random() < 0.9 else f"w{rng.randrange(400)}"
        return " ".join(found)
    rows = [(n, text()) for n in range(900)]
    scores = []
    for size in (15, 800):
        frame = spark.createDataFrame([row for row in rows if row[0] < size or row[0] >= 800], "doc_id long, text string")
        held = language.score_texts(frame, F.col("doc_id") < 800).where("doc_id >= 800")
        scores.append(held.agg(F.sum("score") / F.sum("n_tokens"), F.sum("base_score") / F.sum("n_tokens")).first())
    assert scores[1][0] > scores[0][0] + 0.2 and scores[1][0] > scores[1][1] + 1
