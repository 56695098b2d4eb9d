"""Token counts against scoring each word by itself."""

from __future__ import annotations

import random
from functools import cache

from paddock.llm.tokens import UnigramCounter, count_tokens, ranked_vocabulary

SCORES = {"▁": -3.0, "▁a": -2.1, "▁ab": -3.3, "a": -2.5, "b": -2.7, "ab": -3.1, "abc": -4.9, "c": -3.6,
          "bca": -4.2, "é": -5.0, "cab": -4.4}


def brute_force(word):
    unknown = min(SCORES.values()) - 10

    @cache
    def best(end):
        if end == 0:
            return 0.0, 0
        size = len(text[end - 1].encode())
        options = [(best(end - 1)[0] + size * unknown, best(end - 1)[1] + size)]
        options += [(best(i)[0] + SCORES[text[i:end]], best(i)[1] + 1) for i in range(end - 1, -1, -1)
                    if text[i:end] in SCORES]
        return max(options, key=lambda o: o[0])

    text = "▁" + word
    return best(len(text))[1]


def test_counts_of_words():
    rng = random.Random(1)
    words = sorted({"".join(rng.choices("aabbccéx𝒳", k=rng.randrange(1, 12))) for _ in range(3000)})
    assert UnigramCounter(SCORES).count(words) == [brute_force(w) for w in words]


def test_whole_texts_and_odd_rows(spark):
    texts = [None, "", " \n ", "ab  cab\tx", "ab  cab\tx", "abc" * 50_000, "é " * 90_000, " a"]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)],
                                 "doc_id long, text string, n_tokens string")
    got = {r.doc_id: r.n_tokens for r in count_tokens(docs, SCORES).collect()}
    long = UnigramCounter(SCORES).count(["abc" * 50_000])[0]
    assert got == {i: long if i == 5 else sum(map(brute_force, (t or "").split()))
                   for i, t in enumerate(texts)}
    assert count_tokens(docs.limit(0), SCORES).collect() == []


def test_public_vocabulary(spark):
    docs = spark.createDataFrame([("the house of the people",)], "text string")
    assert count_tokens(docs, ranked_vocabulary()).first().n_tokens == 5
