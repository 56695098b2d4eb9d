"""Quality measures against plain Python, and the cascade's verdicts."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from paddock.llm.quality import (RULES, duplicate_lines, first_rejection, order_rules,
                                 repeated_words, symbol_count, word_characters, word_count)

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(text):
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            sum(line in lines[:i] for i, line in enumerate(lines)), len(repeated))


@pytest.fixture(scope="module")
def texts():
    """Invented texts with repeated passages and lines, and odd white space."""
    rng = random.Random(4)
    out = ["", " \n\t", "a", "x " * 8, "x " * 9, "\n\n a \n a \n\na\n\x0bé ü 𝒳 ", "a b c d e f g h\r\n" * 3]
    for _ in range(150):
        words = rng.choices([*"abcdefgh", "Éé", "#x|", "word"], k=rng.choice([5, 20, 60]))
        for _ in range(rng.choice([0, 1, 2])):
            at, length = rng.randrange(len(words)), rng.choice([7, 8, 12])
            words[rng.randrange(len(words)):0] = words[at:at + length]
        out.append("".join(w + rng.choice([" ", "  ", "\n"]) for w in words))
    return out


def test_measures(spark, texts):
    text = F.col("text")
    rows = spark.createDataFrame(list(enumerate(texts)), "id long, text string").select(
        "id", word_count(text), word_characters(text), symbol_count(text), duplicate_lines(text),
        repeated_words(text)).collect()
    for row in rows:
        assert tuple(row)[1:] == brute_force(texts[row[0]]), texts[row[0]]


def test_cascade(spark):
    good = " ".join(f"word{i}" for i in range(60))
    cases = {good: None, "a b": "too few words", good.upper(): "capitals", "": "too few words",
             " ".join(f"w{i}#" for i in range(60)): "many symbols", "one two three " * 9000: "repeated passages"}
    docs = spark.createDataFrame([(t, "clash") for t in [*cases, None]], "text string, words string")
    order = order_rules(docs, RULES)
    assert sorted(order) == sorted(RULES)
    for names in (order, order[::-1], list(RULES)):
        rows = docs.select("text", first_rejection(F.col("text"), RULES, names).alias("by")).collect()
        assert {r.text: r.by is None for r in rows} == {None: False, **{t: b is None for t, b in cases.items()}}
    found = docs.select("text", first_rejection(F.col("text"), RULES, list(RULES)).alias("by")).collect()
    assert {r.text: r.by for r in found} == {None: "too few words", **cases}
    assert len(order_rules(docs.limit(0), RULES)) == len(RULES)
