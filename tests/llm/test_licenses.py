"""Licence notices: known ones, and all rules tried on every text without a gate."""

from __future__ import annotations

import random
import re

import pytest

from paddock.llm.jobs import license_notices
from paddock.llm.licenses import FORMS, Scanner, signatures, with_licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


@pytest.mark.parametrize("text, labels", [
    ("This work is licensed under the GNU General Public License, version 3.", {"gpl-3.0"}),
    ("GNU Lesser General Public Licence v2.1", {"lgpl-2.1"}),
    ("SPDX-License-Identifier: Apache-2.0", {"apache-2.0"}),
    ("Licensed under CC BY-NC 4.0.", {"cc-by-nc-4.0"}),
    ("Creative Commons Attribution-ShareAlike 3.0 Unported", {"cc-by-sa-3.0"}),
    ("Released under the MIT license.\nAll rights reserved.", {"mit", "reserved"}),
    ("GPLv2 or later; MPL 2.0", {"gpl-2.0", "mpl-2.0"}),
    ("© 2021 Tous droits réservés", {"copyright", "reserved"}),
    ("mit der Lizenz, reserved seats, general public", set()),
])
def test_known_notices(text, labels):
    assert {match[0] for match in Scanner(signatures()).scan(text.encode())[1] if match[4]} == labels


def test_gate_and_suppression_lose_nothing():
    rules = signatures()
    assert len(rules) > 300
    scanner = Scanner(rules)
    vocabulary = sorted({word for rule in rules for word in re.findall("[a-z0-9©é]+", rule.pattern)})
    common = "gnu general public license version 2 0 1 3 cc by nc sa under the terms of mit lesser or later all rights reserved".split()
    rng = random.Random(5)
    for _ in range(400):
        words = rng.choices(common, k=rng.randrange(40)) + rng.choices(vocabulary, k=3)
        line = " ".join(words).encode()
        every = []
        for rank, label, form, pattern in scanner.rules:
            every += [(label, form, line.count(b" ", 0, m.start()), line.count(b" ", 0, m.end()) + 1, rank)
                      for m in pattern.finditer(line)]
        count, found = scanner.scan(line)
        assert count == len(words) and sorted(m[:4] for m in found) == sorted(m[:4] for m in every)
        for label, form, start, end, kept in found:
            rank = list(FORMS).index(form)
            around = [m for m in every if m[2] <= start and end <= m[3] and m[4] >= rank]
            larger = [m for m in around if (m[4], m[3] - m[2]) > (rank, end - start)]
            assert not kept if larger else kept or len(around) > 1


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_phrases_of_documents(spark, request, folder):
    folder = request.getfixturevalue(folder)
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = license_notices(spark, folder).collect()
    assert len(rows) >= len(texts)
    for row in rows:
        words = words_of(texts[row.doc_id])
        places = [(i, label) for label, phrase in (("cc-by", "cc by"), ("gpl", "general public license"),
                                                   ("reserved", "all rights reserved"))
                  for i in range(len(words)) if words[i:i + phrase.count(" ") + 1] == phrase.split()]
        assert (row.n_words, row.n_base) == (len(words), len(places))
        assert (row.first_word, row.last_word) == (min(places, default=(None,))[0], max(places, default=(None,))[0])
        assert row.base_labels == ",".join(sorted({label for _, label in places}))
        assert {label for _, label in places} <= set(row.labels.split(",")) and 0 <= row.score <= 1
        assert not places or row.score >= 0.5


def test_odd_rows(spark):
    texts = [None, "", " .\n", "cc by", "cc by", "a " * 200_000 + "CC\0BY", "cc by " * 20_000]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, Notices string")
    found = with_licenses(docs)
    assert found.columns == ["doc_id", "text", "n_words", "notices", "license_score"]
    got = {r.doc_id: (r.n_words, sum(m.form == "phrase" for m in r.notices)) for r in found.collect()}
    assert got == {0: (0, 0), 1: (0, 0), 2: (0, 0), 3: (2, 1), 4: (2, 1), 5: (200_002, 1), 6: (40_000, 20_000)}
    assert with_licenses(docs.limit(0)).collect() == []
