"""Personal data against the plain patterns.  All data here is made up."""

from __future__ import annotations

import random
import re

from paddock.llm.pii import KINDS, base_spans, candidates, find_personal_data

PATTERNS = (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]")


def _valid(kind, match):
    digits = re.sub(r"\D", "", match)
    if kind == 1:
        return all(int(p) <= 255 for p in match.split("."))
    if kind == 2:
        doubled = [sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(digits[::-1])]
        return 12 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == 0 or 9 <= len(digits) <= 15


def brute_force(text):
    return sorted((m.start(), kind, m.end()) for kind, p in enumerate(PATTERNS)
                  for m in re.finditer(p, text) if _valid(kind, m[0]))


def test_formats():
    rng = random.Random(8)
    parts = ["a", "b.c", "@", "@", ".", "-", "_", "é", " ", "+", "1", "25", "255", "0300", ".1", "4539 1488",
             "0343-6467", "+4", "(30)", "x@y.zz", "10.0.0.1", "\n"]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randrange(1, 16)))
        assert base_spans(text) == brute_force(text), text
    for long in ("1" * 300_000, "a" * 300_000, "1." * 200_000, "+1 " * 100_000, "@" * 200_000, "1 " * 200_000):
        base_spans(long)


def test_context_finds_identifiers_without_a_format(spark):
    rng = random.Random(2)
    texts = [f"Ask me. My contact is {name}{i}@mail.example.com today" for i, name in
             enumerate(["ann", "bo", "cy", "di"] * 5)]
    texts += [f"Well then, my contact is «ID-{rng.randrange(10 ** 7, 10 ** 8)}» now" for _ in range(4)]
    texts += [f"The year was {y} and it rained" for y in range(1950, 1980)]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)],
                                 "doc_id long, text string, base string")
    for row in find_personal_data(docs).collect():
        text = texts[row.doc_id]
        assert [tuple(s) for s in row.base] == brute_force(text)
        extra = [text[s.start:s.end] for s in row.spans if KINDS[s.kind] == "identifier"]
        assert extra == (re.findall(r"ID-\d+", text) if "ID-" in text else [])


def test_labels_of_keys_find_other_values(spark):
    rng = random.Random(4)
    keys = [f"a{rng.getrandbits(156):039x}" for _ in range(12)]
    texts = [f'Set token = "{key}" first' for key in keys[:6]]
    texts += ["Then token=qx-48213, and go", "The token: 99-1234-7", 'see token="zz90817"###']
    texts += [f"It broke after commit {key} last week" for key in keys[6:]]
    texts += ["page = 1234 of the book", "at https://example.com/12345 it says"]
    found = find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    got = {row.doc_id: [texts[row.doc_id][s.start:s.end] for s in row.spans] for row in found.collect()}
    expected = [[key] for key in keys[:6]] + [["qx-48213"], ["99-1234-7"], ["zz90817"]] + [[]] * 8
    assert got == dict(enumerate(expected))


def test_labelled_values_of_any_length_and_without_digits(spark):
    # made-up keys, a web token and passwords
    rng = random.Random(6)
    values = [f"a{rng.getrandbits(156):039x}" for _ in range(12)]
    values += [".".join("".join(rng.choices("abcXYZ_-059", k=n)) + "x" for n in (36, 120, 43)),
               "correct-horse", "zz9", "/slash/4"]
    texts = [f"Set {label}{value}{end} first" for value, (label, end) in
             zip(values, [("token = ", ","), ('token="', '"'), ("(token: ", ")"), ("token=", "")] * 4)]
    clean = ["Please note: the page is long", "See https://example.com/token and go: now", "at 10:30 or x = y",
             'An empty token="" here']
    found = find_personal_data(spark.createDataFrame(list(enumerate(texts + clean)), "doc_id long, text string"))
    got = {row.doc_id: [(texts + clean)[row.doc_id][s.start:s.end] for s in row.spans
                        if KINDS[s.kind] == "identifier"] for row in found.collect()}
    assert got == dict(enumerate([[value] for value in values] + [[]] * len(clean)))


def test_candidates_of_long_texts():
    for long in ("a:" * 150_000, "a: " * 100_000, "a" * 300_000 + ":1", ": " * 150_000, "a=" + "1.b" * 100_000,
                 "a: 1.2.3.4 " * 50_000):
        candidates(long, base_spans(long))


def test_odd_rows(spark):
    texts = [(1, None), (2, ""), (None, "a@b.cc 1.2.3.4"), (3, "𝒳 a@b.cc"), (3, "𝒳 a@b.cc"),
             (4, "no data here " * 20_000)]
    rows = find_personal_data(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    got = sorted(((r.doc_id, [tuple(s) for s in r.spans]) for r in rows), key=repr)
    assert got == sorted([(i, brute_force(t or "")) for i, t in texts], key=repr)
    empty = spark.createDataFrame([], "doc_id string, text string")
    assert find_personal_data(empty).collect() == []
