"""Lines repeated across a site's pages."""

from __future__ import annotations

from collections import defaultdict

import xxhash

from paddock.llm.lines import drop_repeated_lines


def key_of(line):
    """The 64-bit hash that breaks ties between lines of one length."""
    value = xxhash.xxh64_intdigest(line.encode(), 42)
    return ((value - (1 << 64) if value >> 63 else value) & -2) | (len(line) >= 60)


def brute_force(docs, share, least):
    pages = defaultdict(set)
    for _, text, site in docs:
        if text is not None:
            pages[site].add(text)
    repeated = {}
    for site, texts in pages.items():
        holders, all_pages = defaultdict(set), set()
        for text in texts:
            lines = sorted({x for x in text.split("\n") if x}, key=lambda x: (len(x), key_of(x)), reverse=True)
            lines += [None, None]
            all_pages.add(lines[0])
            for x in lines[:-2]:
                holders[x].add(lines[x == lines[0]])
        repeated[site] = {x for x, who in holders.items() if len(who) >= least and len(who) > share * len(all_pages)}
    return [(i, None if t is None else "\n".join(x for x in t.split("\n") if x not in repeated[s]), s)
            for i, t, s in docs]


def test_lines_of_a_site(spark):
    docs = []
    for i in range(300):
        site = ["a", "b", None][i % 3]
        lines = [f"only {i}", "", f"some {i % 40}", *["menu"] * (i % 4), *["a's own"] * (site == "a")]
        docs.append((i, "\n".join(lines[i % 5:] + lines[:i % 5]), site))
    docs += [(900 + i, "a copied page\nof two lines", "a") for i in range(80)]
    docs += [(999, None, "a"), (998, "", "b"), (997, "menu\n", "a"), (997, "menu\n", "a"),
             (996, "menu", "small site"), (None, "menu\r\nmenu", "a"), (995, "x" * 300_000, "b")]
    frame = spark.createDataFrame([(*d, 1, "clash") for d in docs],
                                  "doc_id long, text string, source string, lines int, site string")
    for share, least in ((0.1, 5), (0.02, 2)):
        got = drop_repeated_lines(frame, share, least)
        assert got.columns == frame.columns
        assert sorted([(r.doc_id, r.text, r.source) for r in got.collect()], key=repr) == sorted(
            brute_force(docs, share, least), key=repr)
    assert drop_repeated_lines(frame.limit(0)).collect() == []


def test_rarely_repeated_lines_go_and_clean_lines_stay(spark):
    passage = "a passage of many words that this site puts on some of its pages " * 5
    docs = [(i, "\n".join([f"page {i} says this", *["menu"] * (i % 30 == 0), *[passage] * (i % 60 == 1),
                           *["chance"] * (i % 60 == 2), f"and ends so {i // 2}"]), "large") for i in range(300)]
    docs += [(500 + i, f"short page {i}\nall rights", "small") for i in range(3)]
    docs += [(600, "all rights\nalone", "one page"), (601, passage, "one passage")]
    got = {r.doc_id: r.text for r in drop_repeated_lines(
        spark.createDataFrame(docs, "doc_id long, text string, source string")).collect()}
    gone = {"large": {"menu", passage}, "small": {"all rights"}}
    assert got == {i: "\n".join(x for x in text.split("\n") if x not in gone.get(site, ()))
                   for i, text, site in docs}


def test_near_copies_keep_their_text(spark):
    article = [f"Sentence {i} of an article that stands on this site twice, once with a line more." + "." * i
               for i in range(20)]
    docs = [(i, "\n".join(["menu", f"Page {i} has a text of its own, which no other page of the site repeats.",
                           "imprint"]), "site") for i in range(60)]
    docs += [(100, "\n".join(["menu", *article]), "site"), (101, "\n".join(["menu", *article, "One line more."]), "site")]
    got = {r.doc_id: r.text for r in drop_repeated_lines(
        spark.createDataFrame(docs, "doc_id long, text string, source string")).collect()}
    assert got[100] == "\n".join(article) and got[101] == got[100] + "\nOne line more."
    assert all("menu" not in text and "imprint" not in text for text in got.values())
