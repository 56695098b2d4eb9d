"""Periodic runs of words, such as a sentence that a page repeats many times over.

A run is a stretch of words that repeats with its smallest period and that no
neighbouring word extends.  Within a run the smallest rotation of the repeated part,
its Lyndon root, is the longest Lyndon word at its place, under an order of the words
or under the reverse order.  The first phase of Baier's suffix sorter groups all places
by that longest Lyndon word, so roots that repeat are neighbours in one group.  Each
series of equal roots is then extended to both sides as far as the period holds.

Only stretches in which every few words occur twice can hold a run.  Hashes find them
first, and the rest of a text is never grouped.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.words import WHITE_SPACE, hash_words, mix, shingle_hashes, slices

_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def root_series(letters: list[int], roots: int) -> Iterator[tuple[int, int, int]]:
    """(start, end, period) of every series of at least ``roots`` equal longest Lyndon
    words that follow one another.  ``letters`` are the numbers from 0 to their largest.

    Groups are taken from the highest to the lowest.  Places of higher groups are
    unlinked, so a place's right neighbour is where its Lyndon word ends, and its left
    neighbour is the place whose Lyndon word grows by the whole series.
    """
    n = len(letters)
    groups: list[list[int]] = [[] for _ in range(max(letters, default=-1) + 1)]
    for place, letter in enumerate(letters):
        groups[letter].append(place)
    group_of = list(letters)
    below = list(range(-1, len(groups) - 1))
    above = list(range(1, len(groups) + 1))
    left, right = list(range(-1, n)), list(range(1, n + 2))
    group = len(groups) - 1
    while group >= 0:
        places = [place for place in groups[group] if group_of[place] == group]
        groups[group] = []
        grown: dict[tuple[int, int], list[int]] = {}
        at = 0
        while at < len(places):
            start = places[at]
            if not at:
                period = right[start] - start
            end = start + period
            at += 1
            while at < len(places) and places[at] == end:
                end += period
                at += 1
            before = left[start]
            left[end] = before
            if before >= 0:
                right[before] = end
                grown.setdefault((group_of[before], end - start), []).append(before)
            if end - start >= roots * period:
                yield start, end, period
        # what grew by more repeats is higher, and all of it is higher than what did not grow
        for old, size in sorted(grown, reverse=True):
            new, over = len(groups), above[old]
            groups.append(grown[old, size])
            for place in groups[new]:
                group_of[place] = new
            below.append(old)
            above.append(over)
            below[over] = above[old] = new
        group = below[group]


def runs_of(words: list, min_exponent: float, min_length: int) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs of at least ``min_length`` words and
    ``min_exponent`` periods, sorted by start and period."""
    numbers: dict = {}
    letters = [numbers.setdefault(word, len(numbers)) for word in words]
    found = set()
    for order in (letters, [len(numbers) - 1 - letter for letter in letters]):
        for start, end, period in root_series(order, max(1, math.floor(min_exponent) - 1)):
            while start and letters[start - 1] == letters[start - 1 + period]:
                start -= 1
            while end < len(letters) and letters[end] == letters[end - period]:
                end += 1
            if end - start >= max(min_length, min_exponent * period):
                found.add((start, end - start, period))
    return sorted(found, key=lambda run: (run[0], run[2]))


def _repeating_stretches(texts: pa.Array, min_exponent: float, min_length: int) -> dict[int, list]:
    """Per text, the (first word, end) of stretches that may hold runs.

    A run of period q and length l >= 2q + size - 1 consists of windows of ``size``
    words that all occur twice in it."""
    size = min(max(min_length, math.ceil(min_exponent * q)) - 2 * q + 1
               for q in range(1, max(2, min_length) + 1))
    words, bounds = hash_words(texts, WHITE_SPACE)
    windows = shingle_hashes(words, size)
    if not len(windows):
        return {}
    text_of = np.repeat(np.arange(len(texts)), np.diff(bounds))
    whole = np.flatnonzero(text_of[:len(windows)] == text_of[size - 1:])
    keys = mix(windows[whole] + text_of[whole].astype(np.uint64))
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    twice = np.zeros(len(keys), dtype=bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    starts = whole[twice]
    cuts = np.flatnonzero((np.diff(starts) > 1) | (np.diff(text_of[starts]) > 0)) + 1
    stretches: dict[int, list] = {}
    for part in np.split(starts, cuts) if len(starts) else []:
        first, end = int(part[0]), int(part[-1]) + size
        if end - first >= min_length:
            text = int(text_of[first])
            stretches.setdefault(text, []).append((first - int(bounds[text]), end - int(bounds[text])))
    return stretches


def with_runs(docs: DataFrame, min_exponent: float = 4, min_length: int = 6,
              text_col: str = "text") -> DataFrame:
    """Adds the runs of each whole text, and the text with each run cut to one period.

    ``runs`` holds (start, length, period) in words, counted from 0, sorted by start and
    period; ``collapsed`` the words that are left, joined by one space.  Words stand
    between ASCII white space and are equal only if all their bytes are.
    ``min_exponent`` is how often a period must fit into its run, at least 2.  Null and
    empty texts have no runs and collapse to an empty text; equal rows get equal
    results; columns named ``runs`` or ``collapsed`` are replaced.  Memory grows with
    the longest text, and time with the words that repeat.
    """
    if min_exponent < 2:
        raise ValueError("a run has at least two periods")

    def collapse(texts: pa.Array) -> Iterator[tuple[list, bytes]]:
        stretches = _repeating_stretches(texts, min_exponent, min_length)
        for i, text in enumerate(texts.cast(pa.binary())):
            words = (text.as_py() or b"").split()
            runs = [(first + start, length, period) for first, end in stretches.get(i, ())
                    for start, length, period in runs_of(words[first:end], min_exponent, min_length)]
            kept = bytearray(b"\1") * len(words)
            for start, length, period in runs:
                kept[start + period:start + length] = bytes(length - period)
            yield runs, b" ".join(compress(words, kept) if runs else words)

    @F.arrow_udf("struct<runs:array<struct<start:bigint,length:bigint,period:bigint>>,collapsed:string>")
    def find(texts: pa.Array) -> pa.Array:
        runs, collapsed = [], []
        for start, rows in slices(texts):
            for found, rest in collapse(texts.slice(start, rows)):
                runs.append([dict(zip(("start", "length", "period"), run)) for run in found])
                collapsed.append(rest)
        return pa.StructArray.from_arrays(
            [pa.array(runs, pa.list_(_RUN)), pa.array(collapsed, pa.binary()).cast(pa.string())],
            ["runs", "collapsed"])

    kept = [F.col(f"`{name}`") for name in docs.columns if name.lower() not in ("runs", "collapsed")]
    return (docs.select(*kept, find(F.col(text_col)).alias("_found"))
            .select(*kept, "_found.runs", "_found.collapsed"))
