"""Licence notices in texts, found by ordered signature rules.

A signature is a regular expression over a text's words, written in lower case with one
space between them.  Every licence name gives three of them: the bare name, the name
behind a grant ("released under the …") and the name in a machine-readable tag.
Sentences from the licences themselves and fixed phrases come on top.  A signature is
tried only on texts that hold one of its keywords.  Where matches overlap, a match that
lies within one of higher priority, or within a longer one of the same priority, is
suppressed: "GNU Lesser General Public License" is no notice of the plain GPL.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.words import slices


@dataclass(frozen=True)
class Signature:
    """What to look for, and what it says.  A text that matches ``pattern`` holds one of
    the words in ``keywords``."""

    label: str
    form: str
    keywords: tuple[str, ...]
    pattern: str


#: How far a form of notice is to be trusted; what comes later has priority.
FORMS = {"phrase": 0.5, "name": 0.6, "sentence": 0.9, "grant": 0.95, "tag": 0.99}

#: Label, keywords, name and versions of licences.
FAMILIES = (
    ("afl", "academic afl", "academic free license|afl", "1.1 2.1 3.0"),
    ("agpl", "affero agpl", "(gnu )?affero (general )?public license|(gnu )?agpl", "1.0 3.0"),
    ("apache", "apache asl", "apache( software)?( license)?|asl", "1.0 1.1 2.0"),
    ("apsl", "apple apsl", "apple public source license|apsl", "1.0 2.0"),
    ("artistic", "artistic", "artistic license|perl artistic( license)?|artistic", "1.0 2.0"),
    ("beerware", "beerware beer", "beer ?ware license", ""),
    ("bsd", "bsd", "bsd( style)? license|bsd licensed", ""),
    ("bsd-0-clause", "bsd 0bsd", "(zero|0) clause bsd|bsd (zero|0) clause|0bsd", ""),
    ("bsd-2-clause", "bsd freebsd", "(simplified|(2|two) clause) bsd|bsd (2|two) clause|freebsd license", ""),
    ("bsd-3-clause", "bsd", "(new|modified|revised|(3|three) clause) bsd|bsd (3|three) clause", ""),
    ("bsd-4-clause", "bsd", "(original|old|(4|four) clause) bsd|bsd (4|four) clause", ""),
    ("bsl", "boost bsl", "boost software license|bsl", "1.0"),
    ("busl", "business busl", "business source license|busl", "1.1"),
    ("cc0", "cc0 zero creative", "cc0|creative commons (zero|0)|cc zero", "1.0"),
    ("cddl", "cddl distribution", "common development and distribution license|cddl", "1.0 1.1"),
    ("cecill", "cecill", "cecill( [bc])?", "1.0 2.0 2.1"),
    ("commons-clause", "clause", "commons clause( license)?", "1.0"),
    ("cpal", "cpal attribution", "common public attribution license|cpal", "1.0"),
    ("cpl", "cpl common", "common public license|cpl", "1.0"),
    ("curl", "curl", "curl license", ""),
    ("ecl", "educational ecl", "educational community license|ecl", "1.0 2.0"),
    ("elastic", "elastic", "elastic license", "1.0 2.0"),
    ("epl", "eclipse epl", "eclipse public license|epl", "1.0 2.0"),
    ("eupl", "european eupl", "european union public license|eupl", "1.0 1.1 1.2"),
    ("gfdl", "documentation gfdl fdl", "(gnu )?free documentation license|gfdl|gnu fdl", "1.1 1.2 1.3"),
    ("gpl", "general gpl", "(gnu )?general public license|(gnu )?gpl", "1.0 2.0 3.0"),
    ("hippocratic", "hippocratic", "hippocratic license", "1.0 2.1 3.0"),
    ("isc", "isc", "isc license", ""),
    ("json", "json", "json license", ""),
    ("lgpl", "lesser library lgpl", "(gnu )?(lesser|library) general public license|(gnu )?lgpl", "2.0 2.1 3.0"),
    ("libpng", "libpng", "libpng license", "2.0"),
    ("llama", "llama", "llama( [0-9]+){0,2} community license( agreement)?", ""),
    ("lppl", "latex lppl", "latex project public license|lppl", "1.0 1.2 1.3"),
    ("mit", "mit expat x11", "(mit|expat|x11)( style)? license|mit licensed|mit x11", ""),
    ("mit-0", "mit", "mit 0|mit no attribution( license)?", ""),
    ("mpl", "mozilla mpl", "mozilla public license|mpl", "1.0 1.1 2.0"),
    ("ms-pl", "microsoft ms", "microsoft public license|ms pl", ""),
    ("ms-rl", "microsoft ms", "microsoft reciprocal license|ms rl", ""),
    ("mulan", "mulan mulanpsl", "mulan (permissive software license|psl)|mulanpsl", "1.0 2.0"),
    ("ncsa", "ncsa", "(university of illinois )?ncsa( open source)? license", ""),
    ("odbl", "database odbl", "open (data commons open )?database license|odbl", "1.0"),
    ("odc-by", "odc commons", "open data commons attribution license|odc by", "1.0"),
    ("ofl", "ofl font", "(sil )?open font license|(sil )?ofl", "1.0 1.1"),
    ("ogl", "government ogl", "open government license|ogl", "1.0 2.0 3.0"),
    ("openrail", "openrail rail", "(bigcode |bigscience |creativeml )?(openrail( [ms])?|open rail [ms])( license)?", ""),
    ("openssl", "openssl", "openssl license", ""),
    ("osl", "osl open", "open software license|osl", "1.0 2.0 2.1 3.0"),
    ("pddl", "pddl dedication", "public domain dedication and license|pddl", "1.0"),
    ("php", "php", "php license", "3.0 3.1"),
    ("postgresql", "postgresql", "postgresql license", ""),
    ("psf", "python psf", "python software foundation license|psf license|python license", "2.0"),
    ("qpl", "qpl", "q public license|qpl", "1.0"),
    ("ruby", "ruby", "ruby license", ""),
    ("sleepycat", "sleepycat", "sleepycat license", ""),
    ("sspl", "server sspl", "server side public license|sspl", "1.0"),
    ("unlicense", "unlicense", "the unlicense|unlicense", ""),
    ("upl", "universal upl", "universal permissive license|upl", "1.0"),
    ("vim", "vim", "vim license", ""),
    ("w3c", "w3c", "w3c (software|document)( notice and)? license", ""),
    ("wtfpl", "wtfpl", "wtfpl", "1.0 2.0"),
    ("zlib", "zlib", "zlib( libpng)? license", ""),
    ("zpl", "zope zpl", "zope public license|zpl", "1.1 2.0 2.1"),
)

#: The conditions of Creative Commons licences, short and in words.
CONDITIONS = {"by": "attribution", "sa": "share ?alike", "nc": "non ?commercial", "nd": "no ?deriv(ative|ative work)?s"}
COMMONS = ("by", "by-sa", "by-nc", "by-nd", "by-nc-sa", "by-nc-nd")

#: Sentences that stand in licences and notices: label, keyword and words.
SENTENCES = (
    ("mit", "obtaining", "permission is hereby granted free of charge to any person obtaining a copy"),
    ("isc", "fee", "permission to use copy modify and( or)? distribute this software for any purpose with or without fee"),
    ("bsl", "organization", "free of charge to any person or organization obtaining a copy of the software"),
    ("bsd", "redistribution", "redistribution and use in source and binary forms with or without modification"),
    ("bsd-3-clause", "endorse", "names? of (its|any) contributors may be used to endorse or promote products"),
    ("bsd-4-clause", "acknowledgement", "must display the following acknowledgement"),
    ("apache", "compliance", "you may not use this file except in compliance with the license"),
    ("gpl", "redistribute", "is free software you can redistribute it and or modify it"),
    ("gpl", "verbatim", "permitted to copy and distribute verbatim copies of this license document"),
    ("mpl", "source", "this source code form is subject to the terms of the mozilla public license"),
    ("epl", "accompanying", "this program and the accompanying materials are made available under the terms of the eclipse"),
    ("unlicense", "unencumbered", "this is free and unencumbered software released into the public domain"),
    ("zlib", "misrepresented", "the origin of this software must not be misrepresented"),
    ("public-domain", "domain", "(released|dedicated|placed) (in|into|to) the public domain"),
    ("public-domain", "copyright", "no (known )?copyright restrictions"),
    ("public-domain", "reserved", "no rights reserved"),
    ("some-reserved", "reserved", "some rights reserved"),
    ("copyright", "copyright", "copyright( c| ©)? (19|20)[0-9]{2}"),
    ("copyright", "©", "© (19|20)[0-9]{2}"),
    ("reserved", "vorbehalten", "alle rechte vorbehalten"),
    ("reserved", "réservés", "tous droits réservés"),
    ("reserved", "reservados", "(todos los derechos|todos os direitos) reservados"),
    ("reserved", "riservati", "tutti i diritti riservati"),
    ("reserved", "reproduced", "no part of this [a-z]+ may be reproduced"),
    ("reserved", "permission", "(may not be|do not) (copied|copy|reproduced?|republish(ed)?) without( prior)?( written)? permission"),
    ("proprietary", "proprietary", "proprietary and confidential|confidential and proprietary"),
    ("non-commercial", "personal", "for personal( and)? non ?commercial use only|for personal use only"),
    ("non-commercial", "research", "for (academic|research) (use|purposes) only"),
)

#: Phrases that count wherever they stand: label, keyword and words.
PHRASES = (
    ("cc-by", "cc", "cc by"),
    ("gpl", "general", "general public license"),
    ("reserved", "reserved", "all rights reserved"),
)

_GRANT = "(under|per)( the)?( terms( and conditions)? of( the)?)?( an?)?"
_TAG = "spdx license identifier"
_LATER = "( only| or( any)? (later|newer)( version)?)?"


def _version(number: str) -> str:
    major, minor = number.split(".")
    return f"( license)?( version| release)? ?v?{major}" + ("( 0)?" if minor == "0" else f" {minor}")


def _names() -> Iterable[tuple[str, tuple[str, ...], str]]:
    """(label, keywords, pattern) of every licence, with and without its version."""
    for label, keywords, name, versions in FAMILIES:
        yield label, tuple(keywords.split()), name
        for number in versions.split():
            glued = [word + v + number[0] for word in keywords.split() for v in ("", "v")]
            yield f"{label}-{number}", (*keywords.split(), *glued), f"({name}){_version(number)}{_LATER}"
    for kind in COMMONS:
        words = " ".join(map(CONDITIONS.get, kind.split("-")))
        name = f"cc {kind.replace('-', ' ')}|(creative commons|cc) {words}|creativecommons org licenses {kind.replace('-', ' ')}"
        keywords = ("cc", "creative", "creativecommons")
        yield f"cc-{kind}", keywords, name
        for number in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            yield f"cc-{kind}-{number}", keywords, f"({name}){_version(number)}( international| unported)?"


def signatures() -> list[Signature]:
    """All signatures that come with this module, several hundred."""
    found = [Signature(label, "phrase", (keyword,), words) for label, keyword, words in PHRASES]
    found += [Signature(label, "sentence", (keyword,), words) for label, keyword, words in SENTENCES]
    for label, keywords, name in _names():
        found += [Signature(label, "name", keywords, name), Signature(label, "grant", keywords, f"{_GRANT} ({name})"),
                  Signature(label, "tag", keywords, f"{_TAG} ({name})")]
    return found


#: Lower case, and a space for every ASCII character that is no letter or digit.
_WORDS = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()


def _compiled(pattern: str) -> re.Pattern[bytes]:
    """A pattern that matches whole words, "license" in both spellings."""
    return re.compile(f"(?<![^ ])(?:{pattern.replace('license', 'licen[cs]e')})(?![^ ])".encode())


class Scanner:
    """Finds the notices of one text at a time."""

    def __init__(self, rules: Iterable[Signature]):
        order = list(FORMS)
        self.rules = [(order.index(rule.form), rule.label, rule.form,
                       _compiled(rule.pattern)) for rule in rules]
        self.by_keyword = defaultdict(list)
        for number, rule in enumerate(rules):
            for keyword in rule.keywords:
                self.by_keyword[keyword.encode()].append(number)

    def scan(self, text: bytes) -> tuple[int, list[tuple[str, str, int, int, bool]]]:
        """The number of words, and (label, form, first word, end, kept) of all matches by place."""
        words = text.translate(_WORDS).split()
        tried = {number for keyword in self.by_keyword.keys() & set(words) for number in self.by_keyword[keyword]}
        if not tried:
            return len(words), []
        line = b" ".join(words)
        matches = sorted((match.start(), -match.end(), -self.rules[number][0], number)
                         for number in tried for match in self.rules[number][3].finditer(line))
        found, open_, at, word = [], [], 0, 0
        for start, end, priority, number in matches:
            word += line.count(b" ", at, start)
            at = start
            _, label, form, _ = self.rules[number]
            last = word + line.count(b" ", start, -end) + 1
            open_ = [(rank, other_end) for rank, other_end in open_ if other_end > word]
            # what holds this match starts earlier, or with it and ends no sooner: it is open already
            hidden = any(other_end >= last and rank >= -priority for rank, other_end in open_)
            open_.append((-priority, last))
            found.append((label, form, word, last, not hidden))
        return len(words), found


_NOTICE = pa.struct([("label", pa.string()), ("form", pa.string()), ("start", pa.int64()), ("end", pa.int64()),
                     ("kept", pa.bool_())])


def with_licenses(docs: DataFrame, rules: Iterable[Signature] | None = None, text_col: str = "text") -> DataFrame:
    """Adds the licence notices of each whole text.

    ``n_words`` counts the words: letters, digits and all that is not ASCII.  ``notices``
    holds (label, form, start, end, kept) of every match in words from 0, the end
    exclusive, by place; ``kept`` is false for suppressed ones.  ``license_score`` is how
    likely the text carries a notice: one minus the product of the doubts left by each
    label that is kept.  Null and empty texts have no words and a score of 0; equal rows
    get equal results; columns with the names of the new ones are replaced.
    """
    rules = signatures() if rules is None else list(rules)
    scanner: list[Scanner] = []

    @F.arrow_udf("struct<n_words:bigint,notices:array<struct<label:string,form:string,start:bigint,end:bigint,"
                 "kept:boolean>>,license_score:double>")
    def find(texts: pa.Array) -> pa.Array:
        if not scanner:
            scanner.append(Scanner(rules))
        counts, notices, scores = [], [], []
        for start, rows in slices(texts):
            for text in texts.slice(start, rows).cast(pa.binary()):
                count, found = scanner[0].scan(text.as_py() or b"")
                trust: dict[str, float] = {}
                for label, form, _, _, kept in found:
                    if kept:
                        trust[label] = max(FORMS[form], trust.get(label, 0.0))
                doubt = 1.0
                for label in sorted(trust):
                    doubt *= 1 - trust[label]
                counts.append(count)
                notices.append([dict(zip(("label", "form", "start", "end", "kept"), match)) for match in found])
                scores.append(1 - doubt)
        return pa.StructArray.from_arrays(
            [pa.array(counts, pa.int64()), pa.array(notices, pa.list_(_NOTICE)), pa.array(scores, pa.float64())],
            ["n_words", "notices", "license_score"])

    new = ("n_words", "notices", "license_score")
    kept = [F.col(f"`{name}`") for name in docs.columns if name.lower() not in new]
    return docs.select(*kept, find(F.col(text_col)).alias("_found")).select(*kept, *(f"_found.{name}" for name in new))
