"""Find licences by matching their templates.

A template is a licence's wording with markup: ``<<optional: ...>>`` may be left
out, ``<<any: n>>`` stands for up to n words of any kind (names, years), and all
else is mandatory and must occur word for word. Templates are compiled to token
automata, which run only from places where a template's opening words stand.
Templates hold all terms of a licence, so a text whose terms differ anywhere isn't
taken for it. Notices, which only open or refer to a licence, and phrases that name
one are found beside them, for lower scores.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, LongType, StringType, StructField

from tillroll.llm.batches import add_columns, read_documents

PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY <<any: 20>> "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT
    LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT
    SHALL <<any: 20>> BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES
    (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS
    INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING
    NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH
    DAMAGE"""
_BSD_2 = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
    following conditions are met: <<any: 1>> Redistributions of source code must retain the above copyright notice, this list
    of conditions and the following disclaimer. <<any: 1>> Redistributions in binary form must reproduce the above copyright
    notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with
    the distribution."""
_ADVERTISING = """<<any: 1>> All advertising materials mentioning features or use of this software must display the following
    <<optional: acknowledgement>> <<optional: acknowledgment>>: This product includes software developed by <<any: 30>>"""
_ENDORSEMENT = """<<any: 1>> Neither the name of <<any: 20>> nor the names of its contributors may be used to endorse or promote
    products derived from this software without specific prior written permission."""
_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of <<any: 6>> and associated
    documentation files <<optional: (the "Software")>>, to deal in the Software without restriction, including without
    limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"""
_MIT_NOTICE = """, and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The
    above copyright notice and this permission notice <<optional: (including the next paragraph)>> shall be included in all
    copies or substantial portions of the Software."""
_MIT_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED
    TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL <<any: 20>>
    BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
    OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE"""
_ISC_GRANT = """Permission to use, copy, modify, <<optional: and>> <<optional: or>> distribute this software for any purpose with or
    without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies"""

# All terms of each licence with their replaceable and optional regions, by label.
TEMPLATES = {
    "mit": f"{_MIT_GRANT} {_MIT_NOTICE} {_MIT_DISCLAIMER}",
    "json": f"{_MIT_GRANT} {_MIT_NOTICE} The Software shall be used for Good, not Evil. {_MIT_DISCLAIMER}",
    "isc": f"""{_ISC_GRANT}. THE SOFTWARE IS PROVIDED "AS IS" AND <<any: 20>> DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
        SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL <<any: 20>> BE LIABLE FOR
        ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR
        PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH
        THE USE OR PERFORMANCE OF THIS SOFTWARE""",
    "bsd-2": f"{_BSD_2} {_DISCLAIMER}",
    "bsd-3": f"{_BSD_2} {_ENDORSEMENT} {_DISCLAIMER}",
    "bsd-4": f"{_BSD_2} {_ADVERTISING} {_ENDORSEMENT} {_DISCLAIMER}",
    **{path.stem: path.read_text() for path in sorted((Path(__file__).parent / "license_texts").glob("*.txt"))},
}

# Openings of licences and notices that refer to one. The terms beside them may differ.
NOTICES = {
    "mit": _MIT_GRANT,
    "isc": _ISC_GRANT,
    "bsd": """Redistribution and use in source and binary forms, with or without modification, are permitted <<optional:
        (subject to the limitations in the disclaimer below)>> provided that the following conditions are met""",
    "apache-2": """Licensed under the Apache License, Version 2.0 <<optional: (the "License"); you may not use <<any: 4>> except in
        compliance with the License>>""",
    "gpl-2": """<<optional: This work is>> licensed under the GNU General Public License, version 2""",
    "gpl-3": """<<optional: This work is>> licensed under the GNU General Public License, version 3""",
    "gpl-notice": """This program is free software <<optional: : you can>> redistribute it and/or modify it under the terms of the
        GNU <<optional: Affero>> <<optional: Lesser>> General Public License as published by the Free Software Foundation""",
    "mpl-2": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0""",
    "cc-by-nc": """licensed under <<optional: a>> <<optional: the>> Creative Commons Attribution NonCommercial <<any: 3>> License""",
    "cc-by": """licensed under <<optional: a>> <<optional: the>> Creative Commons Attribution <<optional: 4.0>> <<optional:
        International>> License""",
}

NOTICE_SCORE = 0.75

# Every byte that can't be part of a word becomes a space; capitals become small. Bytes past ASCII stay.
_NORMAL = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)


def words_of(text: bytes) -> list[bytes]:
    return text.translate(_NORMAL).split()


@dataclass(frozen=True)
class Automaton:
    """States 0 to n over words; state n accepts.

    ``steps[s]`` has (word or None for any word, next state); ``skips[s]`` has the
    states that s passes into without a word.
    """

    label: str
    opening: bytes  # mandatory words that every match starts with or soon reaches
    lead: int  # most words of a match before the opening
    steps: list[list[tuple[bytes | None, int]]]
    skips: list[list[int]]

    def _spread(self, states: set[int]) -> set[int]:
        stack = list(states)
        while stack:
            for to in self.skips[stack.pop()]:
                if to not in states:
                    states.add(to)
                    stack.append(to)
        return states

    def match(self, words: list[bytes], start: int) -> int:
        """The end of the longest match that begins at word ``start``, or -1."""
        states, end = self._spread({0}), -1
        accept = len(self.steps) - 1
        for at in range(start, len(words) + 1):
            if accept in states:
                end = at
            if at == len(words) or not states:
                break
            word = words[at]
            states = self._spread({to for s in states for w, to in self.steps[s] if w is None or w == word})
        return end


def compile_template(label: str, template: str) -> Automaton:
    """Compile markup to an automaton. Optional regions may hold others."""
    steps: list[list[tuple[bytes | None, int]]] = [[]]
    skips: list[list[int]] = [[]]
    opened: list[int] = []
    opening: list[bytes] = []
    lead, fixed = 0, False

    def add(word: bytes | None) -> None:
        steps[-1].append((word, len(steps)))
        steps.append([])
        skips.append([])

    for part in re.findall(r"<<optional:|<<any:\s*\d+>>|>>|(?:(?!<<|>>).)+", template, flags=re.DOTALL):
        if part == "<<optional:":
            opened.append(len(steps) - 1)
            fixed = fixed or bool(opening)
        elif part == ">>":
            skips[opened.pop()].append(len(steps) - 1)
        elif part.startswith("<<any:"):
            first, most = len(steps) - 1, int(re.search(r"\d+", part)[0])
            fixed = fixed or bool(opening)
            for _ in range(most):
                add(None)
            for state in range(first, first + most):
                skips[state].append(first + most)
            lead += 0 if fixed else most
        else:
            for word in words_of(part.encode()):
                add(word)
                if not fixed and opened:
                    lead += 1
                elif not fixed:
                    opening.append(word)
    if opened or not opening:
        raise ValueError(f"template {label}: a region is left open, or no wording is mandatory")
    return Automaton(label, b" ".join(opening), lead, steps, skips)


def places(joined: bytes, phrase: bytes) -> list[int]:
    """The word numbers at which a phrase stands in words that are joined, led and followed by spaces."""
    found, sought, number, last = [], b" " + phrase + b" ", 0, 0
    at = joined.find(sought)
    while at >= 0:
        number += joined.count(b" ", last, at)
        last = at
        found.append(number)
        at = joined.find(sought, at + 1)
    return found


def spans(automaton: Automaton, words: list[bytes], joined: bytes) -> list[tuple[int, int]]:
    """The first and last places of each match."""
    found = []
    for at in places(joined, automaton.opening):
        ends = [(begin, automaton.match(words, begin)) for begin in range(max(0, at - automaton.lead), at + 1)]
        found += [x for x in ends if x[1] > at][:1]
    return found


def scan(text: bytes, phrases: dict[bytes, str], automata: list[Automaton], notices: list[Automaton]) -> tuple:
    """(words, phrase places, first and last of them, phrase labels, all labels, score) of one text."""
    words = words_of(text)
    joined = b" " + b" ".join(words) + b" "
    base = {phrase: found for phrase in phrases if (found := places(joined, phrase))}
    starts = [x for found in base.values() for x in found]
    labels = {phrases[p] for p in base}
    whole = [(a.label, *span) for a in automata for span in spans(a, words, joined)]
    # the opening of a licence that is there as a whole says nothing more
    noticed = {a.label for a in notices for begin, end in spans(a, words, joined) if not any(b <= begin and end <= e for _, b, e in whole)}
    score = 1.0 if whole else NOTICE_SCORE if noticed else 0.5 if labels else 0.0
    comma = lambda x: ",".join(sorted(x))
    return len(words), len(starts), min(starts, default=None), max(starts, default=None), comma(labels), comma(labels | noticed | {x[0] for x in whole}), score


def find_licenses(
    df: DataFrame,
    text: str = "text",
    phrases: dict[str, str] | None = None,
    templates: dict[str, str] | None = None,
    keep: list[str] | None = None,
    notices: dict[str, str] | None = None,
) -> DataFrame:
    """Add what phrases, templates and notices find in each text.

    ``score`` is 1 if all terms of a licence are there, 0.75 if only a notice or
    an opening is, 0.5 if only a phrase names a licence, else 0. A NULL text is
    empty; without a licence labels are empty text and ``first_word`` and
    ``last_word`` are NULL.
    """
    by_words = {b" ".join(words_of(p.encode())): label for p, label in (phrases or PHRASES).items()}
    automata, openings = ([compile_template(label, t) for label, t in x.items()] for x in (templates or TEMPLATES, NOTICES if notices is None else notices))
    columns = [("n_words", LongType()), ("n_base", LongType()), ("first_word", LongType()), ("last_word", LongType()), ("base_labels", StringType()), ("labels", StringType()), ("score", DoubleType())]
    kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]

    def compute(texts: list[bytes]) -> list:
        return [pa.array(column, type=kind) for column, kind in zip(zip(*(scan(t, by_words, automata, openings) for t in texts)), kinds)]

    return add_columns(df, text, [StructField(*c) for c in columns], compute, keep)


def scan_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named or quoted in every document."""
    return find_licenses(read_documents(spark, folder), keep=["doc_id"])
