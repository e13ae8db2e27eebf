"""Licence notices and licence expressions in texts.

One Aho-Corasick automaton finds all notice phrases and identifier tags in a pass over a
text's words. Behind a tag such as ``SPDX-License-Identifier:`` stands an expression like
``(MIT OR Apache-2.0) AND GPL-2.0-only WITH Classpath-exception-2.0``, which a
shunting-yard parser evaluates.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from snapdiff.llm.texts import LOWER, row_blocks, single_spaced, word_spans

#: Words are digits, lower-case letters and everything beyond ASCII.
NO_WORD = np.ones(256, dtype=bool)
NO_WORD[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False

#: Phrases that are always looked for, and their labels.
BASE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Further notices.
NOTICE_PHRASES = {
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "permission is hereby granted free of charge": "mit",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc0": "cc0",
    "public domain": "public-domain",
    "all rights reserved": "all-rights-reserved",
}

#: Words of the tags that a licence expression follows.
TAGS = ("spdx license identifier", "license expression")

#: What stands between a tag and its expression; without a colon or equals sign the words are prose.
MARK = re.compile("[ \t\"']*[:=][ \t:=\"']*")

#: Starts of licence identifiers and their labels; the longest that fits counts.
IDENTIFIERS = {
    "0bsd": "bsd", "agpl": "agpl", "apache": "apache", "bsd": "bsd", "cc-by-": "cc-by", "cc-by-nc": "cc-by-nc", "cc-by-nd": "cc-by-nd",
    "cc-by-sa": "cc-by-sa", "cc0": "cc0", "gpl": "gpl", "isc": "isc", "lgpl": "lgpl", "mit": "mit", "mpl": "mpl", "unlicense": "public-domain",
}

#: How freely a text under a licence may be reused; other licences count as 0.5.
OPENNESS = {
    "cc0": 1.0, "public-domain": 1.0, "mit": 0.9, "bsd": 0.9, "isc": 0.9, "apache": 0.9, "cc-by": 0.9, "mpl": 0.6, "lgpl": 0.6, "cc-by-sa": 0.6,
    "gpl": 0.4, "agpl": 0.3, "cc-by-nc": 0.2, "cc-by-nd": 0.2, "all-rights-reserved": 0.0,
}

#: An exception to a licence takes this part of its restrictions away.
EXCEPTION = 0.5

BINDING = {"or": 1, "and": 2, "with": 3}
PART = re.compile(r"[ \t]*([()]|[a-z0-9][a-z0-9.+:-]*)")


def expression_parts(text: str) -> list[str]:
    """The longest start of ``text`` that reads like an expression, without open brackets or operators at its end."""
    parts, operand, depth, at, whole = [], True, 0, 0, 0
    while found := PART.match(text, at):
        part = found[1]
        if operand == (part in BINDING or part == ")") or (part == ")" and not depth):
            break
        depth += (part == "(") - (part == ")")
        operand = part in BINDING or part == "("
        parts.append(part)
        at = found.end()
        if not operand and not depth:
            whole = len(parts)
    return parts[:whole]


def evaluate(parts: list[str]) -> tuple[frozenset[str], float]:
    """Labels and openness of an expression: ``or`` leaves the choice, ``and`` binds to both.

    Operators wait on a stack until one that binds no tighter arrives.
    """
    values: list[tuple[frozenset[str], float]] = []
    waiting: list[str] = []

    def apply() -> None:
        operator, (right, b), (left, a) = waiting.pop(), values.pop(), values.pop()
        if operator == "with":
            values.append((left, 1 - (1 - a) * EXCEPTION))
        else:
            values.append((left | right, max(a, b) if operator == "or" else min(a, b)))

    for part in parts:
        if part == "(":
            waiting.append(part)
        elif part == ")":
            while waiting[-1] != "(":
                apply()
            waiting.pop()
        elif part in BINDING:
            while waiting and waiting[-1] != "(" and BINDING[waiting[-1]] >= BINDING[part]:
                apply()
            waiting.append(part)
        else:
            label = next((IDENTIFIERS[i] for i in sorted(IDENTIFIERS, key=len, reverse=True) if part.startswith(i)), part)
            values.append((frozenset([label]), OPENNESS.get(label, 0.5)))
    while waiting:
        apply()
    return values[0]


@cache
def automaton() -> ahocorasick.Automaton:
    """All phrases and tags between spaces, so that they match whole words only."""
    made = ahocorasick.Automaton()
    for phrase in {*BASE_PHRASES, *NOTICE_PHRASES, *TAGS}:
        made.add_word(f" {phrase} ", phrase)
    made.make_automaton()
    return made


def scan(words: str, tail_of) -> tuple[int, int | None, int | None, list[str], list[str], float]:
    """Matches in words joined by single spaces; ``tail_of(n)`` is the text behind word n."""
    base, first, last, base_labels, labels, openness = 0, None, None, set(), set(), []
    at = spaces = 0
    for end, phrase in automaton().iter(words):
        spaces += words.count(" ", at, end + 1)
        at = end + 1
        behind = spaces - 1  # words up to the end of the match
        start = behind - phrase.count(" ") - 1
        if phrase in BASE_PHRASES:
            base += 1
            first, last = start if first is None else min(first, start), start if last is None else max(last, start)
            base_labels.add(BASE_PHRASES[phrase])
        if phrase in TAGS:
            if parts := expression_parts(tail_of(behind - 1)):
                named, open_to = evaluate(parts)
                labels |= named
                openness.append(open_to)
        else:
            label = BASE_PHRASES.get(phrase) or NOTICE_PHRASES[phrase]
            labels.add(label)
            openness.append(OPENNESS[label])
    return base, first, last, sorted(base_labels), sorted(labels), min(openness, default=0.0)


RESULT = T.StructType([
    T.StructField("n_words", T.LongType()), T.StructField("n_base", T.LongType()), T.StructField("first_word", T.LongType()), T.StructField("last_word", T.LongType()),
    T.StructField("base_labels", T.ArrayType(T.StringType())), T.StructField("labels", T.ArrayType(T.StringType())), T.StructField("score", T.DoubleType()),
])


def scan_licenses(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without the text, with what its whole text says about licences.

    ``n_base`` counts the places of the base phrases, ``first_word`` and ``last_word`` are
    the smallest and largest word they start at (null without any), ``labels`` holds the
    base labels and all others. ``score`` is how freely the text may be reused under all its
    notices together, and 0 without any. A null text counts as empty; columns with the
    names of the results are replaced.
    """
    at, names = docs.columns.index(text), RESULT.fieldNames()
    kept = [f for f in docs.schema.fields if f.name not in (text, *names)]
    kinds = [pa.int64()] * 4 + [pa.list_(pa.string())] * 2 + [pa.float64()]

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, offsets, data in row_blocks(batch.column(at)):
                low = LOWER[data]
                _, ends, bounds = word_spans(low, offsets, NO_WORD)
                joined, places = single_spaced(low, offsets, NO_WORD)
                found = []
                for i in range(len(offsets) - 1):
                    behind = lambda n, i=i: _line(low, int(ends[bounds[i] + n]), int(offsets[i + 1]))
                    words = joined[places[i] : places[i + 1]].tobytes().decode()
                    found.append((int(bounds[i + 1] - bounds[i]), *scan(f" {words}" + " " * (words[-1:] != " "), behind)))
                own = [batch.column(batch.schema.get_field_index(f.name)).slice(row, len(found)) for f in kept]
                columns = [pa.array(values, kind) for values, kind in zip(zip(*found, strict=True), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays([*own, *columns], [*(f.name for f in kept), *names])

    return docs.mapInArrow(compute, T.StructType([*kept, *RESULT.fields]))


def _line(data: np.ndarray, start: int, stop: int) -> str:
    """The rest of a tag's line, from behind its colon or equals sign; empty without one."""
    size = 256
    while not (cut := np.flatnonzero(data[start : min(start + size, stop)] == 0x0A)).size and start + size < stop:
        size *= 4
    line = data[start : start + cut[0] if cut.size else min(start + size, stop)].tobytes().decode(errors="replace")
    mark = MARK.match(line)
    return line[mark.end() :] if mark else ""
