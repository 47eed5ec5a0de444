"""Licence statements in texts: identifier tags and notice phrases."""

from __future__ import annotations

import re

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Phrases that always count, and the licence family each one names.
BASE_PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Further notices from which a licence family can be told.
NOTICE_PHRASES = {
    "permission is hereby granted free of charge to any person": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "creative commons attribution": "cc",
    "released into the public domain": "unlicense",
}

#: Families that allow closed derived works.
PERMISSIVE = {"mit", "apache", "bsd", "isc", "zlib", "unlicense", "cc0", "0bsd"}

_TAG_WORDS = "spdx license identifier"
_TAG = re.compile(r"spdx-license-identifier[ \t]*:[ \t]*([^\r\n]*)", re.IGNORECASE | re.ASCII)
_TOKEN = re.compile(r"[ \t]*([()]|[A-Za-z0-9][A-Za-z0-9.+-]*)", re.ASCII)
_RANK = {"or": 1, "and": 2, "with": 3}

# Word characters lower-cased, all others blank.
_TO_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def family(identifier: str) -> str:
    """'Apache-2.0' is of family 'apache', 'GPL-3.0-or-later' of 'gpl'."""
    return identifier.lower().split("-")[0].rstrip("+.")


def evaluate(expression: str) -> tuple[set[str], bool | None]:
    """The licence families that an expression names, and whether it allows
    permissive use: one side of ``or`` is enough, ``and`` needs both, and an
    exception after ``with`` leaves its licence as it is.

    Reads the longest start of the text that can be an expression, so prose may
    follow. An expression that breaks off (``MIT AND``, an open bracket) still
    names its licences but its use is unknown (None).
    """
    families: set[str] = set()
    values: list[bool] = []
    operators: list[str] = []

    def reduce() -> None:
        operator, right = operators.pop(), values.pop()
        left = values.pop()
        values.append(left if operator == "with" else (left and right) if operator == "and" else (left or right))

    at, operand_next = 0, True
    while token := _TOKEN.match(expression, at):
        word = token[1].rstrip(".").lower()
        if operand_next:
            if word == "(":
                operators.append(word)
            elif word == ")" or word in _RANK:
                break
            else:
                if operators[-1:] != ["with"]:
                    families.add(family(word))
                values.append(family(word) in PERMISSIVE)
                operand_next = False
        elif word in _RANK:
            while operators and _RANK.get(operators[-1], 0) >= _RANK[word]:
                reduce()
            operators.append(word)
            operand_next = True
        elif word == ")" and "(" in operators:
            while operators[-1] != "(":
                reduce()
            operators.pop()
        else:
            break
        at = token.end()
    if operand_next or "(" in operators:
        return families, None
    while operators:
        reduce()
    return families, values[0]


def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase, label in {**NOTICE_PHRASES, **BASE_PHRASES, _TAG_WORDS: ""}.items():
        found.add_word(f" {phrase} ", (phrase, label))
    found.make_automaton()
    return found


def _scan(texts: pa.Array) -> pa.Array:
    automaton = _automaton()
    rows = []
    for text in texts.cast(pa.binary()).to_pylist():
        words = (text or b"").translate(_TO_WORDS).split()
        line = f" {b' '.join(words).decode()} "
        starts, base, labels, score, permissive = [], set(), set(), 0.0, []
        tagged = False
        for end, (phrase, label) in automaton.iter(line):
            if phrase in BASE_PHRASES:
                starts.append(end - len(phrase) - 1)
                base.add(label)
            if phrase == _TAG_WORDS:
                tagged = True
            else:
                labels.add(label)
                permissive.append(label in PERMISSIVE)
                score = max(score, 0.9 if phrase in NOTICE_PHRASES else 0.7)
        if tagged:
            for expression in _TAG.findall(text.decode()):
                named, allowed = evaluate(expression)
                labels |= named
                if named:
                    score = 1.0 if allowed is not None else max(score, 0.8)
                    permissive.append(bool(allowed))
        starts.sort()
        places, at, before = [], 0, 0
        for start in starts:
            before += line.count(" ", at, start)
            at = start
            places.append(before)
        rows.append((len(words), places, ",".join(sorted(base)), ",".join(sorted(labels)), score, all(permissive) if permissive else None))
    kinds = (pa.int64(), pa.list_(pa.int64()), pa.string(), pa.string(), pa.float64(), pa.bool_())
    columns = zip(*rows) if rows else [()] * len(kinds)
    return pa.StructArray.from_arrays([pa.array(list(c), k) for c, k in zip(columns, kinds)], ["n_words", "places", "base_labels", "labels", "score", "permissive"])


def scan_licenses(documents: DataFrame) -> DataFrame:
    """The licence statements of every document: ``doc_id`` and

    - ``n_words``: words of the text (ASCII letters, digits and all non-ASCII
      characters; A-Z count as a-z);
    - ``places``: the first word's number, from 0, of each place where the words
      of a base phrase stand one after another, ascending;
    - ``base_labels`` and ``labels``: families named by base phrases, and by any
      phrase or identifier tag, sorted and joined by commas;
    - ``score``: strength of the best evidence: 1 for a tag with a complete
      expression, 0.9 for a notice, 0.8 for a broken expression, 0.7 for a base
      phrase alone, 0 for none;
    - ``permissive``: whether all statements allow permissive use; null if none.

    One pass of an Aho-Corasick automaton finds all phrases and tags; tags'
    expressions are then parsed. A null text counts as empty, and every row gives
    one row, also where doc_id is null or repeated.
    """
    scan = F.arrow_udf(_scan, "n_words long, places array<long>, base_labels string, labels string, score double, permissive boolean")
    return documents.select("doc_id", scan(F.col("text").cast("string")).alias("found")).select("doc_id", "found.*")
