"""Find licence notices in texts and evaluate the licence expressions that identifier tags declare."""

from __future__ import annotations

import re
from dataclasses import dataclass, replace

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from starweave.llm.columns import with_text_columns
from starweave.llm.storage import documents

#: Notice phrases, as lower-case words, and the labels they give. The first three are the base labels.
BASE_PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
PHRASES = {
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "creative commons attribution": "cc-by",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution non commercial": "cc-by-nc",
    "creative commons attribution noderivatives": "cc-by-nd",
    "creative commons attribution noderivs": "cc-by-nd",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution share alike": "cc-by-sa",
    "creative commons zero": "cc0",
    "cc0": "cc0",
    "mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "apache license": "apache",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "isc license": "isc",
    "permission to use copy modify and or distribute this software for any purpose": "isc",
    "boost software license": "boost",
    "zlib license": "zlib",
    "artistic license": "artistic",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "european union public licence": "eupl",
    "affero general public license": "agpl",
    "lesser general public license": "lgpl",
    "library general public license": "lgpl",
    "gnu free documentation license": "gfdl",
    "open database license": "odbl",
    "sil open font license": "ofl",
    "free and unencumbered software released into the public domain": "unlicense",
    "public domain": "public-domain",
    "no part of this publication may be reproduced": "reserved",
    "all rights are reserved": "reserved",
}
IDENTIFIER_TAG = "spdx license identifier"

#: How freely a text under each licence may be used for training: 1 freely, 0 not at all.
FREEDOM = {
    "cc-by": 0.9, "cc-by-sa": 0.6, "cc-by-nc": 0.2, "cc-by-nd": 0.2, "cc0": 1.0, "mit": 1.0, "apache": 1.0, "bsd": 1.0, "isc": 1.0,
    "boost": 1.0, "bsl": 1.0, "0bsd": 1.0, "zlib": 1.0, "unlicense": 1.0, "public-domain": 1.0, "artistic": 0.8, "mpl": 0.7, "epl": 0.7,
    "ofl": 0.6, "lgpl": 0.5, "odbl": 0.5, "eupl": 0.4, "gfdl": 0.4, "gpl": 0.3, "agpl": 0.2, "reserved": 0.0,
}
UNKNOWN_LICENCE = 0.5

_SEPARATORS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
_TOKEN = re.compile(r"\(|\)|[A-Za-z0-9][A-Za-z0-9.+:-]*")
_TAG = re.compile(r"spdx[^a-z0-9\n]+license[^a-z0-9\n]+identifier[^a-z0-9\n(]*", re.IGNORECASE)
_PRECEDENCE = {"or": 1, "and": 2, "with": 3}


@dataclass
class Verdict:
    """What an expression allows: its licence labels, the freedom that the best choice leaves, and where the expression ends."""

    labels: frozenset[str]
    freedom: float
    end: int = 0


def licence_label(identifier: str) -> str:
    """The family of a licence identifier: ``Apache-2.0`` gives ``apache``, ``CC-BY-NC-4.0`` ``cc-by-nc``."""
    return re.sub(r"[-.]?v?\d[\d.]*(-(only|or-later|clause|universal))?\+?$", "", identifier.lower()).strip("-.+:") or identifier.lower()


def evaluate(expression: str) -> Verdict | None:
    """Evaluate ``and``, ``or`` and ``with`` over licence identifiers; None where no expression starts.

    A shunting yard orders the operators (``with`` binds most, then ``and``).
    ``or`` leaves the freer side, ``and`` the stricter, and an exception after
    ``with`` lifts its licence half-way to full freedom. Parsing stops at the
    first token that can't go on the expression; open parentheses close there.
    """
    values: list[Verdict] = []
    operators: list[str] = []

    def apply() -> None:
        op, right, left = operators.pop(), values.pop(), values.pop()
        if op == "with":
            values.append(Verdict(left.labels, (1 + left.freedom) / 2))
        else:
            values.append(Verdict(left.labels | right.labels, (max if op == "or" else min)(left.freedom, right.freedom)))

    operand_next, end, whole = True, 0, 0  # whole: operators before the one that still lacks its right side
    for m in _TOKEN.finditer(expression):
        token = m.group().lower()
        if expression[end : m.start()].strip(" \t"):
            break
        if operand_next and token == "(":
            operators.append("(")
        elif operand_next and token not in _PRECEDENCE and token != ")":
            label = licence_label(m.group())
            values.append(Verdict(frozenset([label]), FREEDOM.get(label, UNKNOWN_LICENCE)))
            operand_next = False
        elif not operand_next and token in _PRECEDENCE:
            while operators and operators[-1] != "(" and _PRECEDENCE[operators[-1]] >= _PRECEDENCE[token]:
                apply()
            operand_next, whole = True, len(operators)
            operators.append(token)
        elif not operand_next and token == ")" and "(" in operators:
            while operators[-1] != "(":
                apply()
            operators.pop()
        else:
            break
        end = m.end()
    if operand_next:
        del operators[whole:]
    while operators:
        if operators[-1] == "(":
            operators.pop()
        else:
            apply()
    return replace(values[-1], end=end) if values else None


FIELDS = (
    "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
    "expressions array<string>, score double"
)


def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase, label in [*BASE_PHRASES.items(), *PHRASES.items(), (IDENTIFIER_TAG, "")]:
        found.add_word(f" {phrase} ", (phrase, label))
    found.make_automaton()
    return found


def scan_licences(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add what each text says about its licence; a NULL text is empty.

    Words are runs of ASCII letters and digits and of all characters beyond
    ASCII, with A-Z in lower case. Adds ``n_words``; ``n_base``, the places of
    the base phrases, with their smallest and largest start ``first_word`` and
    ``last_word`` (NULL without any); ``base_labels`` and ``labels``, distinct,
    sorted and joined by commas; ``expressions``, the texts after identifier
    tags; and ``score``, how freely the text may be used: the strictest of its
    notices and expressions, or ``UNKNOWN_LICENCE`` where it has none. A phrase
    inside an expression is no notice of its own there: the expression decides.
    Columns of these names are replaced. Rows that repeat give equal results,
    and no rows give none.
    """

    def begin():
        automaton = _automaton()

        def words_in(value: str) -> list[bytes]:
            return value.encode().translate(_SEPARATORS).split()

        def flattened(words: list[bytes]) -> str:
            return " " + b" ".join(words).decode("latin-1") + " "

        def scan(value: str) -> tuple:
            words = words_in(value)
            flat = flattened(words)
            first = last = None
            n_base, base, labels, tagged = 0, set(), set(), False
            freedom: list[float] = []
            counted = at = 0
            for end, (phrase, label) in automaton.iter(flat):
                start = end - len(phrase)  # of the phrase's first letter
                if not label:
                    tagged = True
                    continue
                labels.add(label)
                if phrase in BASE_PHRASES:
                    n_base += 1
                    base.add(label)
                    # Matches come by their ends, so a start may lie before the last one counted.
                    counted = counted + flat.count(" ", at, start) if start >= at else flat.count(" ", 0, start)
                    at = start
                    first = counted - 1 if first is None else min(first, counted - 1)
                    last = counted - 1 if last is None else max(last, counted - 1)
            expressions, notices, after = [], labels, 0
            between: list[str] = []  # the text outside of expressions
            for m in _TAG.finditer(value) if tagged else ():
                stop = value.find("\n", m.end())
                line = value[m.end() : stop if stop >= 0 else None]
                if m.start() >= after and (verdict := evaluate(line)):
                    expressions.append(line.strip())
                    freedom.append(verdict.freedom)
                    between.append(value[after : m.start()])
                    after = m.end() + verdict.end
                    labels = labels | verdict.labels
            if expressions:
                between.append(value[after:])
                notices = {label for part in between for _, (_, label) in automaton.iter(flattened(words_in(part))) if label}
            freedom += [FREEDOM[x] for x in notices]
            return (
                len(words), n_base, first, last, ",".join(sorted(base)), ",".join(sorted(labels)), expressions,
                min(freedom, default=UNKNOWN_LICENCE),
            )

        types = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.list_(pa.string()), pa.float64()]

        def compute(column: pa.Array) -> list[pa.Array]:
            rows = [scan(v or "") for v in column.to_pylist()]
            return [pa.array(c, t) for c, t in zip(zip(*rows), types)]

        return compute

    return with_text_columns(docs, text, FIELDS, begin)


def document_licence_scan_job(spark: SparkSession, source_root: str) -> DataFrame:
    """Label the licence notices of every document, to keep texts out of training that may not be used."""
    return scan_licences(documents(spark, source_root).select("doc_id", "text")).drop("text")
