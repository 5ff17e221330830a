"""Licence scans: notice phrases and identifier tags in texts, and what their terms allow.

An Aho-Corasick automaton finds all phrases in one pass over a text's words.
Behind an ``SPDX-License-Identifier`` tag stands an expression such as
``MIT OR (GPL-2.0 WITH Classpath-exception-2.0 AND BSD-3-Clause)``; a
shunting-yard parser evaluates it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrisk.llm.batches import LOWER_ASCII, map_columns

#: Notice phrases, in lower-case words, and the licence that each names.
NOTICES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
#: More phrases; they add labels and don't count as places of the notices above.
MORE_NOTICES = {
    "gnu general public license version 2": "gpl-2",
    "gnu general public license version 3": "gpl-3",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl-3",
    "mozilla public license": "mpl-2",
    "redistribution and use in source and binary forms": "bsd",
    "permission is hereby granted free of charge": "mit",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "all rights reserved": "all-rights-reserved",
}
#: Labels of licence identifiers without their version, where the label is another one.
FAMILIES = {"0bsd": "bsd", "bsd-2-clause": "bsd", "bsd-3-clause": "bsd", "bsd-4-clause": "bsd", "mit-0": "mit", "cc0": "cc0-1.0"}
#: How freely a text under a licence may be reused, from 0 (not at all) to 1; other licences count as 0.
FREEDOM = {
    "mit": 1.0,
    "apache-2": 1.0,
    "bsd": 1.0,
    "isc": 1.0,
    "zlib": 1.0,
    "bsl-1": 1.0,
    "cc0-1.0": 1.0,
    "unlicense": 1.0,
    "wtfpl": 1.0,
    "cc-by": 0.9,
    "mpl-2": 0.7,
    "epl-2": 0.7,
    "lgpl": 0.6,
    "cc-by-sa": 0.5,
    "gpl-2": 0.4,
    "gpl-3": 0.4,
    "agpl-3": 0.3,
    "cc-by-nc": 0.2,
    "cc-by-nc-sa": 0.2,
    "cc-by-nd": 0.1,
    "cc-by-nc-nd": 0.1,
}

_TAG = "spdx license identifier"
_TAGGED = re.compile(rb"spdx-license-identifier:[ \t]*([^\r\n]*)")
_TOKENS = re.compile(r"[()]|[a-z0-9][a-z0-9.+:-]*")
_IDENTIFIER = re.compile(r"(.+?)(?:-(\d+)(?:\.\d+)*)?(?:\+|-only|-or-later)?")
_OWN_IDENTIFIER = re.compile(r"(?:documentref-.+:)?licenseref-.+|[a-z].*-v?\d.*")
_EXCEPTION = re.compile(r".*(?:exception|syscall-note).*|.+-\d.*")
_SEPARATORS = bytes(b if chr(b).isalnum() and b < 128 or b > 127 else 32 for b in LOWER_ASCII)
_BINDING = {"or": 1, "and": 2, "with": 3}

_FOUND = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("n_words", pa.int64()),
        ("n_base", pa.int64()),
        ("first_word", pa.int64()),
        ("last_word", pa.int64()),
        ("base_labels", pa.string()),
        ("labels", pa.string()),
        ("score", pa.float64()),
    ]
)


def license_label(identifier: str) -> str | None:
    """Label of a lower-case licence identifier, or None for a word that is none.

    ``+``, ``-only`` and ``-or-later`` don't change the label.  An identifier
    without a known label stands for itself; it has a version number or begins
    with ``licenseref-``, which tells it from prose.
    """
    name, version = _IDENTIFIER.fullmatch(identifier).groups()
    for label in (FAMILIES.get(identifier), FAMILIES.get(name), f"{name}-{version}", name):
        if label in FREEDOM:
            return label
    return identifier if _OWN_IDENTIFIER.fullmatch(identifier) else None


def evaluate_expression(text: str) -> tuple[set[str], float | None]:
    """Labels in a licence expression and how freely it lets the text be reused.

    ``or`` leaves the choice to the user, so the freest side counts; ``and``
    binds to both, so the strictest counts; ``with`` adds an exception, which
    lifts half of what the licence withholds.  The expression ends where its
    grammar does, so a comment sign or prose is ignored.  Without
    any licence the second value is None.
    """
    labels: set[str] = set()
    values: list[float] = []
    operators: list[str] = []

    def apply() -> None:
        right, left, operator = values.pop(), values.pop(), operators.pop()
        values.append({"or": max(left, right), "and": min(left, right), "with": (1 + left) / 2}[operator])

    operand_next = True
    for token in _TOKENS.findall(text.lower()):
        if operand_next:
            if token == "(":
                operators.append(token)
            elif token == ")" or token in _BINDING:
                break
            elif operators and operators[-1] == "with":
                if not _EXCEPTION.fullmatch(token):
                    break
                values.append(0.0)
                operand_next = False
            else:
                label = license_label(token)
                if label is None:
                    break
                labels.add(label)
                values.append(FREEDOM.get(label, 0.0))
                operand_next = False
        elif token in _BINDING:
            while operators and operators[-1] != "(" and _BINDING[operators[-1]] >= _BINDING[token]:
                apply()
            operators.append(token)
            operand_next = True
        elif token == ")" and "(" in operators:
            while operators[-1] != "(":
                apply()
            operators.pop()
        else:
            break
    # An expression that breaks off keeps what it has said so far.
    while operand_next and operators and operators.pop() == "(":
        pass
    while operators:
        if operators[-1] == "(":
            operators.pop()
        else:
            apply()
    return labels, values[-1] if values else None


def scan_licenses(docs: DataFrame, notices: dict[str, str] | None = None, more: dict[str, str] | None = None) -> DataFrame:
    """Licence statements in every text of ``docs`` (doc_id, text).

    Words are runs of digits, a-z and non-ASCII characters after A-Z are
    lower-cased.  Returns per row doc_id, n_words, n_base (places where the
    words of a notice stand consecutively), first_word and last_word (smallest
    and largest start of such a place), base_labels (their licences), labels
    (with those of further notices and of identifier tags; both distinct,
    sorted and comma-joined) and score: how freely the strictest statement
    lets the text be reused, 0 where there is none.  A missing text counts as
    empty, and rows that repeat are scanned each.
    """
    notices = NOTICES if notices is None else notices
    more = MORE_NOTICES if more is None else more

    def work(slices: Iterator[list[list]]) -> Iterator[dict]:
        import ahocorasick

        automaton = ahocorasick.Automaton()
        for phrase in {*notices, *more, _TAG}:
            automaton.add_word(f" {phrase} ".encode().decode("latin-1"), (phrase, phrase.count(" ")))
        automaton.make_automaton()
        for doc_ids, texts in slices:
            rows = [_scan(t or b"", automaton, notices, more) for t in texts]
            yield {"doc_id": doc_ids} | dict(zip(_FOUND.names[1:], map(list, zip(*rows, strict=True)), strict=True))

    return map_columns(docs.select(F.col("doc_id").cast("long"), "text"), ["doc_id", "text"], work, _FOUND)


def _scan(text: bytes, automaton, notices: dict[str, str], more: dict[str, str]) -> tuple:
    words = text.translate(_SEPARATORS).split()
    line = b" " + b" ".join(words) + b" "
    starts, base, labels, seen, word, tagged = [], set(), set(), 0, -1, False
    for end, (phrase, spaces) in automaton.iter(line.decode("latin-1")):
        word += line.count(b" ", seen, end)  # the last word of the phrase
        seen = end
        if phrase in notices:
            starts.append(word - spaces)
            base.add(notices[phrase])
        if phrase in more:
            labels.add(more[phrase])
        tagged |= phrase == _TAG
    labels |= base
    grades = [FREEDOM.get(x, 0.0) for x in labels]
    if tagged:
        for expression in _TAGGED.findall(text.translate(LOWER_ASCII)):
            named, grade = evaluate_expression(expression.decode(errors="replace"))
            labels |= named
            grades += [grade] if grade is not None else []
    return len(words), len(starts), min(starts, default=None), max(starts, default=None), ",".join(sorted(base)), ",".join(sorted(labels)), min(grades, default=0.0)
