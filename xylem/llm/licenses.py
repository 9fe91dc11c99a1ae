"""Licence notices and licence expressions in document texts.

An Aho-Corasick automaton runs over the words of each text and finds notice
phrases and identifier tags in one pass.  The expression after a tag
(``MIT OR (Apache-2.0 WITH x)``) is parsed with the shunting-yard method and
evaluated against a set of accepted licences.
"""

from __future__ import annotations

import re

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from xylem.llm.corpus import FOLD, map_texts, read_documents

# Phrases whose places are counted, with the licence they name.
BASE_PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}
# Further notices: they add labels only.
NOTICE_PHRASES = {
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "bsd license": "bsd",
    "isc license": "isc",
    "redistribution and use in source and binary forms": "bsd",
    "permission is hereby granted free of charge": "mit",
    "released into the public domain": "public-domain",
    "cc by": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by nc sa": "cc-by-nc-sa",
    "cc by nc nd": "cc-by-nc-nd",
}
TAG = "spdx license identifier"
TAGGED = re.compile(r"spdx-license-identifier[\x20\t]*:[\x20\t]*([^\r\n]*)", re.I | re.A)
TOKEN = re.compile(r"[()]|[A-Za-z0-9.+:-]+")
PRECEDENCE = {"or": 1, "and": 2, "with": 3}

# Licences accepted when an expression is evaluated.
ACCEPTED = frozenset({"mit", "apache-2.0", "bsd-2-clause", "bsd-3-clause", "isc", "cc0-1.0",
                      "unlicense", "zlib"})

# ASCII other than letters and digits separates words; bytes of other characters belong to them.
WORDS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in FOLD)

SCHEMA = ("doc_id long, n_words long, n_base long, first_word long, last_word long, "
          "base_labels string, labels string, score double, expressions string, accepted boolean")


def postfix(expression: str) -> list[str]:
    """The licence expression in postfix order; reading ends where the expression does.

    Raises ValueError if operators, operands or brackets do not match.
    """
    out: list[str] = []
    held: list[str] = []
    operand = False          # whether an operand has just ended
    for token in TOKEN.findall(expression):
        word = token.lower()
        if word == "(":
            if operand:
                break
            held.append(word)
        elif word == ")":
            if not operand:
                raise ValueError("a bracket closes without an operand")
            while held and held[-1] != "(":
                out.append(held.pop())
            if not held:
                break
            held.pop()
        elif word in PRECEDENCE:
            if not operand:
                raise ValueError("an operator lacks its left side")
            while held and held[-1] != "(" and PRECEDENCE[held[-1]] >= PRECEDENCE[word]:
                out.append(held.pop())
            held.append(word)
            operand = False
        elif operand:
            break            # prose after the expression
        else:
            out.append(word.rstrip(".:") or word)
            operand = True
    if not operand or "(" in held:
        raise ValueError("the expression is not complete")
    return out + held[::-1]


def evaluate(parsed: list[str], accepted=ACCEPTED) -> bool:
    """Whether a postfix expression can be met with accepted licences alone.

    ``with`` adds an exception to the licence on its left and keeps its value.
    """
    values: list[bool] = []
    for token in parsed:
        if token in PRECEDENCE:
            right, left = values.pop(), values.pop()
            values.append({"or": left or right, "and": left and right, "with": left}[token])
        else:
            values.append(token in accepted)
    return values.pop()


def licence_names(parsed: list[str]) -> set[str]:
    """The licences of a postfix expression, without exceptions named by ``with``."""
    stack: list[set[str]] = []
    for token in parsed:
        if token in PRECEDENCE:
            right, left = stack.pop(), stack.pop()
            stack.append(left if token == "with" else left | right)
        else:
            stack.append({token})
    return stack.pop()


def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase, label in {**NOTICE_PHRASES, **BASE_PHRASES, TAG: ""}.items():
        found.add_word(f" {phrase} ", (phrase, label))
    found.make_automaton()
    return found


def scan_text(text: str, automaton: ahocorasick.Automaton) -> tuple:
    """The values of ``SCHEMA`` after doc_id for one text."""
    words = text.encode("utf-8", "replace").translate(WORDS).split(b" ")
    words = [w for w in words if w]
    line = f" {b' '.join(words).decode('utf-8', 'replace')} "
    base, labels, places, tagged = set(), set(), [], False
    seen = at = 0
    for end, (phrase, label) in automaton.iter(line):
        if not label:
            tagged = True
            continue
        labels.add(label)
        if phrase in BASE_PHRASES:
            base.add(label)
            start = end - len(phrase) - 1
            # Words before the phrase: matches come by their ends, so starts may step back.
            seen += line.count(" ", at, start) if start >= at else -line.count(" ", start, at)
            at = start
            places.append(seen)
    score, expressions, accepted = (0.8 if labels else 0.0), [], None
    for match in TAGGED.finditer(text) if tagged else ():
        try:
            parsed = postfix(match[1])
        except ValueError:
            score = max(score, 0.5)
            continue
        labels |= licence_names(parsed)
        expressions.append(" ".join(parsed))
        accepted = evaluate(parsed) and accepted is not False
        score = 1.0
    return (len(words), len(places), min(places, default=None), max(places, default=None),
            ",".join(sorted(base)), ",".join(sorted(labels)), score,
            "; ".join(expressions) or None, accepted)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licence labels of every document, by notice phrases and identifier tags.

    ``n_base``, ``first_word`` and ``last_word`` give the places of the base
    phrases.  ``expressions`` holds the tagged expressions in postfix order and
    ``accepted`` whether all of them can be met with accepted licences (null
    without a tag).  ``score`` is 1 for a valid tag, 0.8 for a notice, 0.5 for
    a broken tag alone and 0 for none.  A null or empty text has no words and
    empty labels; repeated rows are scanned each.
    """
    names = [part.split()[0] for part in SCHEMA.split(", ")]

    def make():
        automaton = _automaton()

        def work(rows):
            found = [scan_text(t or "", automaton) for t in rows["text"]]
            columns = zip(*found) if found else [[] for _ in names[1:]]
            return {"doc_id": rows["doc_id"], **dict(zip(names[1:], map(list, columns)))}
        return work

    return map_texts(docs, [F.col("doc_id").cast("long"), "text"], make, SCHEMA)


def license_notices(spark, data_dir: str) -> DataFrame:
    """Licence labels over the whole documents table."""
    return scan_licenses(read_documents(spark, data_dir))
