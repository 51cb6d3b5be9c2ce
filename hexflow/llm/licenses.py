"""Licence statements in texts: notice phrases, identifier tags and licence expressions.

An Aho-Corasick automaton finds all phrases in one pass over the words of a
text.  Where it meets an identifier tag, the licence expression behind the tag
is read by a shunting-yard parser and evaluated: ``or`` allows reuse if either
side does, ``and`` if both do, ``with`` if the exception lifts the condition.
"""

from __future__ import annotations

import re

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hexflow.llm.common import ALPHANUMERIC, read_table

#: Phrases counted as places, with their labels.
BASE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
#: Further notices that only add labels.
NOTICES = {
    "gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "bsd license": "bsd",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "cc0": "cc0",
    "public domain": "public-domain",
    "all rights reserved": "all-rights-reserved",
}
TAG = "spdx license identifier"
#: Licences whose texts may be reused without passing conditions on.
PERMISSIVE = {"mit", "apache-2", "apache-2.0", "bsd", "bsd-2-clause", "bsd-3-clause", "isc", "zlib", "unlicense", "cc0", "cc0-1.0",
              "cc-by-4.0", "public-domain"}

_TAGGED = re.compile(r"spdx-license-identifier[^\S\r\n]*:([^\r\n]*)", re.IGNORECASE)
_TOKEN = re.compile(r"[()]|[A-Za-z0-9][A-Za-z0-9.+:-]*")
_BINDING = {"or": 1, "and": 2, "with": 3}


def to_postfix(expression: str) -> list[str]:
    """A licence expression in postfix order (shunting-yard); empty if it is malformed.

    The expression ends where two licences follow each other without an operator,
    so that a comment behind it does no harm.
    """
    out: list[str] = []
    waiting: list[str] = []
    operand_next = True
    for token in (t.lower() for t in _TOKEN.findall(expression)):
        if token == "(" and operand_next:
            waiting.append(token)
        elif token == ")" and not operand_next and "(" in waiting:
            while (top := waiting.pop()) != "(":
                out.append(top)
        elif token in _BINDING and not operand_next:
            while waiting and _BINDING.get(waiting[-1], 0) >= _BINDING[token]:
                out.append(waiting.pop())
            waiting.append(token)
            operand_next = True
        elif token not in _BINDING and token not in "()" and operand_next:
            out.append(token)
            operand_next = False
        elif operand_next:
            return []
        else:
            break
    return [] if operand_next or "(" in waiting else out + waiting[::-1]


def allows_reuse(postfix: list[str], permissive: set[str]) -> bool:
    """Evaluate a postfix expression; an exception (``with``) lifts the conditions of its licence."""
    stack: list[bool] = []
    for token in postfix:
        if token in _BINDING:
            right, left = stack.pop(), stack.pop()
            stack.append(left or right if token == "or" else left and right if token == "and" else True)
        else:
            stack.append(token in permissive)
    return stack[0]


def _automaton(base: dict[str, str]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase, label in {TAG: None, **NOTICES, **base}.items():
        # Bytes as Latin-1 characters, with a space on either side of every word.
        found.add_word(f" {phrase} ".encode().decode("latin-1"), (len(phrase.encode()) + 1, label, phrase in base))
    found.make_automaton()
    return found


def _statements(text: str, automaton: ahocorasick.Automaton, permissive: set[str]) -> tuple:
    plain = b" ".join([b"", *text.encode().translate(ALPHANUMERIC).split(), b""])
    n_words = plain.count(b" ") - 1 if plain.strip() else 0
    places, base, labels, allowed, expressions = [], set(), set(), [], []
    for end, (width, label, counts) in automaton.iter(plain.decode("latin-1")):
        if label is None:
            continue
        labels.add(label)
        allowed.append(label in permissive)
        if counts:
            base.add(label)
            places.append(end - width)
    if b" spdx license identifier " in plain:
        for tagged in _TAGGED.findall(text):
            if postfix := to_postfix(tagged):
                expressions.append(" ".join(postfix))
                labels.update(t for t in postfix if t not in _BINDING)
                allowed.append(allows_reuse(postfix, permissive))
    first, last = (plain.count(b" ", 0, f(places)) for f in (min, max)) if places else (None, None)
    return (n_words, len(places), first, last, ",".join(sorted(base)), ",".join(sorted(labels)),
            sum(allowed) / len(allowed) if allowed else 0.0, expressions)


_FOUND = pa.schema([("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()), ("last_word", pa.int64()),
                    ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64()), ("expressions", pa.list_(pa.string()))])


def license_statements(docs: DataFrame, base: dict[str, str] = BASE_PHRASES, permissive: set[str] = frozenset(PERMISSIVE)) -> DataFrame:
    """Licence statements of every text, beside ``doc``, a struct of all other columns.

    ``n_base`` counts the places where the words of a ``base`` phrase stand consecutively,
    ``first_word`` and ``last_word`` are the smallest and largest of them (words from 0).
    ``labels`` adds other notices and the licences of tagged expressions, which
    ``expressions`` lists in postfix order.  ``score`` is the share of statements that
    allow reuse, 0 without any.  Words are runs of ASCII letters, digits and non-ASCII
    characters, in lower case.  Null counts as empty; a malformed expression is left out.
    """
    def run(batches):
        automaton = _automaton(base)
        for batch in batches:
            rows = [_statements(t.as_py() or "", automaton, permissive) for t in batch.column("text")]
            columns = [pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), _FOUND, strict=True)] if rows else \
                [pa.array([], f.type) for f in _FOUND]
            yield pa.RecordBatch.from_arrays([batch.column("doc"), *columns], ["doc", *_FOUND.names])

    others = [c for c in docs.columns if c != "text"]
    texts = docs.select(F.struct(*others).alias("doc"), "text")
    return texts.mapInArrow(run, f"doc {texts.schema['doc'].dataType.simpleString()}, n_words long, n_base long, first_word long, "
                                 "last_word long, base_labels string, labels string, score double, expressions array<string>")


def corpus_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence statements of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return license_statements(docs).select("doc.doc_id", "*").drop("doc")
