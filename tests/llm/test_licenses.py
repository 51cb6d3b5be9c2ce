import os
import re

import pytest

from hexflow.llm.common import read_table
from hexflow.llm.licenses import BASE_PHRASES, PERMISSIVE, allows_reuse, corpus_licenses, license_statements, to_postfix

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def base_places(text):
    words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    found = [(i, label) for phrase, label in BASE_PHRASES.items() for i in range(len(words)) if words[i:i + len(p := phrase.split())] == p]
    at = [i for i, _ in found]
    return len(words), len(at), min(at, default=None), max(at, default=None), ",".join(sorted({label for _, label in found}))


def test_base_places_equal_brute_force(spark, data_root):
    for folder in ("sf0.01", "odd"):
        data_dir = os.path.join(data_root, folder)
        expected = {r.doc_id: base_places(r.text) for r in read_table(spark, data_dir, "documents").collect()}
        got = corpus_licenses(spark, data_dir).collect()
        assert {r.doc_id: (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in got} == expected
        assert len(got) == len(expected) and any(r.n_base for r in got)


@pytest.mark.parametrize("expression, postfix, reuse", [
    ("MIT", "mit", True), ("MIT OR GPL-3.0", "mit gpl-3.0 or", True), ("MIT AND GPL-3.0", "mit gpl-3.0 and", False),
    ("GPL-2.0 WITH Classpath-exception-2.0 AND MIT", "gpl-2.0 classpath-exception-2.0 with mit and", True),
    ("GPL-3.0 OR MIT AND LGPL-3.0", "gpl-3.0 mit lgpl-3.0 and or", False), ("(GPL-3.0 OR MIT) AND ISC */", "gpl-3.0 mit or isc and", True),
    ("MIT see the file", "mit", True), ("MIT OR", "", None), ("(MIT", "", None), ("", "", None), ("AND MIT", "", None)])
def test_expressions(expression, postfix, reuse):
    got = to_postfix(expression)
    assert " ".join(got) == postfix
    assert not got or allows_reuse(got, PERMISSIVE) == reuse


def test_odd_rows(spark):
    # Made-up licence headers.
    rows = [(1, "// SPDX-License-Identifier: MIT OR GPL-3.0\ncode"), (None, None), (2, ""), (3, "CC-BY-NC cc by\nNC 4.0 all RIGHTS reserved"),
            (3, "xunder the mit license"), (4, "Under the MIT license, under the MIT LICENSE")]
    got = license_statements(spark.createDataFrame(rows, "labels long, text string")).collect()
    assert [(r.doc.labels, r.n_base, r.first_word, r.last_word, r.base_labels, r.labels, r.score, r.expressions) for r in got] == [
        (1, 0, None, None, "", "gpl-3.0,mit", 1.0, ["mit gpl-3.0 or"]), (None, 0, None, None, "", "", 0.0, []), (2, 0, None, None, "", "", 0.0, []),
        (3, 2, 0, 3, "cc-by-nc", "all-rights-reserved,cc-by-nc", 0.0, []), (3, 0, None, None, "", "", 0.0, []),
        (4, 2, 0, 4, "mit", "mit", 1.0, [])]
