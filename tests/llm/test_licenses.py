import re

import pytest

from tidewater.llm.licenses import PHRASES, find_licenses, license_labels, read_rules, strongest

TEXTS = {
    1: "Released under the MIT License. See also the Apache License, Version 2.0.",
    2: "# SPDX-License-Identifier: GPL-2.0-or-later\nGNU  General\tPublic-License!",
    3: "GNU Lesser General Public License, version 2.1",
    4: None,
    5: "",
    6: "The committee met; summit license plates, cc: Byron. Émit license",
    7: "word " * 100_000 + "CC BY 4.0, cc-by cc by",
    8: "MİT LICENSE and mit\x00license",
    9: "?!",
}


def counted_by_hand(text):
    """Words and the places of the phrases, word by word."""
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
    places = [(k, label) for phrase, label in PHRASES.items() for k in range(len(words)) if words[k : k + len(phrase.split())] == phrase.split()]
    return len(words), sorted(places)


@pytest.fixture(scope="module")
def labels(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("licenses")
    rows = [(i, text, "x", "y") for i, text in TEXTS.items()]
    spark.createDataFrame(rows + rows[:1], "doc_id long, text string, found string, label string").write.parquet(str(folder / "documents.parquet"))
    return license_labels(spark, str(folder)).collect()


def test_phrases_equal_a_search_by_hand(labels):
    assert len(labels) == len(TEXTS) + 1
    for row in labels:
        n_words, places = counted_by_hand(TEXTS[row.doc_id])
        starts = [k for k, _ in places]
        want = (n_words, len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in places})))
        assert (row.n_words, row.n_base, row.first_word, row.last_word, row.base_labels) == want, row.doc_id


def test_labels(labels):
    got = {row.doc_id: (row.labels, row.score) for row in labels}
    assert got[1] == ("apache,apache-2.0,mit", 0.8)
    assert got[2] == ("gpl,gpl-2.0-or-later", 1.0)
    assert got[3] == ("lgpl-2.1", 0.8)
    assert got[4] == got[5] == got[6] == got[9] == ("", 0.0)
    assert got[7] == ("cc-by,cc-by-4.0", 0.8)


def test_weaker_signs_within_stronger_ones_go():
    strong, weak = read_rules("[1] a\nx | strong | x y\n[0.5] b\nx | weak | x")
    assert strongest([(0, 9, strong), (2, 5, weak), (8, 12, weak)]) == [(0, 9, strong), (8, 12, weak)]
    assert strongest([(0, 9, weak), (2, 5, strong)]) == [(0, 9, weak), (2, 5, strong)]


def test_every_rule_has_its_keyword_in_what_it_matches():
    from importlib import resources

    rules = read_rules(resources.files("tidewater.llm").joinpath("license_rules.txt").read_text("utf-8"))
    assert len(rules) > 200
    for rule in rules:
        assert rule.keyword in rule.pattern.pattern and rule.keyword.isalnum(), rule.label


def test_no_documents(spark):
    assert find_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0
