"""Quality counts against a plain reading of each rule; verdicts on clear cases."""

from __future__ import annotations

import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from farebox.llm.quality_rules import (
    judge_documents,
    keep_good_documents,
    measure,
    shannon_distance,
)


def plain_counts(text):
    word = re.compile("[^\x20\x09-\x0d]+")
    words = word.findall(text)
    lines = [x for x in text.split("\n") if word.search(x)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    return (
        len(words),
        sum(map(len, words)),
        sum(text.count(c) for c in "#*$%&|<>"),
        sum(x in lines[:i] for i, x in enumerate(lines)),
        len(covered),
    )


@settings(max_examples=200, deadline=None)
@given(st.text(st.sampled_from("ab \n\t\x0b\x1c é#|"), max_size=60))
def test_counts(text):
    assert measure(text.encode())[:5] == plain_counts(text)


def test_distance_bounds():
    rows = np.array([[1.0, 0], [0, 3], [0, 0]])
    assert shannon_distance(rows, np.array([2.0, 0]))[:2].tolist() == [0, 1]


def sentence(i, n=150):
    """Made-up prose: different words of four letters among common ones."""
    letters = "etaoinshrdlu"
    words = []
    for k in range(n):
        x = (i + 1) * 7919 + k * 104729
        words.append("".join(letters[x // 12**p % 12] for p in range(4)))
        words.append("the of and to in a is that for it".split()[x % 10])
    return " ".join(words)


def test_verdicts(spark, documents):
    good = [(i, sentence(i), "en") for i in range(20)]
    rows = [
        *good,
        (100, "same words again " * 60, "en"),
        (101, None, None),
        (102, "", "en"),
        (103, "short but fine", "xx"),
        (104, sentence(50).replace(" ", "%&$ "), None),
        (105, sentence(51, 20000), None),
    ]
    docs = documents(rows)
    got = {r.doc_id: r for r in judge_documents(docs).collect()}
    assert {k for k, r in got.items() if r.kept} == {*range(20), 105}
    assert {k for k, r in got.items() if r.base_failed} == {100, 101, 102, 103}
    kept = keep_good_documents(spark, docs, "")
    assert kept.columns == docs.columns and kept.count() == 21


def test_languages_without_a_word_list(documents):
    """Made-up prose in Cyrillic letters, with and without its label."""
    cyrillic = str.maketrans("abcdefhilnorstu", "абцдефхилнорсту")
    rows = [(i, sentence(i), "en") for i in range(20)]
    rows += [(i, sentence(i).translate(cyrillic), "ru") for i in range(20, 40)]
    rows += [(40, sentence(40).translate(cyrillic), None), (41, sentence(41).replace(" ", "%&$ "), "ru")]
    got = {r.doc_id for r in judge_documents(documents(rows)).collect() if r.kept}
    assert got == set(range(41))


def test_no_rows_and_no_references(documents):
    assert judge_documents(documents([])).count() == 0
    assert judge_documents(documents([(1, sentence(1))])).collect()[0].kept
