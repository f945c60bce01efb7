"""Language and quality models on made-up texts with a clear rule."""

from __future__ import annotations

import random
import zlib

from farebox.llm.language_id import UNKNOWN, document_languages, identify_languages, train_network
from farebox.llm.quality_classifier import document_quality_scores, fit_quality, score_quality

SYLLABLES = {"aa": "the ing of and er th".split(), "bb": "öl sch ein ung zu ß".split()}


def text(rng, lang, n=60):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(n))


def test_languages(documents):
    rng = random.Random(1)
    rows = [(i, text(rng, lang), lang) for i, lang in enumerate(["aa", "bb"] * 60)]
    network = train_network(documents([*rows, (900, None, "aa"), (901, "", "bb"), (902, "x", None)]))
    assert network.languages == ["aa", "bb"]
    new = [(1000 + i, text(rng, lang, 5 + 400 * (i % 9 == 0)), lang) for i, lang in enumerate(["aa", "bb"] * 20)]
    odd = [(1, None), (2, ""), (3, "12 %"), (3, "12 %")]
    got = [(r.doc_id, r.lang_pred, r.score) for r in identify_languages(documents([*new, *odd]), network).collect()]
    assert len(got) == 44 and all(0 <= s <= 1 for _, _, s in got)
    found = {i: lang for i, lang, _ in got}
    assert {found[i] for i in (1, 2, 3)} == {UNKNOWN}
    assert sum(found[i] == lang for i, _, lang in new) >= 38


def test_languages_without_labels(documents):
    network = train_network(documents([]))
    got = identify_languages(documents([(1, "some text")]), network).collect()
    assert [(r.lang_pred, r.score) for r in got] == [(UNKNOWN, 0.0)]
    assert identify_languages(documents([]), network).count() == 0


def test_quality(spark, documents):
    rng = random.Random(2)
    rows = [(i, text(rng, "aa") if i % 3 else text(rng, "aa").replace(" ", "$$ ")) for i in range(300)]
    labels = [(i, int(i % 3 > 0), None) for i in range(200)] + [(5, 1, 0), (250, None, 1), (None, 1, 1), (999, 0, 0)]
    labels = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    model = fit_quality(documents(rows), labels)
    got = {r.doc_id: r.score for r in score_quality(documents([*rows, (400, None), (401, "")]), model).collect()}
    assert all((got[i] >= 0.5) == (i % 3 > 0) for i in range(200, 300))
    assert got[400] == got[401] and 0 <= got[400] <= 1


def test_quality_without_labels(spark, documents):
    model = fit_quality(documents([(1, "a")]), spark.createDataFrame([], "doc_id long, quality int"))
    assert [r.score for r in score_quality(documents([(1, "a text")]), model).collect()] == [0.5]


def fold(doc_id: int, folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % folds


def test_languages_learn_nothing_from_the_held_out_fold(documents, tmp_path):
    """Held-out documents carry a false language; no prediction may know it."""
    rng = random.Random(3)
    truth = {i: "ab"[i % 2] * 2 for i in range(240)}
    rows = [(i, text(rng, lang), "false" if fold(i, 4) == 2 else lang) for i, lang in truth.items()]
    documents(rows).write.parquet(f"{tmp_path}/documents.parquet")
    got = document_languages(documents([]).sparkSession, str(tmp_path)).collect()
    assert {r.doc_id: r.held_out for r in got} == {i: fold(i, 4) == 2 for i in truth}
    assert sum(r.lang_pred == truth[r.doc_id] for r in got) >= 228
    assert "false" not in {r.lang_pred for r in got}


def test_quality_learns_nothing_from_the_held_out_fold(spark, documents, tmp_path):
    """Held-out labels are turned round; held-out scores still follow the others."""
    rng = random.Random(4)
    good = {i: i % 3 > 0 for i in range(400)}
    documents([(i, text(rng, "aa") if g else text(rng, "aa").replace(" ", "$$ ")) for i, g in good.items()]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    labels = [(i, int(g != (fold(i, 5) == 0)), None) for i, g in good.items()]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    got = document_quality_scores(spark, str(tmp_path)).collect()
    assert {r.doc_id: r.held_out for r in got} == {i: fold(i, 5) == 0 for i in good}
    assert all(r.predicted == (r.score >= 0.3) == good[r.doc_id] for r in got)
