"""Reject documents whose make-up departs from that of natural language.

One pass over the texts measures each document: words, signs, repeated lines
and word windows, a histogram of character classes and one of common words.
The corpus itself gives the references: for each language, the summed histograms
of all documents labelled with it.  A document is rejected if a plain rule fails
or if it is far from every reference by Jensen-Shannon distance.  Languages
without a word list are judged by character classes only.  Documents too short
for a fair histogram pass the distance test.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.batches import text_blocks
from farebox.sources.workspace import work_dir

MIN_WORDS = 50
#: Share of words, in percent, that may lie in repeated three-word windows.
MAX_REPEATED = 50
#: Largest distance (0 to 1) from the nearest language reference.
MAX_CLASS_DISTANCE = 0.30
MAX_WORD_DISTANCE = 0.33
#: Histograms of fewer words or characters are not judged.
GUARD_WORDS = 100
GUARD_CHARS = 400

#: Frequent words of the languages that are also judged by their words.
COMMON_WORDS = {
    "de": "der die das und in den von zu mit sich des auf für ist im dem nicht ein eine als auch es an aus",
    "en": "the of and to in a is that for it as was with be by on not he are this or from at an",
    "es": "de la que el en y a los del se las por un para con no una su al lo como más pero sus",
    "fr": "de la le et les des en un du une que est pour qui dans a par plus pas au sur ne se ce",
}
WORDS = sorted({w for words in COMMON_WORDS.values() for w in words.split()})
WORD_INDEX = {w.encode(): i for i, w in enumerate(WORDS)}

SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\v\f\r"
#: Class of each byte: vowel, other letter, capital, digit, white space,
#: sentence sign, other sign, byte of a letter beyond ASCII.
CLASSES = np.full(256, 6)
for _class, _bytes in enumerate(
    [b"aeiou", b"bcdfghjklmnpqrstvwxyz", bytes(range(65, 91)), b"0123456789", SPACES, b".,;:!?'\"()-"]
):
    CLASSES[list(_bytes)] = _class
CLASSES[128:] = 7
N_CLASSES = 8


def repeated_words(words: list) -> int:
    """Words inside three-word windows that occur twice or more."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    covered = bytearray(len(words))
    for i, window in enumerate(windows):
        if counts[window] > 1:
            covered[i : i + 3] = b"\1\1\1"
    return sum(covered)


def measure(text: bytes) -> tuple:
    """The counts and the two histograms of one text in UTF-8."""
    words = text.split()  # bytes split at ASCII white space only
    n = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    characters = int(n.sum() - n[0x80:0xC0].sum())
    lines = [line for line in text.split(b"\n") if line.strip()]
    common = np.bincount(
        [WORD_INDEX.get(w, -1) + 1 for w in text.lower().split()] or [0], minlength=len(WORDS) + 1
    )
    return (
        len(words),
        characters - int(n[list(SPACES)].sum()),
        int(n[list(SYMBOLS)].sum()),
        len(lines) - len(set(lines)),
        repeated_words(words),
        np.bincount(CLASSES, weights=n, minlength=N_CLASSES).astype(np.int64),
        common if words else np.zeros(len(WORDS) + 1, np.int64),
    )


MEASURES = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint"


def measure_documents(docs: DataFrame) -> DataFrame:
    """doc_id, lang, the counts, and the histograms `classes` and `common`."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            texts = block["text"].cast(pa.binary()).to_pylist()
            *counts, classes, common = zip(*(measure(t or b"") for t in texts))
            yield pa.RecordBatch.from_arrays(
                [
                    block["doc_id"],
                    block["lang"],
                    *(pa.array(c, pa.int64()) for c in counts),
                    pa.array(classes, pa.list_(pa.int64())),
                    pa.array(common, pa.list_(pa.int64())),
                ],
                ["doc_id", "lang", *(c.split()[0] for c in MEASURES.split(", ")), "classes", "common"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "lang", "text").mapInArrow(
        run, f"doc_id {kind}, lang string, {MEASURES}, classes array<bigint>, common array<bigint>"
    )


def language_references(measured: DataFrame) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """Summed histograms of all documents of each language."""
    known = measured.where("lang IS NOT NULL")
    sums = [F.sum(F.col("classes")[i]) for i in range(N_CLASSES)]
    sums += [F.sum(F.col("common")[i]) for i in range(len(WORDS) + 1)]
    rows = known.groupBy("lang").agg(F.array(*sums).alias("sums")).collect()  # a row a language
    found = {r.lang: np.array(r.sums, float) for r in rows}
    return {k: (v[:N_CLASSES], v[N_CLASSES:]) for k, v in found.items() if v[N_CLASSES:].sum()}


def reference_distances(
    langs: np.ndarray, classes: np.ndarray, common: np.ndarray, references: dict[str, tuple[np.ndarray, np.ndarray]]
) -> tuple[np.ndarray, np.ndarray]:
    """Distances of each document from the nearest class and word references.

    Documents of a language with a word list are compared with all such
    languages, those of another one also with their own, and those without a
    language with all.  Nearest to a language without a word list, or labelled
    with one, a document has no word distance."""
    listed = [references[k] for k in COMMON_WORDS if k in references]
    far = np.full(len(langs), np.inf)
    by_class = np.min([far, *(shannon_distance(classes, c) for c, _ in listed)], axis=0)
    by_word = np.min([far, *(shannon_distance(common, w) for _, w in listed)], axis=0)
    unlabelled = np.array([lang is None for lang in langs], bool)
    others = set(references) - set(COMMON_WORDS) if unlabelled.any() else set(langs) & set(references) - set(COMMON_WORDS)
    for lang in others:
        some = np.flatnonzero(unlabelled | (langs == lang))
        own = shannon_distance(classes[some], references[lang][0])
        nearer = own < by_class[some]
        by_class[some[nearer]] = own[nearer]
        by_word[some[nearer]] = 0
    by_word[[lang is not None and lang not in COMMON_WORDS for lang in langs]] = 0
    # Without any reference there is nothing to be far from.
    return np.where(np.isinf(by_class), 0, by_class), np.where(np.isinf(by_word), 0, by_word)


def shannon_distance(rows: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (base 2) of each row's histogram from another."""
    p = rows / np.maximum(rows.sum(axis=1, keepdims=True), 1)
    q = reference / reference.sum()
    middle = (p + q) / 2

    def against_middle(x: np.ndarray) -> np.ndarray:
        x = np.broadcast_to(x, middle.shape)
        ratio = np.divide(x, middle, out=np.ones_like(middle), where=x > 0)
        return (x * np.log2(ratio)).sum(axis=1)

    return np.sqrt(np.clip((against_middle(p) + against_middle(q)) / 2, 0, 1))


def judge_documents(docs: DataFrame) -> DataFrame:
    """The counts of every document, base_failed, its distances from the
    nearest references (class_distance, word_distance) and kept.

    Reads doc_id, text and lang.  A null text counts as an empty one and fails
    the word rule.  Documents without a language are judged against all
    references and add to none; without any reference, only the plain rules
    decide.  Repeated rows are judged each for itself.
    """
    spark = docs.sparkSession
    own = work_dir(spark, "quality-measures")
    measure_documents(docs).write.parquet(own)
    measured = spark.read.schema(measure_documents(docs).schema).parquet(own)
    references = language_references(measured)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            class_distance, word_distance = np.zeros(n), np.zeros(n)
            if references and n:
                classes = np.array(batch["classes"].to_pylist(), float)
                common = np.array(batch["common"].to_pylist(), float)
                langs = np.array(batch["lang"].to_pylist(), object)
                by_class, by_word = reference_distances(langs, classes, common, references)
                class_distance = np.where(classes.sum(axis=1) >= GUARD_CHARS, by_class, 0.0)
                word_distance = np.where(common.sum(axis=1) >= GUARD_WORDS, by_word, 0.0)
            columns = [c for c in batch.schema.names if c not in ("lang", "classes", "common")]
            yield pa.record_batch(
                [*(batch[c] for c in columns), pa.array(class_distance), pa.array(word_distance)],
                [*columns, "class_distance", "word_distance"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    far = (F.col("class_distance") > MAX_CLASS_DISTANCE) | (F.col("word_distance") > MAX_WORD_DISTANCE)
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words")
    )
    return (
        measured.mapInArrow(
            run, f"doc_id {kind}, {MEASURES}, class_distance double, word_distance double"
        )
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & ~far)
    )


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality counts and the verdict for every document."""
    judged = judge_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    counts = [c.split()[0] for c in MEASURES.split(", ")]
    return judged.select(
        "doc_id", *counts, "base_failed", "kept", "class_distance", "word_distance"
    )


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pipeline stage: the documents that pass, with all their columns.

    Documents are matched by doc_id; where several share one, or have none, all
    of them stay if any passes.
    """
    good = judge_documents(docs).where("kept").select("doc_id").distinct()
    return docs.alias("all").join(good.alias("good"), F.expr("all.doc_id <=> good.doc_id"), "left_semi")
