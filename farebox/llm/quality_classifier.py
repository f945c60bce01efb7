"""Quality of documents by a linear model over Naive Bayes features.

A text's features say which three-byte sequences it contains.  Each is scaled
by its log-count ratio between good and bad documents, and a linear model with
hinge loss is fitted by dual coordinate descent.  A logistic curve over margins
of documents left out of the fit turns margins into scores.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.batches import id_and_text, text_blocks
from farebox.llm.language_id import held_out

#: Labelled documents that the fit may use.
SAMPLE_DOCUMENTS = 6000
PENALTY, EPOCHS = 1.0, 12
THRESHOLD = 0.3

#: 64 classes of bytes: letters whatever their case, digits, single signs,
#: white space and bytes beyond ASCII.
CLASSES = np.full(256, 63)
CLASSES[97:123] = CLASSES[65:91] = np.arange(26)
CLASSES[48:58] = 26
for _i, _sign in enumerate(b" \n.,;:!?'\"-()[]{}#*$%&|<>=+/_@\\~^"):
    CLASSES[_sign] = 27 + _i
N_FEATURES = 64**3


def features(text: bytes) -> np.ndarray:
    """The three-byte sequences in a text, each once."""
    c = CLASSES[np.frombuffer(text, np.uint8)]
    return np.flatnonzero(np.bincount(c[:-2] * 4096 + c[1:-1] * 64 + c[2:])) if len(c) > 2 else c[:0]


class QualityModel:
    """Weights for each feature, and the curve from margin to score."""

    def __init__(self) -> None:
        self.weights = np.zeros(N_FEATURES)
        self.bias, self.slope, self.shift = 0.0, 1.0, 0.0

    def margin(self, own: np.ndarray) -> float:
        return self.weights[own].sum() / np.sqrt(len(own) + 1) + self.bias

    def score(self, text: bytes) -> float:
        value = self.slope * self.margin(features(text)) + self.shift
        return float(1 / (1 + np.exp(-np.clip(value, -30, 30))))

    def fit(self, texts: list[bytes], good: np.ndarray, seed: int = 5) -> None:
        """Every fifth text only sets the curve."""
        found = [features(t) for t in texts]
        fitted = [i for i in range(len(texts)) if i % 5]
        counts = np.ones((2, N_FEATURES))
        for i in fitted:
            counts[int(good[i]), found[i]] += 1
        ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
        self._descend([found[i] for i in fitted], np.where(good[fitted], 1.0, -1.0), ratio, seed)
        left = [i for i in range(len(texts)) if i % 5 == 0]
        self._curve(np.array([self.margin(found[i]) for i in left]), good[left].astype(float))

    def _descend(self, rows: list[np.ndarray], sign: np.ndarray, ratio: np.ndarray, seed: int) -> None:
        """Hinge loss: one dual variable at a time, between 0 and the penalty."""
        rng, dual = np.random.default_rng(seed), np.zeros(len(rows))
        values = [ratio[r] / np.sqrt(len(r) + 1) for r in rows]
        norms = np.array([v @ v + 1 for v in values])
        weights, bias = np.zeros(N_FEATURES), 0.0
        for _ in range(EPOCHS):
            for i in rng.permutation(len(rows)):
                slope = sign[i] * (weights[rows[i]] @ values[i] + bias) - 1
                new = min(max(dual[i] - slope / norms[i], 0.0), PENALTY)
                if new != dual[i]:
                    step = (new - dual[i]) * sign[i]
                    weights[rows[i]] += step * values[i]
                    bias += step
                    dual[i] = new
        self.weights, self.bias = weights * ratio, bias

    def _curve(self, margins: np.ndarray, good: np.ndarray) -> None:
        """Logistic regression on the margin, by Newton steps."""
        x = np.column_stack([margins, np.ones(len(margins))])
        at = np.array([1.0, 0.0])
        for _ in range(25):
            p = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
            slope = x.T @ (p - good) + 0.01 * at
            at = at - np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(2), slope)
        if np.isfinite(at).all() and at[0] > 0:
            self.slope, self.shift = at.tolist()


def fit_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """A model of `labels` (doc_id, quality), fitted on at most SAMPLE_DOCUMENTS
    labelled documents, chosen by a hash of doc_id.  Without both kinds of
    documents every score is 0.5."""
    chosen = (
        labels.where("quality IN (0, 1) AND doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.max("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(SAMPLE_DOCUMENTS)
    )
    # The sample has a fixed size, whatever the corpus.
    rows = id_and_text(docs).join(F.broadcast(chosen), "doc_id").collect()
    rows.sort(key=lambda r: (r.doc_id, r.text or ""))
    model, good = QualityModel(), np.array([r.quality == 1 for r in rows])
    if good.any() and not good.all():
        model.fit([(r.text or "").encode() for r in rows], good)
    return model


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """doc_id and score of every document; a null text counts as an empty one."""
    spread = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            texts = block["text"].cast(pa.binary()).to_pylist()
            scores = [spread.value.score(t or b"") for t in texts]
            yield pa.record_batch([block["doc_id"], pa.array(scores, pa.float64())], ["doc_id", "score"])

    return id_and_text(docs).mapInArrow(
        run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double"
    )


def document_quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The quality score of every document; one of five folds is held out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = fit_quality(docs, labels.where(~held_out(5, 0)))
    return score_quality(docs, model).select(
        "doc_id",
        held_out(5, 0).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
