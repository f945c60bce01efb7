"""Language of documents by a small convolutional network over bytes.

Filters of several widths slide over windows of 256 bytes, each filter keeps
its highest answer, and a softmax turns the answers into languages.  The network
is trained with numpy on a bounded sample of labelled documents and applied to
all windows of every text; a document's language has the highest mean
log-probability.

For speed, bytes are grouped into 64 classes and neighbouring weights of a
filter are added up beforehand, so a filter reads one table row for two bytes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.batches import id_and_text, text_blocks, texts_of

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
#: Labelled documents that training may use, and windows of each.
SAMPLE_DOCUMENTS = 2000
SAMPLE_WINDOWS = 4
STEPS, BATCH, RATE = 500, 64, 0.01
UNKNOWN = "und"

#: Class of each byte: white space and control signs 0, letters by name
#: whatever their case, digits and signs together, bytes beyond ASCII in pairs.
CLASSES = np.zeros(256, np.int64)
CLASSES[33:128] = 1
CLASSES[97:123] = CLASSES[65:91] = np.arange(2, 28)
CLASSES[128:192] = 28 + np.arange(64) // 2
CLASSES[192:] = 60 + np.arange(64) // 16


def windows_of(text: bytes) -> np.ndarray:
    """Rows of 256 byte classes that cover the text, the last one filled up."""
    rows = max(1, -(-len(text) // WINDOW))
    out = np.zeros(rows * WINDOW, np.int64)
    out[: len(text)] = CLASSES[np.frombuffer(text, np.uint8)]
    return out.reshape(rows, WINDOW)


class ByteNetwork:
    """Weights by filter width, output layer, and the languages it tells apart."""

    def __init__(self, languages: list[str], seed: int = 7):
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.filters = [rng.normal(0, 0.3, (w, 64, FILTERS)).astype(np.float32) for w in WIDTHS]
        self.out = rng.normal(0, 0.1, (FILTERS * len(WIDTHS) + 1, len(languages))).astype(np.float32)

    def answers(self, rows: np.ndarray) -> Iterator[np.ndarray]:
        """For each width, every filter's answer at every place of every row."""
        pairs = rows[:, :-1] * 64 + rows[:, 1:]
        for weights in self.filters:
            width, places = len(weights), rows.shape[1] - len(weights) + 1
            total = None
            for k in range(0, width, 2):
                if k + 1 < width:
                    table = (weights[k][:, None] + weights[k + 1][None]).reshape(-1, FILTERS)
                    part = table[pairs[:, k : k + places]]
                else:
                    part = weights[k][rows[:, k : k + places]]
                total = part if total is None else np.add(total, part, out=total)
            yield total

    def log_probabilities(self, rows: np.ndarray) -> np.ndarray:
        best = np.hstack([a.max(axis=1) for a in self.answers(rows)])
        return self._softmax(np.maximum(best, 0))

    def _softmax(self, features: np.ndarray) -> np.ndarray:
        scores = features @ self.out[:-1] + self.out[-1]
        scores -= scores.max(axis=1, keepdims=True)
        return scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))

    def train(self, rows: np.ndarray, target: np.ndarray, seed: int = 8) -> None:
        """Adam on the cross-entropy; a filter learns at its highest answer."""
        rng = np.random.default_rng(seed)
        weights = [*self.filters, self.out]
        mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
        for step in range(1, STEPS + 1):
            own = rng.integers(0, len(rows), BATCH)
            x = rows[own]
            places, tops = zip(*((a.argmax(axis=1), a.max(axis=1)) for a in self.answers(x)))
            raw = np.hstack(tops)
            features = np.maximum(raw, 0)
            error = np.exp(self._softmax(features))
            error[np.arange(BATCH), target[own]] -= 1
            error /= BATCH
            back = (error @ self.out[:-1].T) * (raw > 0)
            slopes = []
            for i, (filters, place) in enumerate(zip(self.filters, places)):
                slope, part = np.zeros_like(filters), back[:, i * FILTERS : (i + 1) * FILTERS]
                for k in range(len(filters)):
                    seen = np.take_along_axis(x, place + k, axis=1)
                    np.add.at(slope[k], (seen, np.arange(FILTERS)[None]), part)
                slopes.append(slope)
            slopes.append(np.vstack([features.T @ error, error.sum(axis=0)]))
            for w, m, s, slope in zip(weights, mean, square, slopes):
                m += 0.1 * (slope - m)
                s += 0.001 * (slope**2 - s)
                w -= RATE * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)

    def predict(self, texts: list[str]) -> list[tuple[str, float]]:
        """(language, probability) of each text, from all its windows."""
        lettered = [i for i, t in enumerate(texts) if any(map(str.isalpha, t))]
        out = [(UNKNOWN, 0.0)] * len(texts)
        if not lettered or not self.languages:
            return out
        parts = [windows_of(texts[i].encode()) for i in lettered]
        rows = np.vstack(parts)
        scores = np.vstack([self.log_probabilities(rows[k : k + 256]) for k in range(0, len(rows), 256)])
        sizes = np.array([len(p) for p in parts])
        mean = np.add.reduceat(scores, np.cumsum(sizes) - sizes, axis=0) / sizes[:, None]
        chance = np.exp(mean)
        chance /= chance.sum(axis=1, keepdims=True)
        for i, p in zip(lettered, chance):
            out[i] = (self.languages[int(p.argmax())], float(p.max()))
        return out


def train_network(labelled: DataFrame) -> ByteNetwork:
    """A network for the languages in `labelled` (doc_id, text, lang), trained
    on at most SAMPLE_DOCUMENTS of them, chosen by a hash of doc_id."""
    usable = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("doc_id", "text", "lang")
    # Ids first: each task offers the driver that many rows.
    chosen = usable.select("doc_id").orderBy(F.xxhash64("doc_id")).limit(SAMPLE_DOCUMENTS).distinct()
    sample = usable.join(F.broadcast(chosen), "doc_id").collect()
    sample = sorted(r for r in sample if any(map(str.isalpha, r.text)))
    network = ByteNetwork(sorted({r.lang for r in sample}))
    if sample:
        parts = []
        for r in sample:
            rows = windows_of(r.text.encode())
            parts.append(rows[np.linspace(0, len(rows) - 1, min(SAMPLE_WINDOWS, len(rows))).astype(int)])
        target = np.repeat([network.languages.index(r.lang) for r in sample], [len(p) for p in parts])
        network.train(np.vstack(parts), target)
    return network


def identify_languages(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """doc_id, lang_pred and score of every document.  A null text, or one
    without a letter, is `und` with score 0; so is every text if the network
    was trained on nothing."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, 1 << 20):
            found = network.predict(texts_of(block))
            yield pa.record_batch(
                [block["doc_id"], pa.array([f[0] for f in found]), pa.array([f[1] for f in found])],
                ["doc_id", "lang_pred", "score"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return id_and_text(docs).mapInArrow(run, f"doc_id {kind}, lang_pred string, score double")


def held_out(folds: int, fold: int):
    """Whether a document's doc_id falls into the fold that nothing is learnt from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold, F.lit(False))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The predicted language of every document; one of four folds is held out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    network = train_network(docs.where(~held_out(4, 2)))
    found = identify_languages(docs, network)
    return found.select("doc_id", held_out(4, 2).alias("held_out"), "lang_pred", "score")
