"""Small tables for the tests of the corpus jobs."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import types as T

DOCUMENTS = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("n_chars", T.LongType()),
    ]
)


@pytest.fixture
def documents(spark):
    """Make a documents table of (doc_id, text) or (doc_id, text, lang) rows,
    with columns beside them whose names operators use for their results."""

    def make(rows, partitions: int = 3):
        full = [(r[0], r[1], r[2] if len(r) > 2 else None, None, len(r[1] or "")) for r in rows]
        df = spark.createDataFrame(full, DOCUMENTS).repartition(partitions)
        return df.selectExpr("*", "1 AS start", "'x' AS score", "2 AS kept", "3 AS n_words", "4 AS hash")

    return make


@pytest.fixture
def tokenizers_folder() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder
