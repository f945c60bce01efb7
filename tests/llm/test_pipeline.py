"""The stages together: junk and copies go, secrets and repeats are cut out."""

from __future__ import annotations

import numpy as np

import corpus_pipeline
from farebox.llm.chunk_encoder import encoder_of, tokenizer_path
from test_quality_rules import sentence


def test_stages_take_effect(spark, documents, tokenizers_folder, tmp_path):
    passage = sentence(900, 60)
    rows = [(i, sentence(i), "en") for i in range(20)]
    rows += [
        (30, sentence(3) + " end", "en"),  # a near copy of 3
        (31, "again and again " * 50, "en"),
        (32, f"{sentence(32)} {passage}", "en"),
        (33, f"{sentence(33)} {passage} password=made-up-1234 {sentence(34)}", "en"),
        (34, None, None),
    ]
    documents(rows).write.parquet(f"{tmp_path}/documents.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in pieces} == {*range(20), 32, 33}
    own = sorted((r for r in pieces if r.doc_id == 33), key=lambda r: r.start)
    ids = np.frombuffer(b"".join(r.ids for r in own), "<u4")[:-1]
    text = encoder_of(tokenizer_path("byte_bpe_50k.json")).tokenizer.decode(ids.tolist())
    assert "[secret]" in text and "made-up-1234" not in text
    assert passage[50:-50] not in text and sentence(34)[10:60] in text


def test_no_documents(spark, documents, tokenizers_folder, tmp_path):
    documents([]).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
