"""Token files give back every id, in doc_id order."""

from __future__ import annotations

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from farebox.llm.chunk_encoder import encoder_of, tokenizer_path
from farebox.llm.token_files import pack_ranks, read_token_files, unpack_ranks, write_token_files


@given(st.lists(st.one_of(st.integers(0, 300), st.integers(0, 2**32 - 1))))
def test_numbers_survive_packing(numbers):
    control, data = pack_ranks(np.array(numbers, np.uint32))
    assert len(control) == -(-len(numbers) // 4)
    assert unpack_ranks(control, data, len(numbers)).tolist() == numbers


def test_files_return_the_ids(spark, documents, tokenizers_folder, tmp_path):
    rows = [(7, "seven of the"), (3, None), (3, "the the the"), (None, "no id"), (1, ""), (9, "x y " * 4000)]
    path = tokenizer_path("byte_bpe_50k.json")
    write_token_files(documents(rows), f"{tmp_path}/out", path)
    got = read_token_files(spark, f"{tmp_path}/out").orderBy("start").collect()
    assert [r.doc_id for r in got] == [None, 1, 3, 3, 7, 9]
    library, before = encoder_of(path).tokenizer, 0
    ids = {}
    for r in got:
        assert r.start == before
        before += r.n_tokens
        ids.setdefault(r.doc_id, []).append(np.frombuffer(r.ids, "<u4").tolist())
    for doc_id, text in rows:
        assert [*library.encode(text or "", add_special_tokens=False).ids, 0] in ids[doc_id]


def test_empty_table(spark, documents, tokenizers_folder, tmp_path):
    write_token_files(documents([]), f"{tmp_path}/out", tokenizer_path("byte_bpe_50k.json"))
    assert read_token_files(spark, f"{tmp_path}/out").count() == 0
