"""Segment-tree encoding equals the tokenizers library, letter by letter."""

from __future__ import annotations

import random
import time

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from farebox.llm.bpe import WordBpe, encode_and_decode
from farebox.llm.chunk_encoder import tokenizer_path


@pytest.fixture(scope="module")
def both():
    import os

    from tokenizers import Tokenizer

    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    path = tokenizer_path("word_bpe_49k.json")
    return WordBpe(path), Tokenizer.from_file(path)


def same(both, text):
    bpe, library = both
    expected = library.encode(text, add_special_tokens=False).ids
    ids = bpe.encode([text])[0]
    assert ids.tolist() == expected, ascii(text[:80])
    assert bpe.decode(ids) == library.decode(expected, skip_special_tokens=False)


def test_odd_texts(both):
    for text in [
        "", " ", "The THE the", "it's we'LL 'S", "a<|endoftext|>b <|startoftext|>", "x" * 3000,
        "abcabc" * 700, "ΟΔΟΣ İstanbul", "é ́x", "a\x1cb\x85c",
        "12.5% \U0001f600\U0001f600 你好", "naïve café",
    ]:
        same(both, text)


def test_very_long_words(both):
    """Words of random letters, alone and beside so many that they merge in step."""
    rng = random.Random(4)
    long = ["".join(rng.choices("etaoinshr", k=n)) for n in (40_000, 1_000, *[600] * 40)]
    started = time.perf_counter()
    same(both, long[0])
    assert time.perf_counter() - started < 8  # a step that reads the whole word takes minutes
    same(both, " ".join(long))


def test_every_letter(both):
    """Characters of the first two planes, a block at a time (surrogates are no text)."""
    for start in range(0, 0x20000, 0x100):
        if not 0xD800 <= start < 0xE000:
            same(both, "".join(f"a{chr(c)}b " for c in range(start, start + 0x100)))


@settings(max_examples=150, deadline=None)
@given(text=st.text())
def test_any_text(both, text):
    same(both, text)


def test_documents(both, documents):
    rows = [(1, "The cat's"), (1, "The cat's"), (2, None), (3, ""), (None, "end")]
    got = encode_and_decode(documents(rows), tokenizer_path("word_bpe_49k.json")).collect()
    assert sorted((r.doc_id or 0, r.n_tokens) for r in got) == [(0, 1), (1, 3), (1, 3), (2, 0), (3, 0)]
    assert {np.frombuffer(r.ids, "<u4").size == r.n_tokens for r in got} == {True}
    assert {r.decoded for r in got if r.doc_id == 1} == {"the</w> cat</w> 's</w>"}
    assert encode_and_decode(documents([]), tokenizer_path("word_bpe_49k.json")).count() == 0
