"""Windows hold every token once and are full; encoding equals the library's."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest

from farebox.llm.chunk_encoder import ChunkEncoder, tokenizer_path
from farebox.llm.packing import StepDealer, TierPool, pack_documents, piece_checksums

ODD_TEXTS = [
    "", "\n", " ", "one", " lead", "trail ", "a  b\n\n c \n d", "tab\tin side", "x<|endoftext|> y",
    "a\x1cb \x1c c", "café naïve 你好 \U0001f600!", "it's we'll don't 123 4,5", "a\n b\n",
    "word " * 3000, "y" * 5000, "z nbsp   em",
]


@pytest.fixture(scope="module")
def encoder():
    import os

    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return ChunkEncoder(tokenizer_path("byte_bpe_50k.json"))


def test_chunks_give_the_library_ids(encoder):
    for _ in range(2):  # from the library, then from stored pieces
        for text, ids in zip(ODD_TEXTS, encoder.encode(ODD_TEXTS)):
            assert encoder.tokenizer.encode(text, add_special_tokens=False).ids == ids.tolist()


def test_a_full_store_keeps_the_words_met_first(tokenizers_folder):
    small = ChunkEncoder(tokenizer_path("byte_bpe_50k.json"), stored=100)
    small.encode(["the first common words"])
    for i in range(20):
        texts = [f"the first common words and {' '.join(f'n{i}x{k}' for k in range(40))}"]
        assert small.tokenizer.encode(texts[0], add_special_tokens=False).ids == small.encode(texts)[0].tolist()
        assert len(small.pieces) <= 100 + 45
        assert {"first", "common", "words"} <= small.pieces.keys()
        small.encode([])
        assert {"first", "common", "words"} <= small.pieces.keys()


def test_every_token_lies_in_one_piece(encoder, documents):
    texts = [*ODD_TEXTS, None] * 4
    docs = documents(list(enumerate(texts)))
    rows = pack_documents(docs, tokenizer_path("byte_bpe_50k.json")).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
    for doc_id, text in enumerate(texts):
        pieces = sorted(by_doc[doc_id], key=lambda r: r.start)
        ids = np.frombuffer(b"".join(r.ids for r in pieces), "<u4").tolist()
        assert ids == [*encoder.tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert {r.doc_tokens for r in pieces} == {len(ids)}
        assert all(a.start + a.length == b.start for a, b in zip(pieces, pieces[1:]))
    unfilled = 0
    for pieces in by_sequence.values():
        pieces.sort(key=lambda r: r.offset)
        assert pieces[0].offset == 0
        assert all(a.offset + a.length == b.offset for a, b in zip(pieces, pieces[1:]))
        unfilled += sum(r.length for r in pieces) != pieces[0].tier
    assert unfilled <= 3  # one for each task


def test_empty_table_and_checksums(documents, tokenizers_folder):
    got = piece_checksums(pack_documents(documents([]), tokenizer_path("byte_bpe_50k.json")))
    assert got.columns[:4] == ["doc_id", "start", "length", "ids_crc32"]
    assert got.count() == 0


def test_gaps_are_filled_from_shorter_tiers():
    pool = TierPool((4, 8, 16))
    for doc, length in (("a", 12), ("b", 3), ("c", 2), ("d", 7)):
        pool.add(doc, 0, length)
    (size, pieces), *rest = pool.windows(last=True)
    assert size == 16 and pieces[0] == ("a", 0, 12) and sum(p[2] for p in pieces) == 16
    assert sum(p[2] for _, ps in rest for p in ps) == 8


def test_steps_have_equal_tokens():
    dealer, dealt = StepDealer(32), []
    for _ in range(5):  # windows come a few at a time
        for _ in range(3):
            dealer.add(8, [("d", 0, 8)])
        dealer.add(4, [("e", 0, 2), ("f", 0, 2)])
        dealt += dealer.dealt()
    dealt += dealer.dealt(last=True)
    steps = Counter((size, step) for size, step, _ in dealt)
    assert sorted(steps.values()) == [3, 4, 4, 4, 5]
    assert len({step for _, step in steps}) == 5


def test_costly_windows_are_spread():
    dealer = StepDealer(16)
    for pieces in [[("a", 0, 8)]] * 2 + [[("b", 0, 4), ("c", 0, 4)]] * 2:
        dealer.add(8, pieces)
    cost = Counter()
    for _, step, pieces in dealer.dealt():
        cost[step] += sum(p[2] ** 2 for p in pieces)
    assert cost == {0: 96, 1: 96}


def test_only_last_steps_are_smaller(documents, tokenizers_folder):
    docs = documents([(i, "word and " * (40 * (i % 40))) for i in range(400)], partitions=1)
    rows = pack_documents(docs, tokenizer_path("byte_bpe_50k.json"), step_tokens=8192).collect()
    tokens = defaultdict(Counter)
    for r in rows:
        tokens[r.tier][r.step] += r.length
    for steps in tokens.values():
        assert all(steps[s] == 8192 for s in sorted(steps)[:-1])
    assert len(tokens[1024]) > 10
