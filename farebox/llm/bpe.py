"""Byte-pair encoding with segment trees, for vocabularies with word ends.

The merges of a word are found with a segment tree over its adjacent pairs:
every leaf holds a pair's rank and position, every inner node the smaller of
its children, so the root is the leftmost pair of the lowest rank.  A merge
changes three leaves and the nodes above them.  The trees of many words of
about the same length are worked in step as numpy arrays; the last few, which
take the longest, are finished one by one.  Each task keeps the ids of the words
it has met.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.batches import id_and_text, text_blocks, texts_of
from farebox.llm.chunk_encoder import tokenizer_path

#: Words whose ids a process keeps; a full store is emptied.
STORED_WORDS = 1_000_000
#: White space as Unicode defines it (str.split also cuts at four separators).
SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
SEPARATORS = re.compile(r"[\x1c-\x1f]")
NO_PAIR = int(np.iinfo(np.int64).max)
#: With fewer words than this left, a numpy call costs more than plain steps.
FEW_WORDS = 24


def byte_symbols() -> list[str]:
    """The visible character that stands for each byte in vocabulary files:
    itself where it is printable Latin-1, else the next one from U+0100 on."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    other = iter(range(0x100, 0x200))
    return [chr(b) if b in shown else chr(next(other)) for b in range(256)]


class MergeTable:
    """Ranks and results of merges, looked up by pairs of ids."""

    def __init__(self, vocabulary: dict[str, int], merges: list):
        pairs = [m if isinstance(m, list) else m.split(" ") for m in merges]
        self.size = max(vocabulary.values()) + 1
        keys = np.array([vocabulary[a] * self.size + vocabulary[b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order.astype(np.int64)
        self.merged = np.array([vocabulary[a + b] for a, b in pairs], np.int64)[order]
        self.pairs = dict(zip(self.keys.tolist(), zip(self.ranks.tolist(), self.merged.tolist())))

    def find(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row in the table, and whether there is one; ids under 0 have none."""
        keys = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return at, (self.keys[at] == keys) & (left >= 0) & (right >= 0)

    def merge(self, symbols: np.ndarray) -> np.ndarray:
        """Merge each row of ids (padded with -1; the width a power of two)
        until no pair is left; the ids that remain, in order, padding between."""
        rows, width = symbols.shape
        ids = np.full((rows, width + 2), -1, np.int64)  # a free place at either end
        ids[:, 1:-1] = symbols
        after = np.tile(np.minimum(np.arange(width + 2) + 1, width + 1), (rows, 1))
        before = np.tile(np.maximum(np.arange(width + 2) - 1, 0), (rows, 1))

        def leaves(row: np.ndarray, at: np.ndarray) -> np.ndarray:
            found, known = self.find(ids[row, at], ids[row, after[row, at]])
            return np.where(known, self.ranks[found] * width + at - 1, NO_PAIR)

        tree = np.full((rows, 2 * width), NO_PAIR)
        every = np.repeat(np.arange(rows), width)
        tree[:, width:] = leaves(every, np.tile(np.arange(1, width + 1), rows)).reshape(rows, width)
        level = width
        while level > 1:
            pairs = tree[:, level : 2 * level].reshape(rows, -1, 2)
            level //= 2
            tree[:, level : 2 * level] = pairs.min(axis=2)

        row = np.flatnonzero(tree[:, 1] != NO_PAIR)
        while len(row) >= FEW_WORDS:
            at = tree[row, 1] % width + 1
            gone = after[row, at]
            ids[row, at] = self.merged[self.find(ids[row, at], ids[row, gone])[0]]
            ids[row, gone] = -1
            after[row, at] = after[row, gone]
            before[row, after[row, gone]] = at
            left = before[row, at]
            tree[row, width + gone - 1] = NO_PAIR
            tree[row, width + at - 1] = leaves(row, at)
            has = left > 0
            tree[row[has], width + left[has] - 1] = leaves(row[has], left[has])
            for leaf in (gone, at, np.where(has, left, at)):
                node = (width + leaf - 1) // 2
                while node[0]:
                    tree[row, node] = np.minimum(tree[row, 2 * node], tree[row, 2 * node + 1])
                    node = node // 2
            row = row[tree[row, 1] != NO_PAIR]
        for i in row.tolist():
            ids[i] = self._merge_one(ids[i].tolist(), after[i].tolist(), before[i].tolist(), tree[i].tolist())
        return ids[:, 1:-1]

    def _merge_one(self, ids: list[int], after: list[int], before: list[int], tree: list[int]) -> list[int]:
        """Finish one row: its ids, their neighbours and its tree."""
        width = len(tree) // 2
        while tree[1] != NO_PAIR:
            at = tree[1] % width + 1
            gone, left = after[at], before[at]
            ids[at] = self.pairs[ids[at] * self.size + ids[gone]][1]
            ids[gone] = -1
            after[at] = after[gone]
            before[after[gone]] = at
            for leaf in (gone, at, left) if left else (gone, at):
                one, two = ids[leaf], ids[after[leaf]]
                pair = self.pairs.get(one * self.size + two) if one >= 0 and two >= 0 else None
                node = width + leaf - 1
                tree[node] = pair[0] * width + leaf - 1 if pair else NO_PAIR
                while node > 1:
                    node //= 2
                    least = min(tree[2 * node], tree[2 * node + 1])
                    if tree[node] == least:
                        break  # nothing changes further up
                    tree[node] = least
        return ids


class WordBpe:
    """Encoder and decoder for a lower-casing vocabulary file with word ends."""

    def __init__(self, path: str, stored: int = STORED_WORDS):
        import regex
        from tokenizers import Regex, Tokenizer, pre_tokenizers

        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        vocabulary = content["model"]["vocab"]
        self.table = MergeTable(vocabulary, content["model"]["merges"])
        end = content["model"]["end_of_word_suffix"]
        symbols = byte_symbols()
        self.byte_ids = np.array([vocabulary[c] for c in symbols])
        self.last_ids = np.array([vocabulary[c + end] for c in symbols])
        self.special = {t["content"]: t["id"] for t in content["added_tokens"]}
        self.tokens = [""] * (max([*vocabulary.values(), *self.special.values()]) + 1)
        for token, i in {**vocabulary, **self.special}.items():
            self.tokens[i] = token
        steps = content["pre_tokenizer"]["pretokenizers"]
        pattern = steps[0]["pattern"]["Regex"]
        self.words = regex.compile(pattern)
        self.library = Tokenizer.from_file(path)
        self.splitter = pre_tokenizers.Split(Regex(pattern), "removed", invert=True)
        self.cut = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self.stored = stored
        self.known: dict[str, bytes] = {}

    def encode_words(self, words: list[bytes]) -> list[bytes]:
        """Ids (unsigned 32-bit) of words given as UTF-8."""
        out: list = [b""] * len(words)
        lengths = np.array([len(w) for w in words])
        widths = 1 << np.ceil(np.log2(np.maximum(lengths, 2))).astype(int)
        for width in np.unique(widths).tolist():
            own = np.flatnonzero(widths == width)
            for some in np.array_split(own, -(-len(own) * width // (1 << 19))):
                n = lengths[some]
                there = np.arange(width) < n[:, None]
                symbols = np.full((len(some), width), -1)
                letters = np.frombuffer(b"".join(words[i] for i in some.tolist()), np.uint8)
                symbols[there] = self.byte_ids[letters]
                symbols[np.arange(len(some)), n - 1] = self.last_ids[letters[np.cumsum(n) - 1]]
                ids = self.table.merge(symbols)
                left = ids >= 0
                ends = (np.cumsum(left.sum(axis=1)) * 4).tolist()
                joined = ids[left].astype("<u4").tobytes()
                for i, a, b in zip(some.tolist(), [0, *ends], ends):
                    out[i] = joined[a:b]
        return out

    def _split(self, text: str) -> list[str]:
        """The words and signs of a text without white space, in lower case."""
        if text.isascii():
            return self.words.findall(text.lower())
        if any(unicodedata.category(c) == "Cn" for c in text):
            # Newer than Python's Unicode tables: split as the vocabulary's library does.
            text = self.library.normalizer.normalize_str(text)
            return [word for word, _ in self.splitter.pre_tokenize_str(text)]
        # Each letter for itself: a final sigma stays an ordinary one.
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        return self.words.findall(text)

    def _learn(self, pieces: list[str]) -> None:
        """Pieces are texts without white space: words, signs, special tokens."""
        parts: list[list] = []
        new: dict[bytes, bytes] = {}
        for piece in pieces:
            own: list = []
            for text in self.cut.split(piece) if "<|" in piece else (piece,):
                if text in self.special:
                    own.append(np.uint32(self.special[text]).tobytes())
                    continue
                for word in self._split(text):
                    own.append(word := word.encode())
                    new[word] = b""
            parts.append(own)
        new.update(zip(new, self.encode_words(list(new))))
        for piece, own in zip(pieces, parts):
            self.known[piece] = b"".join([new.get(x, x) for x in own])

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        cut = [SPACE.split(t) if SEPARATORS.search(t) else t.split() for t in texts]
        if len(self.known) > self.stored:
            self.known.clear()
        new = set().union(*cut).difference(self.known)
        if new:
            self._learn(list(new))
        get = self.known.__getitem__
        return [np.frombuffer(b"".join(map(get, words)), "<u4") for words in cut]

    def decode(self, ids: np.ndarray) -> str:
        """The tokens with a space between them, special ones included."""
        return " ".join(map(self.tokens.__getitem__, ids.tolist()))


_LOADED: dict[str, WordBpe] = {}


def bpe_of(path: str) -> WordBpe:
    """This process's encoder for a file; a worker keeps it from task to task."""
    if path not in _LOADED:
        _LOADED[path] = WordBpe(path)
    return _LOADED[path]


def encode_and_decode(docs: DataFrame, tokenizer: str) -> DataFrame:
    """doc_id, n_tokens, ids (unsigned 32-bit little-endian) and decoded text.

    Reads doc_id and text.  A null text is an empty one, with no ids and an
    empty decoded text; repeated rows and ids stay; an empty table gives no rows.
    """

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = bpe_of(tokenizer)
        for block in text_blocks(batches):
            ids = bpe.encode(texts_of(block))
            yield pa.record_batch(
                [
                    block["doc_id"],
                    pa.array([len(x) for x in ids], pa.int64()),
                    pa.array([x.tobytes() for x in ids], pa.binary()),
                    pa.array([bpe.decode(x) for x in ids], pa.string()),
                ],
                ["doc_id", "n_tokens", "ids", "decoded"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return id_and_text(docs).mapInArrow(
        encode, f"doc_id {kind}, n_tokens bigint, ids binary, decoded string"
    )


def encoded_document_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count and digests of the ids and the decoded text of every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    coded = encode_and_decode(docs, tokenizer_path("word_bpe_49k.json"))
    return coded.select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"),
    )
