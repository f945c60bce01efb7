"""Encode whole texts with a byte-level BPE file of the tokenizers library.

Text repeats its words, so each task hands only words it has not met before to
the library and puts a text's ids together from the stored pieces.  The pieces
are cut where the vocabulary's split pattern always cuts: before a single
space, and around a single line break, that has a visible character on both
sides.  A text with any other white space goes to the library as a whole.
"""

from __future__ import annotations

import os
from collections.abc import Iterable
from itertools import islice

import numpy as np

#: Stored pieces per process; about 200 bytes each.  Of a full store the half
#: learned first stays, since common words are met early.
STORED_PIECES = 1_500_000


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The file `name` in `folder`, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class ChunkEncoder:
    """Ids of whole texts, equal to ``encode(text, add_special_tokens=False)``."""

    def __init__(self, path: str, stored: int = STORED_PIECES):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task per core
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.starts = np.zeros(max(vocabulary.values()) + 1, bool)  # ids that begin a piece
        self.starts[[i for t, i in vocabulary.items() if t[:1] == "\u0120" or t == "\u010a"]] = True
        self.stored = stored
        self.pieces: dict[str, bytes | None] = {}

    def _library(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, self.dtype).tobytes() for x in found]

    def _learn(self, new: Iterable[str]) -> None:
        plain = []
        for piece in new:
            body = piece[1:] if piece[:1] == "\n" else piece
            if not body or body[0].isspace() or body[-1].isspace():
                self.pieces[piece] = None
            else:
                plain.append(piece)
        # Many pieces make one call: each begins with its only space or line
        # break, so the ids show where the next piece starts.
        size = self.dtype.itemsize
        groups = [plain[i : i + 500] for i in range(0, len(plain), 500)]
        joined = self._library(["".join(p if p[0] == "\n" else " " + p for p in g) for g in groups])
        for group, ids in zip(groups, joined):
            at = np.flatnonzero(self.starts[np.frombuffer(ids, self.dtype)]) * size
            if len(at) == len(group):
                ends = [*at[1:].tolist(), len(ids)]
                self.pieces.update(zip(group, [ids[i:j] for i, j in zip(at.tolist(), ends)]))
            else:
                self.pieces.update(
                    zip(group, self._library([p if p[0] == "\n" else " " + p for p in group]))
                )

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        # A line break before the text makes its first word an ordinary piece;
        # the break's own id is taken off again.
        cut = [("\n" + t).replace("\n", " \n").split(" ")[1:] for t in texts]
        if len(self.pieces) > self.stored:
            self.pieces = dict(islice(self.pieces.items(), self.stored // 2))
        new = set().union(*cut).difference(self.pieces)
        if new:
            self._learn(new)
        get, size = self.pieces.__getitem__, self.dtype.itemsize
        out: list = []
        whole: list[int] = []
        for i, words in enumerate(cut):
            try:
                out.append(b"".join(map(get, words))[size:])
            except TypeError:  # a piece that cannot be encoded by itself
                out.append(b"")
                whole.append(i)
        for i, ids in zip(whole, self._library([texts[i] for i in whole])):
            out[i] = ids
        return [np.frombuffer(x, self.dtype) for x in out]


_LOADED: dict[str, ChunkEncoder] = {}


def encoder_of(path: str, stored: int = STORED_PIECES) -> ChunkEncoder:
    """This process's encoder for a file; a worker keeps it from task to task."""
    if path not in _LOADED:
        _LOADED[path] = ChunkEncoder(path)
    _LOADED[path].stored = stored
    return _LOADED[path]
