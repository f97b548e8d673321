"""Encode texts with a tokenizer library, each distinct space-separated piece once per task.

Subword tokenizers never merge across the blank before a word, so a text's
tokens are those of its pieces in order. Most pieces of a corpus are common
words; remembering their tokens saves nearly all calls of the library. Texts
where a blank meets other white space, or that hold a special string, are left to
the library whole.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import regex

from fillmark.functions.shipping import ship_by_value
from fillmark.llm.textblocks import TextBlock

ship_by_value(__name__)

#: Pieces that a task remembers.
REMEMBERED_PIECES = 200_000
_LONGEST = 100


class PieceEncoder:
    """``encode_all`` gives the tokens of each of many strings, in whatever form the caller wants to join.

    ``joined`` are the characters that a piece keeps of the blank before it: the
    blank itself, or nothing where the library adds a blank to every text. A text
    in which ``whole`` is found is not cut.
    """

    def __init__(self, encode_all: Callable[[list[str]], list], joined: str, whole: str):
        self.encode_all = encode_all
        self.joined = joined
        self.whole = regex.compile(whole)
        self.known: dict[str, object] = {}

    def _pieces(self, text: str) -> list[str]:
        if self.whole.search(text):
            return [text]
        first, *rest = text.split(" ")
        return [first, *(self.joined + x for x in rest)] if self.joined else [first, *rest]

    def __call__(self, texts: Iterable[str | None]) -> list[list]:
        """Per text the results of its pieces."""
        cut = [self._pieces(t or "") for t in texts]
        new = list({p for pieces in cut for p in pieces if p not in self.known})
        fresh = dict(zip(new, self.encode_all(new), strict=True))
        for piece in new:
            if len(self.known) == REMEMBERED_PIECES:
                break
            if len(piece) <= _LONGEST:
                self.known[piece] = fresh[piece]
        known = self.known
        return [[known[p] if p in known else fresh[p] for p in pieces] for pieces in cut]


def uncut_marks(block: TextBlock) -> np.ndarray:
    """Marks bytes at which white space meets white space or a special string may begin, and all rarer white space."""
    data = np.append(block.data, np.zeros(2, np.uint8))
    a, b, c = data[:-2], data[1:-1], data[2:]
    space = (a == 32) | ((a >= 9) & (a <= 13))
    marked = (a >= 28) & (a <= 31)
    marked[:-1] |= space[:-1] & space[1:]
    marked |= (a == ord("<")) & (b == ord("|"))
    if (a >= 0xC2).any():
        marked |= (a == 0xC2) & ((b == 0x85) | (b == 0xA0))
        general = (b == 0x80) & ((c <= 0x8A) | (c == 0xA8) | (c == 0xA9) | (c == 0xAF))
        marked |= (a == 0xE2) & (general | ((b == 0x81) & (c == 0x9F)))
        marked |= ((a == 0xE1) & (b == 0x9A)) | ((a == 0xE3) & (b == 0x80) & (c == 0x80))
    return marked


class HashedPieces:
    """The ids of whole blocks of texts, looked up by the hashes of their pieces in a few array passes.

    ``encode_all`` gives the ids of each of many new pieces as bytes, in integers of the numpy type
    ``kind``. A piece keeps the blank before it. Texts in which ``uncut`` marks a byte are one piece each.
    """

    def __init__(self, encode_all: Callable[[list[str]], list[bytes]], kind: str, uncut: Callable[[TextBlock], np.ndarray] = uncut_marks):
        self.encode_all = encode_all
        self.uncut = uncut
        self.hashes = np.zeros(0, np.uint64)
        self.first = self.length = np.zeros(0, np.int64)
        self.ids = np.zeros(0, kind)

    def _learn(self, hashes: np.ndarray, pieces: list[str]) -> None:
        encoded = self.encode_all(pieces)
        length = np.array([len(x) for x in encoded], np.int64) // self.ids.itemsize
        first = len(self.ids) + np.cumsum(length) - length
        self.ids = np.concatenate([self.ids, np.frombuffer(b"".join(encoded), self.ids.dtype)])
        hashes = np.concatenate([self.hashes, hashes])
        order = np.argsort(hashes, kind="stable")
        self.hashes = hashes[order]
        self.first, self.length = np.concatenate([self.first, first])[order], np.concatenate([self.length, length])[order]

    def __call__(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the block's texts, and how many each text has."""
        begins = block.data == 32
        for text in np.flatnonzero(block.count_per_text(self.uncut(block))):
            begins[block.starts[text] : block.starts[text + 1]] = False
        begins[block.starts[:-1][np.diff(block.starts) > 0]] = True
        starts = np.flatnonzero(begins)
        ends = np.append(starts[1:], len(block.data))[: len(starts)]
        hashes = block.span_hashes(starts, ends)
        at = np.searchsorted(self.hashes, hashes)
        new = np.ones(len(hashes), bool)
        inside = at < len(self.hashes)
        new[inside] = self.hashes[at[inside]] != hashes[inside]
        if new.any():
            fresh, sample = np.unique(hashes[new], return_index=True)
            text = block.data.tobytes()
            spans = zip(starts[new][sample].tolist(), ends[new][sample].tolist())
            self._learn(fresh, [text[a:b].decode() for a, b in spans])
            at = np.searchsorted(self.hashes, hashes)
        length = self.length[at]
        before = np.concatenate([[0], np.cumsum(length)])
        ids = self.ids[np.arange(before[-1]) + np.repeat(self.first[at] - before[:-1], length)]
        return ids, np.diff(before[np.searchsorted(starts, block.starts)])
