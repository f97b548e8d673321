"""Byte-pair encoding and decoding with bounded lookahead and constant memory.

A byte-pair encoder merges the best-ranked pair of neighbouring symbols first,
which seems to need the whole word before its first token is known. It does
not: what happens to the right can only change a token through a chain of
merges that compete for a symbol, each better ranked than the one it prevents.
:func:`sufficient_lookahead` computes from the merge list how far such chains
reach. The :class:`Transducer` keeps that many symbols and hands out every
token as soon as it is stable, however long the word grows.

Decoding is a state machine as well: :class:`Decoder` turns ids into text as
they come and holds back nothing but the bytes of an unfinished character.

Tokenizer files are in the JSON format of the ``tokenizers`` library, for BPE
with an end-of-word mark over lower-cased NFC text whose white space is
dropped. Ids and decoded text equal that library's; special strings inside a
text become their own ids, as is its default.

Null texts encode like empty ones: no ids, and an empty string comes back.
"""

from __future__ import annotations

import codecs
import hashlib
import json
import re
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import islice
from struct import pack

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from fillmark.functions.shipping import ship_by_value
from fillmark.llm.mapping import add_text_columns

ship_by_value(__name__)

#: Words whose tokens a task remembers; others are encoded each time. About 250 bytes each.
REMEMBERED_WORDS = 200_000
#: The same for space-separated pieces of text. They are quickly put together from known words, so fewer are worth their memory.
REMEMBERED_PIECES = 50_000
#: Tokens of a text that are decoded in one go.
DECODED_AT_ONCE = 10_000

RESULT = T.StructType([T.StructField("n_tokens", T.LongType()), T.StructField("ids_sha256", T.StringType()),
                       T.StructField("decoded_sha256", T.StringType())])

Ranks = dict[tuple[str, str], int]


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


def merge_symbols(symbols: list[str], ranks: Ranks) -> list[str]:
    """Merge neighbours, the best-ranked pair first and the leftmost of equals, until no pair is in ``ranks``."""
    symbols = list(symbols)
    never = len(ranks)
    found = [ranks.get(pair, never) for pair in zip(symbols, symbols[1:])]
    while found and (best := min(found)) < never:
        i = found.index(best)
        symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
        del found[i]
        if i < len(found):
            found[i] = ranks.get((symbols[i], symbols[i + 1]), never)
        if i:
            found[i - 1] = ranks.get((symbols[i - 1], symbols[i]), never)
    return symbols


def sufficient_lookahead(ranks: Ranks, length=len) -> int:
    """How many symbols past the end of a token can still change it.

    Only a merge across a token's right edge can undo the token. Such a merge of
    ``left`` and ``right`` needs ``right`` to exist by then, which in turn only a
    better-ranked merge across the right edge of ``right`` can prevent. Its left
    partner is ``right`` itself or a part that ``right`` ends with when it is
    built. Going through the merges from the best rank on, the reach of each is
    therefore known from those before it. ``length`` counts the symbols of a token.
    """
    parts = {left + right: right for left, right in ranks}
    reach: dict[str, int] = {}  # of all merges so far, by their left partner
    for left, right in sorted(ranks, key=ranks.get):
        furthest, end = 0, right
        while end is not None:
            furthest = max(furthest, reach.get(end, 0))
            end = parts.get(end)
        reach[left] = max(reach.get(left, 0), length(right) + furthest)
    return max(reach.values(), default=0)


class Transducer:
    """Reads the symbols of one word after another and yields their tokens once nothing can change them."""

    def __init__(self, ranks: Ranks, length=len):
        self.ranks = ranks
        self.length = length
        self.lookahead = sufficient_lookahead(ranks, length)
        longest = max((length(left + right) for left, right in ranks), default=1)
        #: Symbols held at most. A full window always has a stable token at its beginning.
        self.window = 2 * (self.lookahead + longest)

    def tokens(self, symbols: Iterable[str]) -> Iterator[str]:
        symbols = iter(symbols)
        held = list(islice(symbols, self.window))
        while len(held) == self.window:
            stable = 0
            for token in merge_symbols(held, self.ranks):
                end = stable + self.length(token)
                if end + self.lookahead > len(held):
                    break
                yield token
                stable = end
            held = held[stable:] + list(islice(symbols, stable))
        yield from merge_symbols(held, self.ranks)


class Tokenizer:
    """A BPE vocabulary with its text rules, read from the text of its JSON file."""

    def __init__(self, source: str):
        spec = json.loads(source)
        model = spec["model"]
        self.end = model["end_of_word_suffix"]
        self.ids: dict[str, int] = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.names = {i: t for t, i in [*self.ids.items(), *self.special.items()]}
        pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        self.transducer = Transducer({(a, b): i for i, (a, b) in enumerate(pairs)}, self._length)
        self.words = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.special_split = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.symbols = byte_symbols()

    def _length(self, token: str) -> int:
        return len(token.removesuffix(self.end))

    def word_ids(self, word: str) -> list[int]:
        """The ids of one word, read byte by byte; its last symbol carries the end-of-word mark."""
        symbols = [self.symbols[b] for b in word.encode()]
        symbols[-1] += self.end
        return [self.ids[t] for t in self.transducer.tokens(symbols)]

    def pieces(self, text: str) -> Iterator[str | int]:
        """A text as normalised pieces without white space, each encoded on its own, and ids of special strings."""
        for k, part in enumerate(self.special_split.split(text) if self.special_split else [text]):
            if k % 2:
                yield self.special[part]
            else:  # "Σ" first: str.lower() would choose its form by the letters around it
                low = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                yield from _split_at_spaces(low)

    def piece_ids(self, piece: str | int) -> list[int]:
        if isinstance(piece, int):
            return [piece]
        return [i for word in self.words.findall(piece) for i in self.word_ids(word)]

    def encode(self, text: str | None) -> list[int]:
        return [i for piece in self.pieces(text or "") for i in self.piece_ids(piece)]


def _split_at_spaces(text: str) -> list[str]:
    # str.split() also takes the separators U+001C to U+001F for white space, which Unicode does not.
    if regex.search("[\x1c-\x1f]", text):
        return [x for x in regex.split(r"\p{White_Space}+", text) if x]
    return text.split()


class Decoder:
    """Turns token ids into text as they arrive.

    Tokenizers without decoding rules spell tokens out, with blanks between
    them; that is what ``plain=False`` does. ``plain=True`` restores readable text:
    the symbols become bytes again and end-of-word marks become blanks.
    """

    def __init__(self, tokenizer: Tokenizer, plain: bool = False):
        self.tokenizer, self.plain = tokenizer, plain
        self.state = codecs.getincrementaldecoder("utf-8")(errors="replace")
        self.begun = False

    def _token_bytes(self, token: int) -> bytes:
        name, end = self.tokenizer.names[token], self.tokenizer.end
        if name in self.tokenizer.special:
            return name.encode()
        return bytes(map(self.tokenizer.symbols.index, name.removesuffix(end))) + b" " * name.endswith(end)

    def feed(self, ids: Iterable[int]) -> str:
        """The text that these ids complete."""
        if self.plain:
            return self.state.decode(b"".join(map(self._token_bytes, ids)))
        names = [""] * self.begun + [self.tokenizer.names[i] for i in ids]
        self.begun = bool(names)
        return " ".join(names)

    def finish(self) -> str:
        """What an unfinished character at the end leaves."""
        return self.state.decode(b"", final=True)


def _pack(ids: list[int]) -> bytes:
    return pack(f"<{len(ids)}I", *ids)


def _digests(source: str):
    tokenizer = Tokenizer(source)
    # Remembered as bytes, which take a fraction of the memory of lists.
    word_code = lru_cache(REMEMBERED_WORDS)(lambda word: _pack(tokenizer.word_ids(word)))

    def piece_code(piece: str | int) -> bytes:
        if isinstance(piece, int) or len(piece) >= 100:
            return _pack(tokenizer.piece_ids(piece))
        return b"".join(map(word_code, tokenizer.words.findall(piece)))

    remembered = lru_cache(REMEMBERED_PIECES)(piece_code)

    def digest(column: pa.Array) -> list[list]:
        counts, ids_digests, text_digests = [], [], []
        for text in column:
            pieces = list(tokenizer.pieces(text.as_py() or ""))
            longest = max((len(p) for p in pieces if isinstance(p, str)), default=0)
            ids = b"".join(map(remembered if longest < 100 else piece_code, pieces))
            tokens, decoder, decoded = np.frombuffer(ids, "<u4"), Decoder(tokenizer), hashlib.sha256()
            for i in range(0, len(tokens), DECODED_AT_ONCE):
                decoded.update(decoder.feed(tokens[i : i + DECODED_AT_ONCE].tolist()).encode())
            decoded.update(decoder.finish().encode())
            counts.append(len(tokens))
            ids_digests.append(hashlib.sha256(ids).hexdigest())
            text_digests.append(decoded.hexdigest())
        return [pa.array(counts, pa.int64()), pa.array(ids_digests, pa.string()), pa.array(text_digests, pa.string())]

    return digest


def encode_and_decode(docs: DataFrame, source: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every text, decode it again, and return per document the token count and digests of both results.

    ``source`` is the text of the tokenizer's JSON file. ``ids_sha256`` is taken
    over the ids as little-endian unsigned 32-bit integers, ``decoded_sha256``
    over the decoded text in UTF-8.
    """
    sent = docs.sparkSession.sparkContext.broadcast(source)  # a few megabytes, whatever the corpus
    return add_text_columns(docs.select(doc_id, text), text, RESULT, lambda: _digests(sent.value))


def token_arrays(docs: DataFrame, source: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document its id and ``ids``, the token ids of its whole text."""
    sent = docs.sparkSession.sparkContext.broadcast(source)

    def prepare():
        tokenizer = Tokenizer(sent.value)
        return lambda column: [pa.array([tokenizer.encode(t) for t in column.to_pylist()], pa.list_(pa.int32()))]

    added = T.StructType([T.StructField("ids", T.ArrayType(T.IntegerType()))])
    return add_text_columns(docs.select(doc_id, text), text, added, prepare)
