"""Which tokens of two tokenizers say the same, over a whole corpus.

Both tokenizers cut the same bytes. Where their tokens overlap they are coalesced
into a group: all tokens of both are sorted by their start, and a group ends where
the next start reaches the furthest end so far. Within a group, every token is paired
with those of the other side that it overlaps; pairs that end together are links.
Counted over the corpus, links tell which token of one vocabulary usually stands for
which of the other.

Neither tokenizer joins bytes across the blank before a word, so a task aligns each
distinct word once and puts texts together from their words.

The table of link counts is broadcast. It cannot outgrow the vocabularies: of two
tokens that end together, the shorter one is the end of the longer one, so there are
at most as many pairs as the tokens of both vocabularies have bytes (times the ids
that share their bytes).

Null and empty texts have no tokens here. Nor do texts that a tokenizer does not
render byte for byte. Repeated rows are all returned and counted.
"""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillmark.functions.shipping import ship_by_value
from fillmark.llm.bpe import byte_symbols
from fillmark.llm.pieces import HashedPieces, uncut_marks
from fillmark.llm.textblocks import TextBlock, text_blocks

ship_by_value(__name__)

#: Strings that B takes for special ones, or for a blank.
_SPECIAL = [b"<s>", b"</s>", b"<unk>", "▁".encode()]
#: Pieces that may be encoded together, as one text.
_WORD = re.compile(r" [^\s▁<]+(?:\n[^\s▁<]+)*")
_JOINED_WORDS = 100
#: Size of the results that a task remembers.
_REMEMBERED_BYTES = 1 << 26


def coalesce(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Align two ways to cut the same bytes, given as the ends of their tokens.

    Returns the group number of each token of either side, and the overlapping pairs
    as positions in either side.
    """
    a_starts, b_starts = np.append(0, a_ends[:-1]), np.append(0, b_ends[:-1])
    starts, ends = np.concatenate([a_starts, b_starts]), np.concatenate([a_ends, b_ends])
    order = np.lexsort((ends, starts))
    reached = np.maximum.accumulate(ends[order])
    group = np.zeros(len(order), np.int64)
    group[order[1:]] = np.cumsum(starts[order[1:]] >= reached[:-1])
    first = np.searchsorted(b_ends, a_starts, side="right")
    overlaps = np.searchsorted(b_starts, a_ends, side="left") - first
    a = np.repeat(np.arange(len(a_ends)), overlaps)
    b = np.arange(len(a)) + np.repeat(first - np.cumsum(overlaps) + overlaps, overlaps)
    return group[: len(a_ends)], group[len(a_ends) :], a, b


class Aligner:
    """Aligns texts between a byte-level tokenizer A (given a blank first) and a ``sentencepiece`` model B (which adds one).

    The results of known pieces lie one after another in arrays, a row for each piece.
    """

    def __init__(self, source: str, model: bytes):
        self.a = tokenizers.Tokenizer.from_str(source)
        self.a.encode_special_tokens = True
        self.a.no_truncation()
        self.a.no_padding()
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        value = {c: b for b, c in enumerate(byte_symbols())}
        self.a_bytes = [b""] * self.a.get_vocab_size()
        for token, i in self.a.get_vocab().items():
            self.a_bytes[i] = bytes(value[c] for c in token) if all(c in value for c in token) else token.encode()
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.joins = any("▁" in p.lstrip("▁") for p in pieces)
        self.forget()

    def forget(self) -> None:
        """Start again without known pieces."""
        self.pieces = HashedPieces(self.align_pieces, "<i8", self.uncut)
        self.counts = np.zeros((4, 0), np.int64)  # tokens of A, tokens of B, groups and links of each piece
        self.groups = pa.array([], pa.large_string())
        self.links = np.zeros(0, np.int64)

    def uncut(self, block: TextBlock) -> np.ndarray:
        """Marks texts that may not be cut at every blank: some tokenizer sees white space or a special string there."""
        if self.joins:
            return np.ones(len(block.data), bool)
        marked = uncut_marks(block)
        last = block.starts[1:] - 1
        ends = block.data[last]
        marked[last[(ends >= 9) & (ends <= 13)]] = False  # the blank after it belongs to the next text
        marked[last[ends == 32]] = True
        data = block.data.tobytes()
        for special in _SPECIAL:
            at = data.find(special)
            while at >= 0:
                marked[at] = True
                at = data.find(special, at + 1)
        return marked

    def encode(self, pieces: list[str]) -> tuple[list[int], list[int], list[int]]:
        """Ids of A, ids of B, and the numbers of the pieces that they stand for, in that order; pieces whose bytes differ are left out.

        A call of a library costs more than encoding a word, so words go to it many at a time.
        """
        words, others = [], []
        for i, piece in enumerate(pieces):
            (words if _WORD.fullmatch(piece) else others).append(i)
        parts = [words[i : i + _JOINED_WORDS] for i in range(0, len(words), _JOINED_WORDS)] + [[i] for i in others]
        a_ids, b_ids, kept = [], [], []
        while parts:
            texts, again = ["".join([pieces[i] for i in part]) for part in parts], []
            encoded = self.a.encode_batch_fast(texts, add_special_tokens=False)
            for part, text, a, b in zip(parts, texts, encoded, self.b.encode([t[1:] for t in texts], num_threads=1), strict=True):
                a = a.ids
                if b"".join([self.a_bytes[x] for x in a]) == b"".join([self.b_bytes[x] for x in b]) == text.encode():
                    a_ids += a
                    b_ids += b
                    kept += part
                elif len(part) > 1:
                    again += [[i] for i in part]
            parts = again
        return a_ids, b_ids, kept

    def align_pieces(self, pieces: list[str]) -> list[bytes]:
        """Add rows for new pieces, each with the blank before it, and return their row numbers. Where bytes differ, the groups are null."""
        a_ids, b_ids, kept = self.encode(pieces)
        counts, groups = np.zeros((4, len(pieces)), np.int64), pa.nulls(len(pieces) - len(kept), pa.large_string())
        if kept:
            a_ids, b_ids = np.array(a_ids), np.array(b_ids)
            # The pieces lie one after another, so no group or link reaches from one into the next.
            a_ends = np.cumsum(np.array([len(x) for x in self.a_bytes])[a_ids])
            b_ends = np.cumsum(np.array([len(x) for x in self.b_bytes])[b_ids])
            ends = np.cumsum([0, *(len(pieces[i].encode()) for i in kept)])
            a_group, b_group, a, b = coalesce(a_ends, b_ends)
            linked = a_ends[a] == b_ends[b]
            a, b = a[linked], b[linked]
            a_first, b_first = np.searchsorted(a_ends, ends, side="right"), np.searchsorted(b_ends, ends, side="right")
            group_first = np.append(a_group, a_group[-1] + 1)[a_first]
            firsts = [a_first, b_first, group_first, np.searchsorted(a, a_first)]
            counts[:, : len(kept)] = np.diff(firsts)
            by_group = [_join(pa.array(ids).cast(pa.large_string()), np.searchsorted(group, np.arange(group[-1] + 2)), ",")
                        for ids, group in ((a_ids, a_group), (b_ids, b_group))]
            groups = pa.concat_arrays([_join(pc.binary_join_element_wise(*by_group, pa.scalar("|", pa.large_string())), group_first, ";"), groups])
            self.links = np.concatenate([self.links, a_ids[a] * len(self.b_bytes) + b_ids[b]])
        row = np.empty(len(pieces), np.int64)
        row[kept + sorted(set(range(len(pieces))).difference(kept))] = np.arange(len(pieces)) + len(self.groups)
        self.counts, self.groups = np.concatenate([self.counts, counts], axis=1), pa.concat_arrays([self.groups, groups])
        data = row.tobytes()
        return [data[i : i + 8] for i in range(0, len(data), 8)]

    def __call__(self, block: TextBlock) -> list[np.ndarray | pa.Array]:
        """Of each text, which has a blank before it: tokens of A and of B, groups, the groups in text form, and links."""
        row, pieces = self.pieces(block)
        first = np.concatenate([[0], np.cumsum(pieces)])
        groups = _join(self.groups.take(pa.array(row)), first, ";")
        aligned = groups.is_valid().to_numpy(zero_copy_only=False)
        counts = self.counts[:, row] * np.repeat(aligned, pieces)
        n_links = counts[3]
        before = np.cumsum(n_links) - n_links
        links = self.links[np.arange(n_links.sum()) + np.repeat((np.cumsum(self.counts[3]) - self.counts[3])[row] - before, n_links)]
        n_a, n_b, n_groups, n_links = np.add.reduceat(counts, first[:-1], axis=1)
        ends = np.concatenate([[0], np.cumsum(n_links)]) * links.itemsize
        links = pa.Array.from_buffers(pa.large_binary(), len(block), [None, pa.py_buffer(ends), pa.py_buffer(links)])
        if self.groups.nbytes + self.links.nbytes > _REMEMBERED_BYTES:
            self.forget()
        return [n_a, n_b, n_groups, groups.cast(pa.string()), links.cast(pa.binary())]


def _join(strings: pa.Array, first: np.ndarray, separator: str) -> pa.Array:
    """Join the strings from each place in ``first`` to the next; null where one of them is null."""
    return pc.binary_join(pa.LargeListArray.from_arrays(pa.array(first, pa.int64()), strings), pa.scalar(separator, pa.large_string()))


def align_documents(docs: DataFrame, source: str, model: bytes, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document its id, ``n_a``, ``n_b``, ``n_groups``, ``groups`` and ``links``.

    ``source`` is the JSON text of a byte-level tokenizer A, ``model`` the content of a
    ``sentencepiece`` model file B. ``groups`` reads ``a1,a2|b1;a3|b2,b3``: ids of A and B by
    group; it is null without tokens. ``links`` has a 64-bit integer for each link, see :func:`count_links`.
    """
    sent = docs.sparkSession.sparkContext.broadcast((source, model))

    def align(batches):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        aligner = Aligner(*sent.value)
        blank, nothing = pa.scalar(" ", pa.large_string()), pa.scalar("", pa.large_string())
        for batch in batches:
            texts = pc.binary_join_element_wise(blank, pc.fill_null(batch.column(1).cast(pa.large_string()), nothing), nothing)
            for first, after, block in text_blocks(texts):
                columns = [x if isinstance(x, pa.Array) else pa.array(x) for x in aligner(block)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, after - first), *columns],
                                                 ["id", "n_a", "n_b", "n_groups", "groups", "links"])

    kind = docs.schema[doc_id].dataType.simpleString()
    schema = f"id {kind}, n_a long, n_b long, n_groups long, groups string, links binary"
    return docs.select(doc_id, text).mapInArrow(align, schema).withColumnRenamed("id", doc_id)


def count_links(aligned: DataFrame, b_tokens: int) -> DataFrame:
    """How often each pair of ids is linked in the corpus: ``a``, ``b`` and ``n``. ``b_tokens`` is the size of B's vocabulary."""
    def count(batches):
        for batch in batches:
            pairs, n = np.unique(np.frombuffer(b"".join(batch.column(0).to_pylist()), np.int64), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(n)], ["pair", "n"])

    counts = aligned.select("links").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    return counts.select(F.expr(f"pair div {b_tokens}").alias("a"), (F.col("pair") % b_tokens).alias("b"), "n")


def rate_links(aligned: DataFrame, counts: DataFrame, b_tokens: int) -> DataFrame:
    """Replace ``links`` by ``n_links``, ``n_best`` (links to the A id that is most often linked to their B id, ties
    included) and ``count_sum`` (of the corpus-wide counts of all links)."""
    table = counts.toArrow()
    a, b, n = (table[c].to_numpy() for c in ("a", "b", "n"))
    order = np.lexsort((b, a))
    a, b, n = a[order], b[order], n[order]
    most = np.zeros(b_tokens, np.int64)
    np.maximum.at(most, b, n)
    sent = aligned.sparkSession.sparkContext.broadcast((a * b_tokens + b, n, n == most[b]))
    kept = [c for c in aligned.columns if c != "links"]

    def rate(batches):
        pairs, n, best = sent.value
        for batch in batches:
            rated = []
            for links in batch.column(len(kept)).to_pylist():
                at = np.searchsorted(pairs, np.frombuffer(links, np.int64))
                rated.append((len(at), int(best[at].sum()), int(n[at].sum())))
            columns = [pa.array(x, pa.int64()) for x in zip(*rated)] or [pa.array([], pa.int64())] * 3
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *columns], [*kept, "n_links", "n_best", "count_sum"])

    schema = ", ".join([*(f"`{c}` {aligned.schema[c].dataType.simpleString()}" for c in kept), "n_links long, n_best long, count_sum long"])
    return aligned.select(*kept, "links").mapInArrow(rate, schema)
