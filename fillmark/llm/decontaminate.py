"""Benchmark passages inside documents, found in spite of small changes (q-gram lemma, then alignment).

A text quotes an item when it holds :data:`QUOTE` or more consecutive characters
of it, wherever they start (or the whole of a shorter item), with few edits. A text
that holds ``m`` characters with at most ``k`` edits still shares at least
``m - q + 1 - k * q`` of their q-grams, and they all lie within ``k``
diagonals (place in the text minus place in the item) of each other. So:

1. every q-gram of a text is looked up among those of the items;
2. hits are sorted into diagonal bands, wide enough and overlapping so that any
   ``k + 1`` neighbouring diagonals share a band;
3. where enough hits lie close together in an item, the passages around them are
   aligned inside the band, from each start, and count as found when the edit
   distance keeps to the budget of their length.

Both sides are compared in lower case with white space runs as one blank.

Items are taken in blocks of bounded size, each block against all documents.
Items of fewer than :data:`SHORTEST` characters leave no room for edits. They count
where they stand in a text exactly, as whole words; take common phrases out of the
benchmark first. Null and blank items and null texts match nothing. Repeated items or
rows are reported once each. Very long texts, and long runs of one character, are
worked through a bounded number of shared q-grams at a time.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from fillmark.functions.shipping import ship_by_value
from fillmark.llm.mapping import keep_rows
from fillmark.llm.textblocks import TextBlock, text_blocks

ship_by_value(__name__)

GRAM = 10
#: Characters of the shortest quote that counts, and of the longest passage aligned at once.
QUOTE = 80
PASSAGE = 100
SHORTEST = 30
#: Edits allowed per character of a passage.
EDIT_RATE = 0.08
#: Characters of benchmark text that are searched for at a time, and so sent to every task.
BLOCK_CHARACTERS = 2_000_000

_FILTER_BITS = 22
_ALIGNED_AT_ONCE = 1 << 12
#: Pairs of equal q-grams of texts and items that are sorted at once, about.
_HITS_AT_ONCE = 1 << 19
_NONE = 1000  # more edits than any budget
#: Lower case of the letters up to U+05FF: Latin, Greek, Cyrillic, Armenian.
_LOWER = np.array([ord(chr(c).lower()[0]) for c in range(0x600)], np.uint32)


def comparable(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """The characters of a block as code points, lower-cased, with single blanks; and where each text starts."""
    codes = np.frombuffer(block.data.tobytes().decode(errors="replace").encode("utf-32-le"), np.uint32)
    characters = np.concatenate([[0], np.cumsum((block.data & 0xC0) != 0x80)])
    starts = characters[block.starts]
    codes = np.where(codes < len(_LOWER), _LOWER[np.minimum(codes, len(_LOWER) - 1)], codes)
    blank = (codes == 32) | ((codes >= 9) & (codes <= 13))
    codes[blank] = 32
    kept = ~blank
    kept[1:] |= ~blank[:-1]
    kept[:1] = True
    kept[starts[:-1][np.diff(starts) > 0]] = True
    return codes[kept], np.concatenate([[0], np.cumsum(kept)])[starts]


def _string(codes: np.ndarray) -> str:
    return codes.astype("<u4").tobytes().decode("utf-32-le", errors="replace")


def gram_hashes(codes: np.ndarray) -> np.ndarray:
    """A 32-bit hash of the :data:`GRAM` characters from each place on, built from hashes of 2, 4 and 8."""
    if len(codes) < GRAM:
        return np.zeros(0, np.uint32)
    two = codes[:-1] * np.uint32(0x9E3779B1) + codes[1:]
    four = two[:-2] * np.uint32(0x85EBCA6B) + (two[2:] ^ (two[2:] >> np.uint32(15)))
    eight = four[:-4] * np.uint32(0xC2B2AE35) + (four[4:] ^ (four[4:] >> np.uint32(13)))
    ten = eight[: len(codes) - GRAM + 1] * np.uint32(0x27D4EB2F) + two[8 : len(codes) - 1]
    return (ten ^ (ten >> np.uint32(16))) * np.uint32(0x7FEB352D)


def edit_budget(length: int) -> int:
    """Edits allowed in so many characters; short passages get a budget that leaves them a shared q-gram."""
    return min(int(length * EDIT_RATE), (length - GRAM) // GRAM)


def fewest_edits(passages: np.ndarray, regions: np.ndarray, shortest: np.ndarray, longest: np.ndarray,
                 budgets: np.ndarray) -> np.ndarray:
    """Per column the fewest edits that turn a beginning of the passage into some part of the region.

    Beginnings have from ``shortest`` to ``longest`` characters, and count if they need no more edits than
    ``budgets`` has for their length; :data:`_NONE` where none does. Character ``i`` of a passage may meet
    characters ``i`` to ``i + w`` of its region, where the regions are ``w`` rows longer than the passages.
    """
    width = len(regions) - len(passages) + 1
    places = np.arange(width, dtype=np.int16)[:, None]
    best, column = np.full(passages.shape[1], _NONE, np.int16), np.arange(passages.shape[1])
    row = np.zeros((width, len(column)), np.int16)  # the match may start anywhere in the region
    for i in range(len(passages)):
        below = row + (regions[i : i + width] != passages[i])
        below[:-1] = np.minimum(below[:-1], row[1:] + 1)
        row = np.minimum.accumulate(below - places, axis=0) + places
        least = row.min(axis=0)
        fits = (shortest <= i + 1) & (i < longest) & (least <= budgets[i + 1])
        best[column[fits]] = np.minimum(best[column[fits]], least[fits])
        if i % 8 == 7:
            going = (least <= budgets[-1]) & (i + 1 < longest)
            if not going.all():
                column, row, passages, regions = column[going], row[:, going], passages[:, going], regions[:, going]
                shortest, longest = shortest[going], longest[going]
            if not len(column):
                break
    return best


class Passages:
    """Some benchmark items and an index of their q-grams."""

    def __init__(self, items: Iterable[tuple[object, str]]):
        self.items, texts = [], []
        self.short: dict[str, list] = {}
        for item, text in items:
            ((_, _, block),) = text_blocks(pa.array([text], pa.large_string()), limit=1 << 60)
            codes, _ = comparable(block)
            inked = np.flatnonzero(codes != 32)
            codes = codes[inked[0] : inked[-1] + 1] if len(inked) else codes[:0]
            if len(codes) >= SHORTEST:
                self.items.append(item)
                texts.append(codes)
            elif len(codes):
                self.short.setdefault(_string(codes), []).append(item)
        self.lengths = np.array([len(t) for t in texts], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.codes = np.concatenate([np.zeros(0, np.uint32), *texts])
        self.shortest, self.longest = np.minimum(self.lengths, QUOTE), np.minimum(self.lengths, PASSAGE)
        self.budgets = np.array([edit_budget(max(n, GRAM)) for n in range(PASSAGE + 1)], np.int16)
        spare = np.arange(PASSAGE + 1) - GRAM + 1 - self.budgets.astype(np.int64) * GRAM
        self.needed = np.array([spare[a : b + 1].min() for a, b in zip(self.shortest, self.longest)], np.int64)
        self.band = self.budgets[self.longest].astype(np.int64) + 1
        hashes = np.concatenate([np.zeros(0, np.uint32), *(gram_hashes(t) for t in texts)])
        grams = self.lengths - GRAM + 1
        item = np.repeat(np.arange(len(texts)), grams)
        order = np.argsort(hashes, kind="stable")
        self.item = item[order]
        self.place = (np.arange(len(hashes)) - np.repeat(np.cumsum(grams) - grams, grams))[order]
        self.hashes, self.first, self.count = np.unique(hashes[order], return_index=True, return_counts=True)
        self.filter = np.zeros(1 << _FILTER_BITS, bool)
        self.filter[self.hashes >> np.uint32(32 - _FILTER_BITS)] = True

    @cached_property
    def _short_search(self) -> ahocorasick.Automaton:
        search = ahocorasick.Automaton()
        for text, items in self.short.items():
            search.add_word(text, (len(text), items))
        search.make_automaton()
        return search

    def short_items(self, text: str) -> set:
        """The short items that stand in a text as whole words."""
        found = set()
        for last, (length, items) in self._short_search.iter(text):
            before, after = text[max(0, last - length) : last - length + 1], text[last + 1 : last + 2]
            if not before.isalnum() and not after.isalnum():
                found.update(items)
        return found

    def shared_grams(self, codes: np.ndarray, starts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Places in the texts that hold a q-gram of the items, its entry in the index, and the text; some at a time.

        Neighbouring parts overlap by more than a passage, so each passage lies within one of them.
        """
        grams = gram_hashes(codes)
        at = np.flatnonzero(self.filter[grams >> np.uint32(32 - _FILTER_BITS)])
        entry = np.minimum(np.searchsorted(self.hashes, grams[at]), len(self.hashes) - 1)
        same = self.hashes[entry] == grams[at]
        at, entry = at[same], entry[same]
        text = np.searchsorted(starts, at, side="right") - 1
        whole = at + GRAM <= starts[text + 1]
        at, entry, text = at[whole], entry[whole], text[whole]
        hits, overlap, first = np.cumsum(self.count[entry]), PASSAGE + 4 * int(self.band.max()), 0
        while first < len(at):
            after = np.searchsorted(hits, hits[first] + _HITS_AT_ONCE)
            after = max(int(after), int(np.searchsorted(at, at[first] + 2 * overlap)))
            yield at[first:after], entry[first:after], text[first:after]
            first = len(at) if after >= len(at) else int(np.searchsorted(at, at[after] - overlap))

    def candidates(self, at: np.ndarray, entry: np.ndarray, text: np.ndarray, starts: np.ndarray,
                   settled: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Rows (text, item, band) around enough shared q-grams, and the first and last start of the passages there.

        Rows of one text, item and band follow each other, and their starts do not overlap. Pairs of a text
        and an item in ``settled``, as ``text * len(self.items) + item``, are left out.
        """
        times = self.count[entry]
        posting = np.arange(times.sum()) + np.repeat(self.first[entry] - np.cumsum(times) + times, times)
        item, place = self.item[posting], self.place[posting]
        at, text = np.repeat(at - starts[text], times), np.repeat(text, times)
        if settled:
            going = ~np.isin(text * len(self.items) + item, settled)
            at, text, item, place = at[going], text[going], item[going], place[going]
        band = (at - place) // self.band[item]
        # Band b covers the diagonals of b and b + 1, so each hit counts for two bands.
        keys = np.stack([np.tile(text, 2), np.tile(item, 2), np.concatenate([band, band - 1]),
                         np.tile(place, 2)], axis=1)
        keys = keys[np.lexsort(keys.T[::-1])]
        # A hit opens a row if the passages from it on can hold as many hits as needed.
        needed = self.needed[keys[:, 1]]
        last = np.minimum(np.arange(len(keys)) + needed - 1, max(0, len(keys) - 1))
        enough = np.arange(len(keys)) + needed <= len(keys)
        enough &= (keys[last, :3] == keys[:, :3]).all(axis=1)
        enough &= keys[last, 3] - keys[:, 3] <= self.longest[keys[:, 1]] - GRAM
        keys, ends = keys[enough], keys[last[enough], 3] + GRAM
        latest = self.lengths[keys[:, 1]] - self.shortest[keys[:, 1]]
        low = np.clip(ends - self.longest[keys[:, 1]], 0, latest)
        high = np.minimum(keys[:, 3], latest)
        follows = (keys[1:, :3] == keys[:-1, :3]).all(axis=1)
        low[1:] = np.where(follows, np.maximum(low[1:], high[:-1] + 1), low[1:])
        new = low <= high
        return keys[new, :3], low[new], high[new]

    def align(self, codes: np.ndarray, starts: np.ndarray, rows: np.ndarray, begin: np.ndarray) -> np.ndarray:
        """Fewest edits of the passages that start at ``begin`` in the items of some candidates."""
        width = 2 * int(self.band.max())
        edits = [np.zeros(0, np.int16)]
        for i in range(0, len(rows), _ALIGNED_AT_ONCE):
            (text, item, band), at = rows[i : i + _ALIGNED_AT_ONCE].T, begin[i : i + _ALIGNED_AT_ONCE]
            left = self.lengths[item] - at
            place = self.starts[item] + at + np.arange(PASSAGE)[:, None]
            passages = self.codes[np.minimum(place, len(self.codes) - 1)]
            place = starts[text] + at + band * self.band[item] + np.arange(PASSAGE + width - 1)[:, None]
            # Beyond the text's ends stands a character that equals no other.
            inside = (place >= starts[text]) & (place < starts[text + 1])
            regions = np.where(inside, codes[np.clip(place, 0, len(codes) - 1)], np.uint32(0xFFFFFFFF))
            edits.append(fewest_edits(passages, regions, self.shortest[item], np.minimum(left, PASSAGE), self.budgets))
        return np.concatenate(edits)

    def found(self, column: pa.Array) -> Iterator[tuple[int, object, int]]:
        """(row, item, fewest edits of a passage) for each item that the row's text quotes."""
        for first_row, _, block in text_blocks(column):
            codes, starts = comparable(block)
            if self.short:
                for text, (a, b) in enumerate(zip(starts, starts[1:])):
                    yield from ((first_row + text, item, 0) for item in self.short_items(_string(codes[a:b])))
            best: dict[tuple[int, int], int] = {}

            def note(rows: np.ndarray, edits: np.ndarray) -> None:
                hit = edits < _NONE
                for (text, item, _), n in zip(rows[hit].tolist(), edits[hit].tolist()):
                    best[text, item] = min(n, best.get((text, item), n))

            def still_open(rows: np.ndarray) -> np.ndarray:
                return np.array([best.get((t, i)) != 0 for t, i, _ in rows.tolist()], bool)

            for part in self.shared_grams(codes, starts) if self.items else ():
                rows, low, high = self.candidates(*part, starts, [t * len(self.items) + i for (t, i), n in best.items() if n == 0])
                going = still_open(rows)
                rows, low, high = rows[going], low[going], high[going]
                # An unchanged quote starts at its first hit; where there is one, no other start can do better.
                note(rows, self.align(codes, starts, rows, high))
                going = still_open(rows)
                rows, low, times = rows[going], low[going], (high - low)[going]
                begin = np.arange(times.sum()) + np.repeat(low - np.cumsum(times) + times, times)
                rows = np.repeat(rows, times, axis=0)
                note(rows, self.align(codes, starts, rows, begin))
            # Repeated items are reported once.
            closest: dict[tuple[int, object], int] = {}
            for (text, item), edits in best.items():
                key = first_row + text, self.items[item]
                closest[key] = min(edits, closest.get(key, edits))
            yield from ((row, item, edits) for (row, item), edits in closest.items())


def passage_blocks(benchmark: DataFrame, item_id: str = "item_id", text: str = "text") -> Iterator[Passages]:
    """The distinct benchmark items, a bounded number of characters at a time."""
    block, size = [], 0
    for item, content in benchmark.select(item_id, text).dropna().distinct().toLocalIterator():
        if block and size + len(content) > BLOCK_CHARACTERS:
            yield Passages(block)
            block, size = [], 0
        block.append((item, content))
        size += len(content)
    yield Passages(block)


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", item_id: str = "item_id",
                    text: str = "text") -> DataFrame:
    """One row per document and benchmark item that it quotes: both ids and ``edits`` of the closest passage."""
    rows = docs.select(doc_id, text)
    schema = T.StructType([rows.schema[0], benchmark.schema[item_id], T.StructField("edits", T.IntegerType())])
    names, item_type = schema.names, to_arrow_type(schema[1].dataType)

    def search(passages):
        def run(batches):
            for batch in batches:
                found = list(passages.value.found(batch.column(1)))
                at, items, edits = zip(*found, strict=True) if found else ((), (), ())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(at, pa.int64())), pa.array(items, item_type), pa.array(edits, pa.int32())],
                    names)

        return run

    send = docs.sparkSession.sparkContext.broadcast
    leaks = None
    for passages in passage_blocks(benchmark, item_id, text):
        part = rows.mapInArrow(search(send(passages)), schema)
        leaks = part if leaks is None else leaks.unionByName(part)
    return leaks


def keep_clean_documents(docs: DataFrame, benchmark: DataFrame, item_id: str = "item_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that quote no benchmark item, with all their columns."""
    def clean(passages):
        def judge(column: pa.Array) -> np.ndarray:
            kept = np.ones(len(column), bool)
            kept[[row for row, _, _ in passages.value.found(column)]] = False
            return kept

        return lambda: judge

    for passages in passage_blocks(benchmark, item_id, text):
        docs = keep_rows(docs, text, clean(docs.sparkSession.sparkContext.broadcast(passages)))
    return docs
