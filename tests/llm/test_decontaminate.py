"""Benchmark passages in documents: planted copies with edits, against a brute-force alignment."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa

from fillmark.llm import decontaminate as D


def prose(rng, n):
    """Made-up words, for texts that cannot be mistaken for a real benchmark."""
    syllables = ["ba", "lo", "mi", "ter", "un", "so", "kel", "ra", "é", "tion"]
    return " ".join("".join(rng.choice(syllables, rng.integers(1, 5))) for _ in range(n))


def edited(rng, text, edits):
    for _ in range(edits):
        i = int(rng.integers(0, len(text)))
        text = text[:i] + str(rng.choice(["", "q", text[i] + "z"])) + text[i + 1 :]
    return text


def edits_plainly(a, b):
    row = [0] * (len(b) + 1)
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j - 1] + (x != y), row[j] + 1, new[-1] + 1))
        row = new
    return min(row)


def test_alignment_equals_the_plain_recurrence():
    rng = np.random.default_rng(2)
    for _ in range(100):
        a, b = rng.integers(0, 3, rng.integers(1, 20)), rng.integers(0, 3, rng.integers(0, 30))
        want = edits_plainly(a, b)
        region = np.concatenate([np.full(len(a), 9), b, np.full(len(a), 9)])[:, None]
        size = np.array([len(a)])
        for budget in (50, 3):
            got = D.fewest_edits(a[:, None], region, size, size, np.full(len(a) + 1, budget))
            assert got[0] == (want if want <= budget else D._NONE)


def test_planted_passages(spark):
    rng = np.random.default_rng(8)
    items = [(i, prose(rng, int(rng.integers(12, 60)))) for i in range(30)]
    rows, want = [], set()
    for i in range(240):
        text = prose(rng, int(rng.integers(5, 300)))
        if i % 3 == 0:
            item, quote = items[int(rng.integers(0, 30))]
            if i % 2:
                quote = edited(rng, quote, len(quote) // 40)
            at = int(rng.integers(0, len(text)))
            text = text[:at] + "\n" + quote.upper().replace(" ", " \n ") + " " + text[at:]
            want.add((i, item))
        rows.append((i, text, item if i % 3 == 0 else None))
    rows += [(900, None, None), (901, "", None), (902, "short", None), (None, items[4][1], None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, item_id long")
    odd = [(50, None), (51, ""), (52, "short"), (None, items[1][1]), items[2]]
    benchmark = spark.createDataFrame(items + odd, "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.edits for r in D.benchmark_leaks(docs, benchmark).collect()}
    assert set(got) == want | {(None, 4), (902, 52)}
    clean = D.keep_clean_documents(docs, benchmark)
    assert clean.columns == docs.columns
    assert {r.doc_id for r in clean.collect()} == {r[0] for r in rows if r[0] is not None} - {d for d, _ in want} - {902}


def passage_edits(item, text):
    """Fewest edits of any passage of the item that keeps to its budget, by the plain recurrence; else None."""
    found = []
    for start in range(max(1, len(item) - D.QUOTE + 1)):
        row = [0] * (len(text) + 1)
        for i, x in enumerate(item[start : start + D.PASSAGE], 1):
            new = [i]
            for j, y in enumerate(text, 1):
                new.append(min(row[j - 1] + (x != y), row[j] + 1, new[-1] + 1))
            row = new
            if i >= min(D.QUOTE, len(item)) and min(row) <= D.edit_budget(i):
                found.append(min(row))
    return min(found, default=None)


def test_nothing_within_the_budget_is_missed():
    rng = np.random.default_rng(9)
    for length, tries in ((79, 10), (99, 2)):
        item = re.sub(r"\s+", " ", prose(rng, 25)[:length].strip())
        passages = D.Passages([(1, item)])
        for edits in range(0, 12):
            for _ in range(tries):
                text = prose(rng, 8) + " " + edited(rng, item, edits) + " " + prose(rng, 8)
                best = passage_edits(item, re.sub(r"\s+", " ", text))
                assert list(passages.found(pa.array([text]))) == ([] if best is None else [(0, 1, best)])
                whole = edits_plainly(item, re.sub(r"\s+", " ", text))
                assert best is not None or whole > D.edit_budget(len(item))


def test_a_partial_quote_is_found_wherever_it_starts():
    rng = np.random.default_rng(5)
    item = re.sub(r"\s+", " ", prose(rng, 60))[:300].strip()
    passages = D.Passages([(7, item)])
    texts = [f"{prose(rng, 20)} | {item[k : k + 80]} | {prose(rng, 20)}" for k in range(len(item) - 79)]
    assert list(passages.found(pa.array(texts))) == [(k, 7, 0) for k in range(len(texts))]
    changed = [t.replace(item[k + 40 : k + 43], "#", 1) for k, t in enumerate(texts)]
    assert {row for row, _, _ in passages.found(pa.array(changed))} == set(range(len(texts)))
    assert not list(passages.found(pa.array([f"{prose(rng, 20)} {item[100:150]} {prose(rng, 20)}"])))


def test_small_blocks_and_empty_tables(spark, monkeypatch):
    rng = np.random.default_rng(3)
    items = [(f"i{k}", prose(rng, 30)) for k in range(6)]
    docs = spark.createDataFrame([(k, t) for k, (_, t) in enumerate(items)] + [(9, "x")], "doc_id int, text string")
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    monkeypatch.setattr(D, "BLOCK_CHARACTERS", 300)
    assert {(r.doc_id, r.item_id) for r in D.benchmark_leaks(docs, benchmark).collect()} == {(k, f"i{k}") for k in range(6)}
    assert D.keep_clean_documents(docs, benchmark).count() == 1
    assert D.benchmark_leaks(docs.limit(0), benchmark).count() == 0
    assert D.benchmark_leaks(docs, benchmark.limit(0)).count() == 0
    assert D.keep_clean_documents(docs, benchmark.limit(0)).count() == 7


def test_short_items_are_found_exactly():
    passages = D.Passages([(1, " What  is 2+2? "), (2, "naïve"), (3, "what is"), (4, " ")])
    texts = ["So:\nWHAT is\n2+2? Four.", "Naïve", "naïvely", None, "", "somewhat is 2+2?", "a what is"]
    assert sorted(passages.found(pa.array(texts))) == [(0, 1, 0), (0, 3, 0), (1, 2, 0), (6, 3, 0)]


def test_long_runs_of_one_character_stay_within_memory(monkeypatch):
    rng = np.random.default_rng(6)
    quote = prose(rng, 20)
    item = f"{prose(rng, 10)} {'.' * 120} {quote} {'.' * 120} {prose(rng, 10)}"
    text = f"{'.' * 70} {'-' * 40_000} {prose(rng, 3000)} {quote} {prose(rng, 3000)}"
    passages, sizes = D.Passages([(1, item)]), []
    real = D.Passages.candidates
    monkeypatch.setattr(D.Passages, "candidates", lambda self, at, entry, *rest: sizes.append(self.count[entry].sum()) or real(self, at, entry, *rest))
    assert list(passages.found(pa.array([text]))) == [(0, 1, 0)]
    # Made up for the test: so many dots hold the dotted lines of the item everywhere.
    assert list(passages.found(pa.array(["." * 100_000]))) == [(0, 1, 0)]
    assert max(sizes) < 2 * D._HITS_AT_ONCE and len(sizes) > 20
