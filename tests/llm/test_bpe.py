"""BPE against the tokenizers library, and the transducer against merging whole words."""

from __future__ import annotations

import hashlib
import os
import random
import tracemalloc
from itertools import islice, product

import numpy as np
import pyarrow as pa
import pytest
import tokenizers

from fillmark.llm import bpe

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
ODD = [
    "", " ", "Hello, World! It's 2024 - isn't it?", "É é ÀÇ ß ŉ İstanbul ΣΑΣ Σ", "é café ẛ̣", "長い文です。テスト", "🙂🙂 👩‍👩‍👧",
    "a\x1cb\x1fc\x85d e f​g᠎h", "<|endoftext|>", "x<|startoftext|>Y <|endoftext|><|ENDOFTEXT|> <|endoftext|", "'S 'LL we'RE don't''s",
    "\x00\x01 ﻿�", "½ ² ٣ Ⅷ 1234567", "a" * 5000, "ab" * 3000 + "c", "!" * 2500, "é" * 1200, "tail\n", "\n\n\tx  y",
]


@pytest.fixture(scope="module")
def source():
    if not os.path.exists(FILE):
        pytest.skip("TOKENIZER_DIR is not set")
    with open(FILE, encoding="utf-8") as f:
        return f.read()


def test_transducer_equals_merging_whole_words():
    rng = random.Random(2)
    for _ in range(300):
        letters, tokens, ranks = "ab" if rng.random() < 0.5 else "abc", [], {}
        tokens = list(letters)
        while len(ranks) < rng.randint(1, 12):
            pair = rng.choice(tokens), rng.choice(tokens)
            if "".join(pair) not in tokens:
                ranks[pair] = len(ranks)
                tokens.append("".join(pair))
        machine = bpe.Transducer(ranks)
        for _ in range(10):
            word = "".join(rng.choice(letters) for _ in range(rng.randint(1, 6 * machine.window)))
            assert list(machine.tokens(word)) == bpe.merge_symbols(list(word), ranks)


def test_equals_the_library(source):
    theirs, ours = tokenizers.Tokenizer.from_str(source), bpe.Tokenizer(source)
    rng = random.Random(3)
    letters = "aàbcdefghijklmnñopqrstuvwxyzß  '.,!0123\n中Ü"
    for text in ODD + ["".join(rng.choice(letters) for _ in range(rng.randint(1, 300))) for _ in range(300)]:
        want = theirs.encode(text, add_special_tokens=False).ids
        got = ours.encode(text)
        assert got == want, text[:80]
        decoder = bpe.Decoder(ours)
        assert "".join(decoder.feed([i]) for i in got) + decoder.finish() == theirs.decode(want, skip_special_tokens=False)


def test_readable_text_comes_back(source):
    ours = bpe.Tokenizer(source)
    decoder = bpe.Decoder(ours, plain=True)
    text = "größe 中文 test 🙂 x"
    assert "".join(decoder.feed([i]) for i in ours.encode(text)) + decoder.finish() == text + " "


def test_documents(spark, source):
    rows = [(i, t, "x") for i, t in enumerate(ODD)] + [(None, None, None), (0, "", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    theirs = tokenizers.Tokenizer.from_str(source)
    want = []
    for i, t, _ in rows:
        ids = theirs.encode(t or "", add_special_tokens=False).ids
        text = theirs.decode(ids, skip_special_tokens=False)
        want.append((str(i), len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
                     hashlib.sha256(text.encode()).hexdigest()))
    got = bpe.encode_and_decode(docs, source).collect()
    assert sorted((str(r[0]), *r[1:]) for r in got) == sorted(want)
    assert {r.doc_id: len(r.ids) for r in bpe.token_arrays(docs, source).collect()} == {r[0]: r[1] for r in got}
    assert bpe.encode_and_decode(docs.limit(0), source).count() == 0


def test_remembered_words_take_little_memory(source):
    words = map("".join, product("abcdefghijklmnopqrstuvwxyz", repeat=4))
    texts = [" ".join(islice(words, 1000)) for _ in range(150)]
    digest = bpe._digests(source)
    tracemalloc.start()
    try:
        digest(pa.array(texts))
        held, _ = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert held < 60e6, held
