"""Token files and token counts against the tokenizer libraries, text by text."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
import sentencepiece
import tokenizers

from fillmark.llm import token_counts, token_files

FOLDER = os.environ.get("TOKENIZER_DIR", "")
ODD = [
    None, "", " ", "  ", "a", " a", "a ", "a  b", "a \n b", "a\n b\n\nc", "\n \n", "x\t y  \t", "it's we'll 's 't", "É ü 中文 🙂 x",
    "<|endoftext|>", "a <|endoftext|> b<|endoftext|>", "</s> <s> <unk> ▁x", "y ▁", "no break", "\x1c \x1f", "a\x85 b",
    "word " * 3000, "q" * 20000, "tail\n", "a   ", "1234 5678 90.5%",
]


def texts():
    rng = random.Random(6)
    return ODD + ["".join(rng.choice("aàbcde  \n'.,!01中 ") for _ in range(rng.randint(1, 200))) for _ in range(400)]


@pytest.fixture(scope="module")
def source():
    if not FOLDER:
        pytest.skip("TOKENIZER_DIR is not set")
    with open(os.path.join(FOLDER, "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def test_round_trip(spark, source, scratch_dir):
    rows = [(7 * i % 1000, t, "x") for i, t in enumerate(texts())] + [(None, "no id", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string")
    folder = f"file://{scratch_dir}/corpus"
    token_files.write_token_files(docs, source, folder, end_id=2, parts=5)
    theirs, want, start = tokenizers.Tokenizer.from_str(source), [], 0
    for doc_id, text, _ in sorted(rows, key=lambda r: -1 if r[0] is None else r[0]):
        ids = [*theirs.encode(text or "", add_special_tokens=False).ids, 2]
        want.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, token_files.read_token_files(spark, folder).collect()), key=lambda r: r[1]) == want


def test_no_documents(spark, source, scratch_dir):
    docs = spark.createDataFrame([], "doc_id long, text string")
    token_files.write_token_files(docs, source, f"{scratch_dir}/corpus", end_id=2, parts=3)
    assert token_files.read_token_files(spark, f"{scratch_dir}/corpus").count() == 0


def test_counts_and_cache(spark, scratch_dir):
    if not FOLDER:
        pytest.skip("TOKENIZER_DIR is not set")
    with open(os.path.join(FOLDER, "piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    theirs = sentencepiece.SentencePieceProcessor(model_proto=model)
    rows = [(i, t, "x") for i, t in enumerate(texts())] + [(None, "no id", None), (0, "again", "x"), (0, "again", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    want = sorted((str(i), len((t or "").encode()), len(theirs.encode(t or ""))) for i, t, _ in rows)
    cache = f"{scratch_dir}/cache"
    for _ in range(2):  # the second time everything is in the cache
        got = token_counts.count_tokens(docs, model, cache).collect()
        assert sorted((str(r[0]), *r[1:]) for r in got) == want
        assert spark.read.parquet(cache).count() == len({t or "" for _, t, _ in rows})
    assert token_counts.count_tokens(docs.limit(0), model, cache).count() == 0
