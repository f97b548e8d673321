"""Token alignment against a plain walk over whole texts."""

from __future__ import annotations

import os
import random
from collections import Counter

import pyarrow as pa
import pytest
import sentencepiece
import tokenizers

from fillmark.llm import alignment
from fillmark.llm.bpe import byte_symbols
from fillmark.llm.textblocks import text_blocks

FOLDER = os.environ.get("TOKENIZER_DIR", "")
ODD = [
    None, "", " ", "  ", "a", " a", "a ", "a  b", "a \n b", "a\n b\n\nc", "x\t y", "it's we'll", "É ü 中文 🙂 x", "ﬁ ½  x",
    "<|endoftext|>", "a <|endoftext|> b", "</s> <s> <unk> <0x41>", "x ▁y", "word " * 3000, "indivisibly " * 50_000, "q" * 5000, "é \x00 z",
]


@pytest.fixture(scope="module")
def files():
    if not FOLDER:
        pytest.skip("TOKENIZER_DIR is not set")
    with open(f"{FOLDER}/byte_bpe_50k.json", encoding="utf-8") as a, open(f"{FOLDER}/piece_bpe_32k.model", "rb") as b:
        return a.read(), b.read()


def plain_groups(text, a, b):
    """[(A ids, B ids)] between the places where tokens of both end."""
    value = {c: i for i, c in enumerate(byte_symbols())}
    a_ids, b_ids = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
    a_bytes = [bytes(value[c] for c in a.id_to_token(i)) for i in a_ids]
    b_bytes = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in b_ids]
    if not text or not b"".join(a_bytes) == b"".join(b_bytes) == b" " + text.encode():
        return []
    groups, i, j, ahead = [], 0, 0, 0
    while i < len(a_ids):
        i0, j0 = i, j
        while i == i0 or ahead:
            if ahead <= 0:
                ahead += len(a_bytes[i])
                i += 1
            else:
                ahead -= len(b_bytes[j])
                j += 1
        groups.append((a_ids[i0:i], b_ids[j0:j]))
    return groups


def test_equals_a_plain_walk(spark, files):
    rng = random.Random(11)
    texts = ODD + ["".join(rng.choice("aeinrst aeioàbc  \n'.,!01中") for _ in range(rng.randint(1, 200))) for _ in range(300)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(0, "a", 1)] * 3, "doc_id long, text string, links int")
    a, b = tokenizers.Tokenizer.from_str(files[0]), sentencepiece.SentencePieceProcessor(model_proto=files[1])
    a.encode_special_tokens = True
    plain = [(r.doc_id, plain_groups(r.text or "", a, b)) for r in docs.collect()]
    counts = Counter((x[-1], y[-1]) for _, groups in plain for x, y in groups)
    most = Counter()
    for (_, y), n in counts.items():
        most[y] = max(most[y], n)
    want = []
    for doc_id, groups in plain:
        ends = [(x[-1], y[-1]) for x, y in groups]
        ids = lambda xs: ",".join(map(str, xs))
        want.append((doc_id, sum(len(x) for x, _ in groups), sum(len(y) for _, y in groups), len(groups),
                     ";".join(f"{ids(x)}|{ids(y)}" for x, y in groups) or None, len(ends),
                     sum(counts[e] == most[e[1]] for e in ends), sum(counts[e] for e in ends)))
    size = b.get_piece_size()
    aligned = alignment.align_documents(docs, *files)
    links = alignment.count_links(aligned, size)
    assert {(r.a, r.b): r.n for r in links.collect()} == counts
    assert sorted(map(str, map(tuple, alignment.rate_links(aligned, links, size).collect()))) == sorted(map(str, want))


def test_no_documents(spark, files):
    aligned = alignment.align_documents(spark.createDataFrame([], "doc_id long, text string"), *files)
    assert alignment.rate_links(aligned, alignment.count_links(aligned, 32_000), 32_000).count() == 0


def test_new_words_are_encoded_together_and_known_ones_not_again(files, monkeypatch):
    class Counted:
        def __init__(self, tokenizer):
            self.tokenizer, self.texts = tokenizer, 0

        def encode_batch_fast(self, texts, **options):
            self.texts += len(texts)
            return self.tokenizer.encode_batch_fast(texts, **options)

    words = [f"w{i}x" for i in range(2000)]
    ((_, _, block),) = text_blocks(pa.array([" " + " ".join(words), " " + " ".join(reversed(words)), " ½ a"]))
    aligner = alignment.Aligner(*files)
    aligner.a = Counted(aligner.a)
    first = [x.tolist() for x in aligner(block)]
    assert aligner.a.texts <= len(words) / 20
    before = aligner.a.texts
    assert [x.tolist() for x in aligner(block)] == first
    assert aligner.a.texts == before
    monkeypatch.setattr(alignment, "_REMEMBERED_BYTES", 0)
    assert [x.tolist() for x in aligner(block)] == [x.tolist() for x in aligner(block)] == first
