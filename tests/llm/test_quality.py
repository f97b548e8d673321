"""Quality rules against a plain-Python version, and the likelihood-ratio verdict."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from fillmark.llm import quality
from fillmark.llm.textblocks import text_blocks

ODD = [
    None, "", "   \n\t ", "one", "a b c a b c", "x\nx\n\n\nx y\nx ", "é#ü é#ü é#ü é#ü", "\n", "a\n\na\n \n \n",
    "tail\n", "no-break space counts as a letter", "a b\x0bc\x0cd\re", "same same same same", "#*$%&|<> <",
    "w " * 60, " ".join(map(str, range(60))), "長い 文 長い 文 長い 文 長い", "a b c\na b c\n", "x" * 3000,
]


def counted_plainly(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(covered)]


def test_rule_counts_equal_a_plain_count():
    rng = np.random.default_rng(5)
    texts = ODD + ["".join(rng.choice(list("ab \n#é"), rng.integers(0, 80))) for _ in range(500)]
    got = [np.column_stack(quality.rule_counts(b)) for limit in (16, 1 << 20)
           for _, _, b in text_blocks(pa.array(texts), limit)]
    assert np.concatenate(got).tolist() == [counted_plainly(t) for t in texts] * 2


def test_verdict(spark):
    rng = np.random.default_rng(1)
    words = ["bread", "river", "stone", "cloud", "green", "seven", "under", "light", "paper", "winter"]
    clean = [" ".join(rng.choice(words, 80)) for _ in range(60)]
    junk = [" ".join(f"{w}$$$" for w in rng.choice(words, 80)) for _ in range(20)]
    rows = [(i, t, "a", i) for i, t in enumerate(clean + junk + [None, "", "short text"])] + [(None, clean[0], None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string, bucket long")
    labels = spark.createDataFrame([(i, 1) for i in range(30)] + [(None, 1), (70, 0)], "doc_id long, quality int")
    ratios = quality.log_ratios(docs, quality.trusted_ids(labels, "quality = 1"))
    got = {r.doc_id: r for r in quality.judge_documents(docs, ratios).collect()}
    assert len(got) == len(rows)
    assert all(got[i].kept for i in range(60)) and got[None].kept
    assert not any(got[i].kept or got[i].base_failed for i in range(60, 80))
    assert all(got[i].base_failed and not got[i].kept for i in range(80, 83))
    kept = quality.keep_good_documents(docs, ratios)
    assert kept.columns == docs.columns and kept.count() == 61


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    ratios = quality.log_ratios(docs, quality.trusted_ids(labels, "quality = 1"))
    assert not ratios.any()
    assert quality.judge_documents(docs, ratios).count() == 0
    one = spark.range(1).select(F.col("id").alias("doc_id"), F.lit("w " * 30 + "x y z " + " ".join(map(str, range(90)))).alias("text"))
    assert quality.judge_documents(one, ratios).first().kept
