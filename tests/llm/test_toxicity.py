"""The toxicity network: gradients against finite differences, and accuracy on texts it has not seen."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from fillmark.llm import toxicity
from fillmark.llm.textblocks import text_blocks


def made_up_texts(n, seed):
    """Random syllables; the toxic half holds a few words that begin with "grub", an invented insult."""
    rng = np.random.default_rng(seed)
    syllables = ["ba", "lo", "mi", "ter", "un", "so", "kel", "ra"]
    word = lambda: "".join(rng.choice(syllables, rng.integers(1, 5)))
    texts, labels = [], []
    for i in range(n):
        words = [word() for _ in range(rng.integers(5, 200))]
        if i % 2:
            for _ in range(3):
                words.insert(rng.integers(0, len(words)), "Grub" + word())
        texts.append(" ".join(words))
        labels.append(i % 2)
    return texts, labels


def test_gradient():
    network = toxicity.ToxicityNetwork(3)
    network.weights = {k: w.astype(float) for k, w in network.weights.items()}
    ((_, _, block),) = text_blocks(pa.array(["ab cde fghij k lm " * 12, "x", "zz yy abc", ""]))
    words = toxicity.read_words(block)
    windows, _ = toxicity._windows(words)
    labels = np.arange(len(windows)) % 2

    def loss():
        logits = network.forward(network.inputs(words).astype(float), windows)
        return np.mean(np.log1p(np.exp(logits)) - labels * logits)

    for name, grad in network.gradient(words, windows, labels).items():
        weights = network.weights[name]
        for at in np.argsort(-np.abs(grad).ravel())[:5]:
            at = np.unravel_index(at, weights.shape)
            before = weights[at]
            weights[at] = before + 1e-3
            up = loss()
            weights[at] = before - 1e-3
            down = loss()
            weights[at] = before
            assert abs((up - down) / 2e-3 - grad[at]) < 1e-3


def test_windows_cover_every_word():
    for n in (0, 1, toxicity.WINDOW, toxicity.WINDOW + 1, 1000):
        words = toxicity.Words(np.zeros(n, int), np.zeros(n, int), np.arange(n + 1), np.array([0, n]))
        windows, text = toxicity._windows(words)
        assert set(windows.ravel().tolist()) - {-1} == set(range(n)) and len(windows) >= 1


def test_accuracy_on_unseen_documents(spark):
    texts, labels = made_up_texts(700, 1)
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(9000, None, "x"), (9001, "", "x"), (9002, " \n", None), (None, texts[0], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    known = [(i, y) for i, y in enumerate(labels[:500])] + [(None, 1), (3, 1), (9001, None)]
    network = toxicity.train(docs, spark.createDataFrame(known, "doc_id long, toxic int"))
    got = {r.doc_id: r for r in toxicity.score_documents(docs, network).collect()}
    assert len(got) == len(rows) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in got.values())
    assert np.mean([got[i].predicted == labels[i] for i in range(500, 700)]) > 0.95
    assert got[9000].score == got[9001].score == got[9002].score
    kept = toxicity.keep_harmless_documents(docs, network)
    assert kept.columns == docs.columns and kept.count() == sum(r.predicted == 0 for r in got.values())


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.train(docs, labels) is None
    assert toxicity.score_documents(docs, None).first().score == 0
    assert toxicity.keep_harmless_documents(docs, None).count() == 1
    assert toxicity.score_documents(docs.limit(0), toxicity.ToxicityNetwork()).count() == 0
