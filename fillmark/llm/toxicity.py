"""Toxicity classifier: a bidirectional gated recurrent network with attention pooling, in numpy.

A text is read as overlapping windows of :data:`WINDOW` words, a new one every
:data:`STRIDE` words, to its end. Each word enters as two small vectors: one of
the word itself and the maximum of those of its character n-grams, so unseen words
built like known toxic ones are recognised. A GRU reads the window in both
directions, attention weights its states, and a logistic unit scores the
pooled state. The text's score is that of its highest window.

Training sees only whether a text is toxic, not where. Each step therefore
scores all windows of a text and learns from the highest one. The first
component of each input vector starts at the log-odds of its word or n-gram
among the training texts, the rest at random; all of them are trained.

The network is fitted on at most :data:`TRAINING_SAMPLE` labelled texts; every
document is scored, in full. Null, empty and blank texts have one window
without words and get that window's score. Repeated rows score alike.
Without texts of both classes nothing can be learned and every score is zero.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fillmark.functions.shipping import ship_by_value
from fillmark.llm.mapping import add_text_columns, keep_rows
from fillmark.llm.textblocks import TextBlock, text_blocks

ship_by_value(__name__)

#: Labelled texts that the network is fitted on, at most.
TRAINING_SAMPLE = 4_000
#: Longest text that the network is fitted on, in bytes. Scoring has no such bound.
TRAINING_TEXT_BYTES = 16_000
#: Log-odds of words and n-grams: fewer texts than this tell nothing, and so many texts of average toxicity are added.
MIN_TEXTS = 4
PRIOR_TEXTS = 2
WINDOW = 48
STRIDE = 32
#: Bytes of a character n-gram, the blank before the word included.
GRAM_BYTES = 5
HIDDEN = 6
WORD_SIZE = GRAM_SIZE = 3
BUCKETS = 1 << 17
THRESHOLD = 0.5

RESULT = T.StructType([T.StructField("score", T.DoubleType()), T.StructField("predicted", T.IntegerType())])

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SCORED_AT_ONCE = 2048  # windows


@dataclass
class Words:
    """The words of some texts as network inputs: their buckets and those of their character n-grams."""

    word: np.ndarray  # bucket of each word
    gram: np.ndarray  # buckets of all n-grams, word after word
    gram_start: np.ndarray  # where each word's n-grams begin, and their total number
    first: np.ndarray  # first word of each text, and the number of all words


def read_words(block: TextBlock) -> Words:
    """Lower-case (A-Z) words and their n-grams; a blank before each word marks its beginning."""
    starts, ends = block.word_starts, block.word_ends
    low = TextBlock(_LOWER[block.data], block.starts)
    word = (low.span_hashes(starts, ends) >> np.uint64(47)).astype(np.int32)
    # The first n-gram begins at the blank before the word; a word too short for one has one cut off at its end.
    count = np.maximum(ends - starts + 2 - GRAM_BYTES, 1)
    gram_start = np.concatenate([[0], np.cumsum(count)])
    padded = np.concatenate([[0x20], low.data, [0x20] * GRAM_BYTES]).astype(np.uint64)
    at = np.arange(gram_start[-1]) + np.repeat(starts - gram_start[:-1], count)
    grams = padded[at]
    grams[gram_start[:-1]] = 0x20
    for k in range(1, GRAM_BYTES):
        grams |= padded[at + k] << np.uint64(8 * k)
    length = ends - starts + 1
    short = np.flatnonzero(length < GRAM_BYTES)
    grams[gram_start[short]] &= (np.uint64(1) << (8 * length[short]).astype(np.uint64)) - np.uint64(1)
    gram = ((grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(47)).astype(np.int32)
    return Words(word, gram, gram_start, block.first_words)


def _windows(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Word numbers of every window (-1 past the text's end), and the text each window belongs to."""
    length = np.diff(words.first)
    number = 1 + np.maximum(0, -(-(length - WINDOW) // STRIDE))
    text = np.repeat(np.arange(len(length)), number)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(number) - number, number)
    at = (words.first[text] + nth * STRIDE)[:, None] + np.arange(WINDOW)
    return np.where(at < words.first[text + 1][:, None], at, -1), text


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


class ToxicityNetwork:
    """Weights by name, the forward pass, and the gradient of the log loss."""

    def __init__(self, seed: int = 1):
        rng = np.random.default_rng(seed)
        size = WORD_SIZE + GRAM_SIZE
        normal = lambda *shape, scale: (rng.standard_normal(shape) * scale).astype(np.float32)
        self.weights = {
            "words": normal(BUCKETS, WORD_SIZE, scale=0.1),
            "grams": normal(BUCKETS, GRAM_SIZE, scale=0.1),
            "input": normal(2, size + 1, 3 * HIDDEN, scale=0.5),  # both directions; the last row is the bias
            "state": normal(2, HIDDEN, 3 * HIDDEN, scale=0.3),  # gates: update, reset, candidate
            "attend": normal(2 * HIDDEN, scale=0.3),
            "output": normal(2 * HIDDEN + 1, scale=0.1),
        }
        # It starts as a plain detector: log-odds of words and n-grams raise the states, which draw attention.
        self.weights["input"][:, [0, WORD_SIZE], 2 * HIDDEN :] += 0.5
        self.weights["attend"] += 1
        self.weights["output"][:-1] += 0.5

    def inputs(self, words: Words) -> np.ndarray:
        """The input vector of each word, with a one for the bias, and last a row of zeros for absent words."""
        x = np.zeros((len(words.word) + 1, WORD_SIZE + GRAM_SIZE + 1), np.float32)
        if len(words.word):
            x[:-1, :WORD_SIZE] = self.weights["words"][words.word]
            for k in range(GRAM_SIZE):
                column = np.ascontiguousarray(self.weights["grams"][:, k])
                x[:-1, WORD_SIZE + k] = np.maximum.reduceat(column[words.gram], words.gram_start[:-1])
            x[:-1, -1] = 1
        return x

    def forward(self, x: np.ndarray, windows: np.ndarray, trace: list | None = None) -> np.ndarray:
        """The logit of each window. ``trace`` receives what :meth:`gradient` needs."""
        present = (windows >= 0).T
        states = np.zeros((WINDOW, len(windows), 2 * HIDDEN), np.float32)
        steps = []
        for way in range(2):
            projected = (x @ self.weights["input"][way])[windows.T]
            recurrent = self.weights["state"][way]
            h = np.zeros((len(windows), HIDDEN), np.float32)
            for t in range(WINDOW)[:: 1 - 2 * way]:
                gates = _sigmoid(projected[t, :, : 2 * HIDDEN] + h @ recurrent[:, : 2 * HIDDEN])
                update, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
                candidate = np.tanh(projected[t, :, 2 * HIDDEN :] + (reset * h) @ recurrent[:, 2 * HIDDEN :])
                if trace is not None:
                    steps.append((way, t, h, update, reset, candidate))
                h = h + present[t][:, None] * update * (candidate - h)
                states[t, :, way * HIDDEN : (way + 1) * HIDDEN] = h
        attention = np.where(present, states @ self.weights["attend"], np.float32(-30))
        attention = np.exp(attention - attention.max(axis=0))
        attention /= attention.sum(axis=0)
        pooled = np.einsum("tn,tnh->nh", attention, states)
        if trace is not None:
            trace += [present, states, steps, attention, pooled]
        return pooled @ self.weights["output"][:-1] + self.weights["output"][-1]

    def gradient(self, words: Words, windows: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean log loss over some windows, by weight; backpropagation through time."""
        x, w = self.inputs(words), self.weights
        trace: list = []
        logits = self.forward(x, windows, trace)
        present, states, steps, attention, pooled = trace
        out = ((_sigmoid(logits) - labels) / len(labels)).astype(np.float32)
        grads = {"output": np.append(out @ pooled, out.sum()).astype(np.float32)}
        d_pooled = out[:, None] * w["output"][:-1]
        # attention: softmax over time of states @ attend
        along = np.einsum("tnh,nh->tn", states, d_pooled)
        d_attend = attention * (along - (attention * along).sum(axis=0))
        grads["attend"] = np.einsum("tn,tnh->h", d_attend, states)
        d_states = attention[:, :, None] * d_pooled + d_attend[:, :, None] * w["attend"]
        grads["input"], grads["state"] = np.zeros_like(w["input"]), np.zeros_like(w["state"])
        d_x = np.zeros_like(x)
        d_h = [np.zeros((len(windows), HIDDEN), np.float32) for _ in range(2)]
        for way, t, h, update, reset, candidate in reversed(steps):
            d = d_h[way] + d_states[t, :, way * HIDDEN : (way + 1) * HIDDEN]
            here = present[t][:, None] * d
            d_candidate = here * update * (1 - candidate**2)
            d_update = here * (candidate - h) * update * (1 - update)
            recurrent = w["state"][way]
            d_reset_h = d_candidate @ recurrent[:, 2 * HIDDEN :].T
            d_gates = np.concatenate([d_update, d_reset_h * h * reset * (1 - reset)], axis=1)
            grads["state"][way] += np.concatenate([h.T @ d_gates, (reset * h).T @ d_candidate], axis=1)
            d_all = np.concatenate([d_gates, d_candidate], axis=1)
            rows = windows[:, t]
            grads["input"][way] += x[rows].T @ d_all
            np.add.at(d_x, rows, d_all @ w["input"][way].T)
            d_h[way] = d - here * update + d_reset_h * reset + d_gates @ recurrent[:, : 2 * HIDDEN].T
        d_x = d_x[:-1]
        grads["words"], grads["grams"] = np.zeros_like(w["words"]), np.zeros_like(w["grams"])
        np.add.at(grads["words"], words.word, d_x[:, :WORD_SIZE])
        word_of_gram = np.repeat(np.arange(len(words.word)), np.diff(words.gram_start))
        largest = w["grams"][words.gram] == x[word_of_gram, WORD_SIZE:-1]  # only these passed the maximum
        np.add.at(grads["grams"], words.gram, largest * d_x[word_of_gram, WORD_SIZE:-1])
        return grads

    def window_logits(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        x = self.inputs(words)
        windows, text = _windows(words)
        logits = [self.forward(x, windows[i : i + _SCORED_AT_ONCE]) for i in range(0, len(windows), _SCORED_AT_ONCE)]
        return np.concatenate(logits), text

    def scores(self, column: pa.Array) -> np.ndarray:
        """The score of each text: the probability of its highest window."""
        parts = [np.zeros(0)]
        for _, _, block in text_blocks(column):
            logits, text = self.window_logits(read_words(block))
            parts.append(_sigmoid(np.maximum.reduceat(logits, np.searchsorted(text, np.arange(len(block))))))
        return np.concatenate(parts).astype(float)


def _log_odds(texts_with: np.ndarray, share: float) -> np.ndarray:
    """Log-odds that a text is toxic, from the numbers of harmless and toxic texts that hold each bucket."""
    no, yes = texts_with
    odds = np.log((yes + PRIOR_TEXTS * share) / (no + PRIOR_TEXTS * (1 - share))) - np.log(share / (1 - share))
    return np.where(yes + no >= MIN_TEXTS, odds, 0)


def _read_training_texts(texts: list[str], labels: np.ndarray) -> tuple[Words, dict[str, np.ndarray]]:
    """The words of all texts, and per input table how many texts of each class hold each bucket."""
    parts, held = [], {"words": np.zeros((2, BUCKETS)), "grams": np.zeros((2, BUCKETS))}
    for first, _, block in text_blocks(pa.array(texts, pa.large_string())):
        words = read_words(block)
        parts.append(words)
        text_of_gram = np.repeat(block.text_of_word, np.diff(words.gram_start))
        for name, buckets, text in (("words", words.word, block.text_of_word), ("grams", words.gram, text_of_gram)):
            text, bucket = np.divmod(np.unique(text * BUCKETS + buckets), BUCKETS)
            np.add.at(held[name], (labels[first + text], bucket), 1)
    join = lambda pieces: np.concatenate([[0], *(np.diff(x) for x in pieces)]).cumsum()
    return Words(np.concatenate([w.word for w in parts]), np.concatenate([w.gram for w in parts]),
                 join([w.gram_start for w in parts]), join([w.first for w in parts])), held


def _part(words: Words, texts: np.ndarray, at: np.ndarray) -> tuple[Words, np.ndarray]:
    """The inputs that the windows ``at`` read, renumbered, as one small set of words."""
    used = np.unique(at[at >= 0])
    count = np.diff(words.gram_start)[used]
    start = np.concatenate([[0], np.cumsum(count)])
    grams = words.gram[np.arange(start[-1]) + np.repeat(words.gram_start[used] - start[:-1], count)]
    return Words(words.word[used], grams, start, texts), np.where(at >= 0, np.searchsorted(used, at), -1)


def fit(texts: list[str], labels: list[int], epochs: int = 8, batch: int = 128, rate: float = 0.02,
        seed: int = 1) -> ToxicityNetwork | None:
    """Train a network with Adam on texts labelled 0 or 1. None without texts of both classes."""
    y = np.array(labels, np.int64)
    if len(set(y.tolist())) < 2:
        return None
    words, held = _read_training_texts(texts, y)
    network = ToxicityNetwork(seed)
    for name, texts_with in held.items():
        network.weights[name][:, 0] = 0.5 * _log_odds(texts_with, y.mean())
    windows, text = _windows(words)
    first = np.searchsorted(text, np.arange(len(y)))
    rng = np.random.default_rng(seed)
    moments = {k: [np.zeros_like(w), np.zeros_like(w)] for k, w in network.weights.items()}
    # Both classes weigh the same: the smaller one is repeated within each epoch.
    classes = [np.flatnonzero(y == k) for k in (0, 1)]
    step = 0
    for _ in range(epochs):
        x = network.inputs(words)
        logits = np.concatenate([network.forward(x, windows[i : i + _SCORED_AT_ONCE])
                                 for i in range(0, len(windows), _SCORED_AT_ONCE)])
        highest = np.lexsort((-logits, text))[first]  # of each text, with the weights at the epoch's start
        size = max(map(len, classes))
        order = rng.permutation(np.concatenate([np.resize(rng.permutation(c), size) for c in classes]))
        for chosen in np.split(order, range(batch, len(order), batch)):
            part, at = _part(words, np.zeros(1, np.int64), windows[highest[chosen]])
            step += 1
            for name, grad in network.gradient(part, at, y[chosen]).items():
                mean, square = moments[name]
                mean += 0.1 * (grad - mean)
                square += 0.01 * (grad**2 - square)
                slower = 0.1 if name in ("words", "grams") else 1
                network.weights[name] -= (slower * rate / (1 - 0.9**step)) * mean / (
                    np.sqrt(square / (1 - 0.99**step)) + 1e-6)
    return network


def train(docs: DataFrame, labels: DataFrame, label: str = "toxic", doc_id: str = "doc_id",
          text: str = "text", limit: int = TRAINING_SAMPLE) -> ToxicityNetwork | None:
    """Fit a network on at most ``limit`` labelled documents, evenly spread by a hash of their id.

    ``labels`` has one row per labelled document; rows with a null id or label are passed over.
    """
    chosen = (labels.select(F.col(doc_id).alias("id"), F.col(label).cast("int").alias("label"))
              .where("id IS NOT NULL AND label IN (0, 1)").dropDuplicates(["id"])
              .orderBy(F.xxhash64("id"), "id").limit(limit))
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).join(F.broadcast(chosen), "id")
    found = rows.where(F.octet_length("text") <= TRAINING_TEXT_BYTES).dropDuplicates(["id"]).collect()
    found.sort(key=lambda r: r.id)
    return fit([r.text for r in found], [r.label for r in found])


def _score(network: ToxicityNetwork | None, column: pa.Array) -> np.ndarray:
    return np.zeros(len(column)) if network is None else network.scores(column)


def score_documents(docs: DataFrame, network: ToxicityNetwork | None, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """Per document its id, ``score`` (0 to 1) and ``predicted`` (1 from a score of one half)."""
    sent = docs.sparkSession.sparkContext.broadcast(network)  # a few megabytes, whatever the corpus

    def judge(column: pa.Array) -> list[np.ndarray]:
        score = _score(sent.value, column)
        return [score, (score >= THRESHOLD).astype(np.int32)]

    return add_text_columns(docs.select(doc_id, text), text, RESULT, lambda: judge)


def keep_harmless_documents(docs: DataFrame, network: ToxicityNetwork | None, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that are not predicted toxic, with all their columns."""
    sent = docs.sparkSession.sparkContext.broadcast(network)
    return keep_rows(docs, text, lambda: lambda column: _score(sent.value, column) < THRESHOLD)
