"""Document scores from a masked two-sided language model, trained in numpy.

Every word of a text is hidden in turn and predicted from the two words before and
the two after it. The sum of the log-probabilities is the text's pseudo-likelihood;
fluent text scores high per word, word salad and debris low.

Words are hashed to :data:`TOKENS` tokens, so any word of any language has one. A
word's probability is a product of the network's decisions, as in a hierarchical softmax:
first among classes of equal total frequency, then among equal groups of the class, then
down a binary tree over the tokens of the group. Every decision depends on the context;
untrained, they give the words' shares of the corpus. Counts are taken over all documents.

Texts are read once, by :func:`encode_words`; counting, learning and scoring use the tokens,
at two bytes a word. The network learns from every word of every document, in rounds. In a
round each task starts from the same weights and runs through its own documents; then each row
of weights becomes the mean of the tasks' rows, by how often they used it.

Null and empty texts have no words, a score of zero and no mean. Repeated rows score
alike. A very long text is learned and scored in slices, each with its neighbours in view.
An empty corpus gives an untrained model and an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fillmark.functions.shipping import ship_by_value
from fillmark.llm.mapping import add_text_columns
from fillmark.llm.textblocks import text_blocks

ship_by_value(__name__)

TOKENS = 1 << 16
#: Classes, and groups in each class.
CLASSES = 64
#: Columns of the weights; the last one is the bias.
WIDTH = 16
#: Places of the context, seen from the hidden word.
CONTEXT = [-2, -1, 1, 2]
ROUNDS = 2

_INPUTS = (TOKENS >> 4) + 1  # the network's view of a context word is coarser; the last input is a text's edge
#: First rows of the classes, the groups and the tree nodes among the weights, after those of the context words.
_CLASS_ROWS = len(CONTEXT) * _INPUTS
_GROUP_ROWS = _CLASS_ROWS + CLASSES
_NODE_ROWS = _GROUP_ROWS + CLASSES * CLASSES
#: A row of weights used less often than this in a batch moves by its share of so many uses.
_FULL_STEP_USES = 20
_SCORED_AT_ONCE = 1 << 13
#: Odds in powers of two, which numpy raises faster than those of e.
_BITS = np.float32(np.log2(np.e))
#: Words whose branches the processor's cache holds.
_CACHED_WORDS = 512

ENCODED = T.StructType([T.StructField("tokens", T.BinaryType())])
RESULT = T.StructType([T.StructField("n_tokens", T.LongType()), T.StructField("log_likelihood", T.DoubleType()),
                       T.StructField("mean_log_likelihood", T.DoubleType())])


def encode_words(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document its id and ``tokens``: the tokens of its words, as 16-bit integers."""
    def encode(column: pa.Array) -> list:
        return [[found.tobytes() for _, _, block in text_blocks(column)
                 for found in np.split((block.word_hashes >> np.uint64(48)).astype(np.uint16), block.first_words[1:-1])]]

    return add_text_columns(docs.select(doc_id, text), text, ENCODED, lambda: encode)


@dataclass
class Words:
    """The words of some texts: their tokens, with two edge tokens between texts, and each word's place there."""

    line: np.ndarray
    place: np.ndarray
    per_text: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Words:
        column = column.cast(pa.large_binary())
        _, offsets, data = column.buffers()
        ends = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] // 2
        found = np.frombuffer(data, np.uint16)[ends[0] : ends[-1]] if data is not None and data.size else np.zeros(0, np.uint16)
        place = np.arange(len(found)) + 2 * np.repeat(np.arange(1, len(column) + 1), np.diff(ends))
        line = np.full(len(found) + 2 * len(column) + 2, TOKENS, np.int64)
        line[place] = found
        return cls(line, place, np.diff(ends))

    def slices(self, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Some words at a time: the network's inputs, which are their neighbours, and their tokens."""
        for i in range(0, len(self.place), size):
            place = self.place[i : i + size]
            yield np.stack([(self.line[place + shift] >> 4) + k * _INPUTS for k, shift in enumerate(CONTEXT)]), self.line[place]


@dataclass
class TokenTrees:
    """The way to each token down the tree of its group: weight rows of the nodes, and whether it goes left there."""

    first: np.ndarray
    length: np.ndarray
    node: np.ndarray
    left: np.ndarray

    def steps(self, found: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[int]]:
        """The steps to all words: (order of the words by length of way, node, left, how many words take a first step, a second and so on).

        All first steps come first, then all second ones. The longest ways lead, so the words that go further are the first in that order.
        """
        length = self.length.take(found)
        order = np.argsort(-length.astype(np.int16), kind="stable")
        first = self.first.take(found.take(order))
        going = (len(found) - np.cumsum(np.bincount(length))).tolist()
        at = np.concatenate([first[:n] + k for k, n in enumerate(going)])
        return order, self.node.take(at), self.left.take(at), going


@dataclass
class MaskedModel:
    """Class and group of each token, the trees of the groups, and the network's weights.

    The weights have a row for each context word at each place, each class, each group and each tree node.
    ``uses`` counts how many words each row has learned from.
    """

    token_class: np.ndarray
    token_group: np.ndarray
    trees: TokenTrees
    weights: np.ndarray
    uses: np.ndarray

    def hidden(self, context: np.ndarray) -> np.ndarray:
        first, *others = context
        hidden = self.weights.take(first, axis=0)
        for rows in others:
            hidden += self.weights.take(rows, axis=0)
        np.tanh(hidden, out=hidden)
        hidden[:, -1] = 1  # meets the bias
        return hidden

    def by_class(self, found: np.ndarray) -> np.ndarray:
        """The order that puts words of the same class together."""
        return np.argsort(self.token_class.take(found).astype(np.int16), kind="stable")

    def choices(self, found: np.ndarray) -> list[tuple[np.ndarray, list[tuple[int, slice]]]]:
        """The decisions for a class and for a group, for words in order of class.

        Each has the words' branches, and the parts of the words that choose among the same branches: (number of the choice, words).
        Choice 0 is that of a class; those of the groups of each class follow.
        """
        classes = self.token_class.take(found)
        edges = np.searchsorted(classes, np.arange(CLASSES + 1)).tolist()
        groups = [(k, slice(low, high)) for k, (low, high) in enumerate(zip(edges, edges[1:]), 1) if low < high]
        return [(classes, [(0, slice(0, len(found)))]), (self.token_group.take(found), groups)]

    def branches(self) -> tuple[np.ndarray, bool]:
        """For each choice the weights of its branches, ready for :func:`chances`, and whether their odds could overflow."""
        weights = _by_choice(self.weights).transpose(0, 2, 1)
        # Hidden values lie between -1 and 1, so this bounds the odds.
        return np.multiply(weights, _BITS, order="C"), np.abs(weights).sum(axis=1).max() > 80

    def log_probabilities(self, context: np.ndarray, found: np.ndarray) -> np.ndarray:
        """Of each word given its neighbours."""
        order = self.by_class(found)
        context, found = context.take(order, axis=1), found.take(order)
        hidden, total, branches = self.hidden(context), np.zeros(len(found)), self.branches()
        first_branch = np.arange(len(found)) * CLASSES
        for branch, parts in self.choices(found):
            odds, sums = chances(hidden, parts, *branches)
            total += np.log(np.maximum(odds.ravel()[first_branch + branch] / sums, 1e-30))
        by_way, node, left, going = self.trees.steps(found)
        score = np.einsum("ij,ij->i", _first_rows(hidden.take(by_way, axis=0), going), self.weights.take(node, axis=0))
        lost = np.log(1 + np.exp(np.minimum(np.where(left, -score, score), 80)))
        total[by_way] -= _sum_steps(lost, going, len(found))
        result = np.empty_like(total)
        result[order] = total
        return result

    def learn(self, context: np.ndarray, found: np.ndarray, rate: float) -> None:
        """One step of gradient ascent on the log-probabilities of some words."""
        order = self.by_class(found)
        context, found = context.take(order, axis=1), found.take(order)
        hidden = self.hidden(context)
        by_way, node, left, going = self.trees.steps(found)
        uses = np.bincount(node, minlength=len(self.weights))
        uses[:_CLASS_ROWS] = np.bincount(context.ravel(), minlength=_CLASS_ROWS)
        uses[_CLASS_ROWS:_GROUP_ROWS] = len(found)
        uses[_GROUP_ROWS:_NODE_ROWS] = np.repeat(np.bincount(self.token_class.take(found), minlength=CLASSES), CLASSES)
        moves, branches = np.zeros((_NODE_ROWS, WIDTH), np.float32), self.branches()

        seen, weights = _first_rows(hidden.take(by_way, axis=0), going), self.weights.take(node, axis=0)
        missed = left - (0.5 + 0.5 * np.tanh(0.5 * np.einsum("ij,ij->i", seen, weights)))
        weights *= _widened(missed)
        turned = np.empty_like(by_way)
        turned[by_way] = np.arange(len(found))
        back = _sum_steps(weights, going, len(found)).take(turned, axis=0)
        choice_weights, choice_moves = _by_choice(self.weights), _by_choice(moves)
        first_branch = np.arange(len(found)) * CLASSES
        for branch, parts in self.choices(found):
            excess, sums = chances(hidden, parts, *branches)
            excess.ravel()[first_branch + branch] -= sums
            share = _widened(1 / sums)
            slope, shared = np.empty_like(hidden), hidden * share
            for k, words in parts:
                weights, move = choice_weights[k], choice_moves[k]
                for some in _cached(words):
                    few = excess[some]
                    np.matmul(few, weights, out=slope[some])
                    move -= few.T @ shared[some]
            slope *= share
            back -= slope
        back *= 1 - hidden**2
        for rows in context:
            _add_rows(moves, rows, back)

        # A row moves with the words that use it: by the sum of a few steps, by the mean of many.
        self.uses += uses
        step = lambda uses: (rate / np.maximum(uses, _FULL_STEP_USES)).astype(np.float32)
        moves *= _widened(step(uses[:_NODE_ROWS]))
        self.weights[:_NODE_ROWS] += moves
        seen *= _widened(missed * step(uses.take(node)))
        _add_rows(self.weights, node, seen)


def _first_rows(rows: np.ndarray, going: list[int]) -> np.ndarray:
    """The first rows again and again, as many each time as ``going`` says."""
    return np.concatenate([rows[:n] for n in going])


def _sum_steps(each: np.ndarray, going: list[int], words: int) -> np.ndarray:
    """Sum what belongs to the steps of each word."""
    total, end = np.zeros((words, *each.shape[1:]), each.dtype), 0
    for n in going:
        total[:n] += each[end : end + n]
        end += n
    return total


def _widened(column: np.ndarray) -> np.ndarray:
    """The column once for each column of the weights."""
    return np.repeat(column, WIDTH).reshape(-1, WIDTH)


def _by_choice(rows: np.ndarray) -> np.ndarray:
    """The rows of the classes, then those of the groups of each class."""
    return rows[_CLASS_ROWS:_NODE_ROWS].reshape(-1, CLASSES, WIDTH)


def chances(hidden: np.ndarray, parts: list[tuple[int, slice]], branches: np.ndarray, steep: bool) -> tuple[np.ndarray, np.ndarray]:
    """For each word (row) the chances of its branches, not yet divided by their sum, and that sum."""
    odds = np.empty((len(hidden), CLASSES), np.float32)
    for k, words in parts:
        for some in _cached(words):
            np.matmul(hidden[some], branches[k], out=odds[some])
    if steep:
        odds -= odds.max(axis=1, keepdims=True)
    np.exp2(odds, out=odds)
    return odds, odds @ np.ones(CLASSES, np.float32)


def _cached(words: slice) -> Iterator[slice]:
    """Some of the words at a time, for products that slow down on longer arrays."""
    for first in range(words.start, words.stop, _CACHED_WORDS):
        yield slice(first, min(first + _CACHED_WORDS, words.stop))


def _add_rows(total: np.ndarray, rows: np.ndarray, added: np.ndarray) -> None:
    """Add each row of ``added`` to its row of ``total``; rows may repeat.

    Two columns are added at once, as the parts of a complex number. Arrays that were pickled carry a copy of their type, with which
    ``np.add.at`` is ten times slower; views have the type itself.
    """
    total, added, first = total.reshape(-1).view(np.complex64), added.view(np.complex64), rows * (WIDTH // 2)
    for k in range(WIDTH // 2):
        np.add.at(total[k:], first, added[:, k])


def token_trees(order: np.ndarray, mass: np.ndarray, groups: np.ndarray) -> tuple[TokenTrees, np.ndarray]:
    """Trees that halve the frequency of each group's tokens again and again, and the log odds of left at each node.

    ``order`` has the tokens by group, ``mass`` and ``groups`` their frequencies and groups in that order.
    """
    before = np.concatenate([[0], np.cumsum(mass)])
    token = np.arange(len(order))
    low, high = np.searchsorted(groups, groups), np.searchsorted(groups, groups, side="right")
    odds, steps = np.zeros(len(order)), []
    while len(token):
        going = high - low > 1
        token, low, high = token[going], low[going], high[going]
        # A node is named by the place where it parts the tokens.
        middle = np.clip(np.searchsorted(before, (before[low] + before[high]) / 2), low + 1, high - 1)
        odds[middle] = np.log((before[middle] - before[low]) / (before[high] - before[middle]))
        left = token < middle
        steps.append((order[token], middle, left))
        low, high = np.where(left, low, middle), np.where(left, middle, high)
    tokens_, node, left = (np.concatenate(x) for x in zip(*steps, strict=True))
    by_token = np.argsort(tokens_, kind="stable")
    length = np.bincount(tokens_, minlength=len(order))
    return TokenTrees(np.cumsum(length) - length, length, node[by_token] + _NODE_ROWS, left[by_token]), odds


def _log_shares(mass: np.ndarray) -> np.ndarray:
    return np.log(np.maximum(mass, 1e-9) / np.maximum(mass.sum(axis=-1, keepdims=True), 1e-9))


def model_from_counts(counts: np.ndarray, seed: int = 1) -> MaskedModel:
    """Classes and groups of equal total frequency, in order of frequency, and an untrained network."""
    smoothed = counts + 0.5
    order = np.argsort(-smoothed, kind="stable")
    branch = np.minimum(np.cumsum(smoothed[order]) / smoothed.sum() * CLASSES**2, CLASSES**2 - 1).astype(np.int64)
    mass = np.bincount(branch, weights=smoothed[order], minlength=CLASSES**2).reshape(CLASSES, CLASSES)
    trees, odds = token_trees(order, smoothed[order], branch)
    group = np.zeros(TOKENS, np.int64)
    group[order] = branch
    weights = np.zeros((_NODE_ROWS + TOKENS, WIDTH), np.float32)
    weights[:_NODE_ROWS] = 0.1 * np.random.default_rng(seed).standard_normal((_NODE_ROWS, WIDTH))
    weights[_CLASS_ROWS:, -1] = np.concatenate([_log_shares(mass.sum(axis=1)), _log_shares(mass).ravel(), odds])
    return MaskedModel(group // CLASSES, group % CLASSES, trees, weights, np.zeros(len(weights), np.int64))


def count_words(words: DataFrame) -> np.ndarray:
    """How often each token occurs in all encoded texts."""
    def count(batches):
        total = np.zeros(TOKENS + 1, np.int64)
        for batch in batches:
            found = Words.of(batch.column(0))
            total += np.bincount(found.line[found.place], minlength=TOKENS + 1)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["token", "n"])

    sums = np.zeros(TOKENS)
    for token, n in words.select("tokens").mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n")).collect():
        sums[token] = n
    return sums


def train(words: DataFrame, rate: float = 1.0, batch_size: int = 8192) -> MaskedModel:
    """Count all words of the encoded documents, then train the network on all of them."""
    model = model_from_counts(count_words(words))
    columns = [f"w{k}" for k in range(WIDTH)]

    def learn(sent, step):
        def run(batches):
            own = replace(sent.value, weights=sent.value.weights.copy(), uses=np.zeros_like(sent.value.uses))
            for batch in batches:
                for context, found in Words.of(batch.column(0)).slices(batch_size):
                    own.learn(context, found, step)
            row = np.flatnonzero(own.uses)
            yield pa.RecordBatch.from_arrays(
                [pa.array(row), pa.array(own.uses[row]), *(pa.array(w) for w in own.weights[row].T.copy())], ["row", "uses", *columns])

        return run

    schema = ", ".join(["row long", "uses long", *(f"{c} float" for c in columns)])
    means = [(F.sum(F.col(c) * F.col("uses")) / F.sum("uses")).alias(c) for c in columns]
    for k in range(ROUNDS):
        sent = words.sparkSession.sparkContext.broadcast(model)
        trained = words.select("tokens").mapInArrow(learn(sent, rate / (k + 1)), schema).groupBy("row").agg(*means).toArrow()
        weights = model.weights.copy()
        weights[trained["row"].to_numpy()] = np.stack([trained[c].to_numpy() for c in columns], axis=1)
        model = replace(model, weights=weights)
    return model


def score_documents(words: DataFrame, model: MaskedModel) -> DataFrame:
    """Per encoded document its id, word count, and pseudo-log-likelihood in all and per word."""
    sent = words.sparkSession.sparkContext.broadcast(model)

    def score(column: pa.Array) -> list:
        found = Words.of(column)
        each = np.concatenate([np.zeros(0), *(sent.value.log_probabilities(*some) for some in found.slices(_SCORED_AT_ONCE))])
        counts = found.per_text
        sums = np.bincount(np.repeat(np.arange(len(counts)), counts), weights=each, minlength=len(counts)).astype(float)  # integers where no text has words
        return [counts, sums, pa.array(sums / np.maximum(counts, 1), mask=counts == 0)]

    return add_text_columns(words, "tokens", RESULT, lambda: score)
