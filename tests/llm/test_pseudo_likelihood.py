"""The masked model: probabilities that add up, and order that it learns. Texts are made up."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from fillmark.llm import pseudo_likelihood as P


def sentences(rng, n):
    nouns, verbs, ends = ([f"{k}{i}" for i in range(12)] for k in ("noun", "verb", "end"))
    return " ".join(f"the {rng.choice(nouns)} {rng.choice(verbs)} a {rng.choice(ends)} ." for _ in range(n))


def context_rows(inputs):
    """The rows of weights that belong to the inputs at the four places around each word."""
    return (inputs + 4097 * np.arange(4)).T


def test_probabilities_add_up_to_one():
    rng = np.random.default_rng(1)
    model = P.model_from_counts(rng.integers(0, 50, P.TOKENS))
    every = np.arange(P.TOKENS)
    around = context_rows(np.tile(rng.integers(0, 4096, 4), (P.TOKENS, 1)))
    assert abs(np.exp(model.log_probabilities(around, every)).sum() - 1) < 1e-4


def test_words_of_one_class_are_told_apart_by_context():
    rng = np.random.default_rng(4)
    model = P.model_from_counts(np.ones(P.TOKENS))
    one, other = np.flatnonzero(model.token_class == model.token_class[9])[[0, -1]]
    around = context_rows(np.array([[5, 6, 7, 8], [15, 16, 17, 18]]))
    for _ in range(200):
        kind = rng.integers(0, 2, 64)
        model.learn(around[:, kind], np.where(kind, other, one), 0.5)
    here, there = (model.log_probabilities(around, np.array([t, t])) for t in (one, other))
    assert here[0] > there[0] + 1 and there[1] > here[1] + 1
    total = sum(np.exp(model.log_probabilities(np.tile(around[:, :1], (1, P.TOKENS)), np.arange(P.TOKENS))))
    assert abs(total - 1) < 1e-3


def test_fluent_text_scores_higher(spark):
    rng = np.random.default_rng(2)
    fluent = [sentences(rng, 60) for _ in range(300)]
    mixed = [" ".join(rng.permutation(t.split(" "))) for t in fluent[:40]]
    rows = [(i, t, 1) for i, t in enumerate(fluent)]
    corpus = spark.createDataFrame(rows + [(900, None, 1), (901, " ", None)], "doc_id long, text string, n_tokens int")
    model = P.train(P.encode_words(corpus))
    odd = [(900, None, 1), (901, "", None), (None, "the noun1", 1), (902, "word", 1), (902, "word", 1)]
    tested = spark.createDataFrame(rows[:40] + [(1000 + i, t, 1) for i, t in enumerate(mixed)] + odd, corpus.schema)
    got = P.score_documents(P.encode_words(tested), model).collect()
    assert len(got) == 85
    score = {r.doc_id: r for r in got}
    assert all(score[i].mean_log_likelihood > score[1000 + i].mean_log_likelihood for i in range(40))
    assert all(abs(r.log_likelihood - r.n_tokens * r.mean_log_likelihood) < 1e-6 for r in got if r.n_tokens)
    assert score[900].n_tokens == 0 and score[900].log_likelihood == 0 and score[901].mean_log_likelihood is None


def test_every_word_is_learned_from(spark):
    texts = [" ".join(f"word{i}x{k}" for k in range(50)) for i in range(20)]
    corpus = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    words = P.encode_words(corpus)
    trained, untrained = P.train(words), P.model_from_counts(P.count_words(words))
    ((around, found),) = P.Words.of(pa.array([r.tokens for r in words.collect()], pa.binary())).slices(1 << 20)
    assert len(found) == 1000
    moved = (trained.weights != untrained.weights).any(axis=1)
    assert moved[around].all() and moved[untrained.trees.steps(found)[1]].all()


def plain_log_probability(model, text, i):
    """Of one word of a text, decision by decision."""
    rows = []
    for k, shift in enumerate([-2, -1, 1, 2]):
        inside = 0 <= i + shift < len(text)
        rows.append(model.weights[k * 4097 + (text[i + shift] // 16 if inside else 4096)].astype(float))
    hidden = np.tanh(sum(rows))
    hidden[-1] = 1
    total, token = 0.0, text[i]
    first = 4 * 4097
    for start, branch in [(first, model.token_class[token]), (first + 64 + 64 * model.token_class[token], model.token_group[token])]:
        odds = np.exp(model.weights[start : start + 64].astype(float) @ hidden)
        total += np.log(odds[branch] / odds.sum())
    for at in range(model.trees.first[token], model.trees.first[token] + model.trees.length[token]):
        goes_left = 1 / (1 + np.exp(-model.weights[model.trees.node[at]].astype(float) @ hidden))
        total += np.log(goes_left if model.trees.left[at] else 1 - goes_left)
    return total


def test_scores_equal_a_plain_forward_pass(spark):
    rng = np.random.default_rng(5)
    texts = [sentences(rng, n) for n in (1, 7, 3)] + ["", "alone", None, "two words", "alone"]
    words = P.encode_words(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).cache()
    model = P.train(words)
    scores = {r.doc_id: r.log_likelihood for r in P.score_documents(words, model).collect()}
    for row in words.collect():
        text = np.frombuffer(row.tokens, np.uint16).astype(int)
        assert abs(scores[row.doc_id] - sum(plain_log_probability(model, text, i) for i in range(len(text)))) < 1e-2


def test_a_long_text_is_scored_whole(spark):
    rng = np.random.default_rng(6)
    long = sentences(rng, 50_000)  # about 1.5 MB
    words = P.encode_words(spark.createDataFrame([(1, long), (2, "short")], "doc_id long, text string"))
    scores = {r.doc_id: r for r in P.score_documents(words, P.train(words)).collect()}
    assert scores[1].n_tokens == 300_000 and scores[2].n_tokens == 1
    assert np.isfinite(scores[1].log_likelihood)


def test_empty_corpus(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    words = P.encode_words(docs)
    assert P.score_documents(words, P.train(words)).count() == 0


def test_a_learning_step_follows_the_gradient():
    rng = np.random.default_rng(6)
    model = P.model_from_counts(rng.integers(0, 50, P.TOKENS))
    text = rng.integers(0, P.TOKENS, 12).tolist()
    text[7] = text[2]
    ((around, found),) = P.Words.of(pa.array([np.array(text, np.uint16).tobytes()], pa.binary())).slices(100)
    before = model.weights.copy()
    model.learn(around, found, 1.0)
    moved, model.weights = model.weights - before, before
    for row in np.flatnonzero(model.uses)[::9]:
        for column in (0, P.WIDTH - 1):
            value, totals = before[row, column], []
            for shift in (-0.01, 0.01):
                before[row, column] = value + shift
                totals.append(sum(plain_log_probability(model, text, i) for i in range(len(text))))
            before[row, column] = value
            assert abs(moved[row, column] - (totals[1] - totals[0]) / 0.02 / 20) < 1e-4


def test_words_of_all_classes_are_worked_on_together(monkeypatch):
    rng = np.random.default_rng(7)
    model = P.model_from_counts(np.ones(P.TOKENS))
    found, around = rng.integers(0, P.TOKENS, 4000), context_rows(rng.integers(0, 4096, (4000, 4)))
    assert len(set(model.token_class[found])) == P.CLASSES
    passes = []
    for name in ("exp", "exp2"):
        raised = getattr(np, name)
        monkeypatch.setattr(np, name, lambda *given, raised=raised, **named: passes.append(1) or raised(*given, **named))
    model.learn(around, found, 1.0)
    model.log_probabilities(around, found)
    assert 0 < len(passes) < 10


def test_branches_are_multiplied_a_few_words_at_a_time(monkeypatch):
    rng = np.random.default_rng(8)
    model = P.model_from_counts(np.ones(P.TOKENS))
    found, around = rng.integers(0, P.TOKENS, 4000), context_rows(rng.integers(0, 4096, (4000, 4)))
    lengths, matmul = [], np.matmul
    monkeypatch.setattr(np, "matmul", lambda a, *given, **named: lengths.append(len(a)) or matmul(a, *given, **named))
    model.learn(around, found, 1.0)
    assert lengths and max(lengths) <= 512


def test_only_rows_of_weights_get_scattered_additions(monkeypatch):
    rng = np.random.default_rng(10)
    model = P.model_from_counts(rng.integers(0, 50, P.TOKENS))
    found, around = rng.integers(0, P.TOKENS, 500), context_rows(rng.integers(0, 4096, (500, 4)))

    class Add:
        """Addition that counts what is added in scattered places."""
        scattered, add = 0, np.add

        def __getattr__(self, name):
            return getattr(self.add, name)

        def __call__(self, *given, **named):
            return self.add(*given, **named)

        def at(self, total, rows, added):
            self.scattered += added.nbytes
            self.add.at(total, rows, added)

    monkeypatch.setattr(np, "add", Add())
    model.learn(around, found, 1.0)
    # Each word moves the rows of its four neighbours, and those of the steps to it.
    assert np.add.scattered == (4 * 500 + model.trees.length[found].sum()) * P.WIDTH * 4


def test_steep_weights_do_not_overflow():
    rng = np.random.default_rng(9)
    model = P.model_from_counts(rng.integers(0, 50, P.TOKENS))
    model.weights *= 60
    around = context_rows(np.tile(rng.integers(0, 4096, 4), (P.TOKENS, 1)))
    assert abs(np.exp(model.log_probabilities(around, np.arange(P.TOKENS))).sum() - 1) < 1e-3
