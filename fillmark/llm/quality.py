"""Quality filter: plain rules, then a likelihood ratio between trusted text and the raw corpus.

Two multinomials over hashed byte 4-grams are estimated, one from trusted
documents and one from the whole corpus. A document's score is the mean over
its n-grams of ``log p_trusted - log p_corpus``; markup debris, shouting and
tables of fragments are common in the corpus but rare in trusted text, so
they score far below zero whatever their length. Every document is judged by
the same fixed threshold.

The corpus counts cover all documents. The trusted side is estimated from at
most :data:`TRUSTED_SAMPLE` trusted documents, chosen by a hash of their id.

Null and empty texts have no words and fail the rules. Repeated rows are
judged alike. With no trusted document at all, the ratio is zero everywhere
and only the rules decide.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fillmark.functions.shipping import ship_by_value
from fillmark.llm.mapping import add_text_columns, keep_rows
from fillmark.llm.textblocks import TextBlock, mix, text_blocks

ship_by_value(__name__)

#: Trusted documents that the target multinomial is estimated from, at most.
TRUSTED_SAMPLE = 20_000
#: Hash buckets of the multinomials.
BUCKETS = 1 << 16
#: Lowest mean log-likelihood ratio per n-gram of a kept document.
MIN_LOG_RATIO = -0.3
#: N-grams of corpus text that count as trusted beforehand.
PRIOR_COUNT = 1_000
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

_NGRAM = 4
_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>")] = True

RULE_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
RESULT = T.StructType(
    [T.StructField(c, T.LongType()) for c in RULE_COUNTS]
    + [T.StructField("log_ratio", T.DoubleType()), T.StructField("base_failed", T.BooleanType()),
       T.StructField("kept", T.BooleanType())]
)


def _buckets(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of the n-gram at each byte, and how many n-grams each text has."""
    x = block.data.astype(np.uint32)
    grams = np.zeros(len(x), np.uint32)
    if len(x) >= _NGRAM:
        grams[: 1 - _NGRAM] = x[:-3] | x[1:-2] << 8 | x[2:-1] << 16 | x[3:] << 24
    buckets = (grams * np.uint32(0x9E3779B1)) >> np.uint32(16)
    return buckets, np.maximum(np.diff(block.starts) - _NGRAM + 1, 0)


def _repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key whether it occurs again, and whether it occurred before."""
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    again, before = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    again[order[:-1]] = same
    before[order[1:]] = same
    return again, before


def _duplicate_lines(block: TextBlock) -> np.ndarray:
    """Per text, its lines with a word that equal an earlier line of the text."""
    breaks = np.flatnonzero(block.data == 0x0A)
    starts = np.sort(np.concatenate([block.starts[:-1], breaks + 1]))
    text = np.searchsorted(breaks, block.starts[:-1]) + np.arange(len(block))  # number of each text's first line
    text = np.repeat(np.arange(len(block)), np.diff(np.append(text, len(starts))))
    ends = np.minimum(np.append(starts[1:] - 1, block.starts[-1]), block.starts[text + 1])
    last = np.append(text[1:] != text[:-1], True)
    ends[last] = block.starts[text[last] + 1]
    worded = np.searchsorted(block.word_starts, ends) > np.searchsorted(block.word_starts, starts)
    text = text[worded]
    _, before = _repeats(mix(block.span_hashes(starts[worded], ends[worded]) + mix(text.astype(np.uint64))))
    return np.bincount(text[before], minlength=len(block))


def _repeated_words(block: TextBlock) -> np.ndarray:
    """Per text, its words that lie in a window of three words found at least twice in the text."""
    h, text = block.word_hashes, block.text_of_word
    if len(h) < 3:
        return np.zeros(len(block), np.int64)
    keys = mix(mix(mix(h[:-2] + text[:-2].astype(np.uint64)) + h[1:-1]) + h[2:])
    inside = np.flatnonzero(text[:-2] == text[2:])
    again, before = _repeats(keys[inside])
    at = inside[again | before]
    covered = np.zeros(len(h), bool)
    covered[at] = covered[at + 1] = covered[at + 2] = True
    return np.bincount(text[covered], minlength=len(block))


def rule_counts(block: TextBlock) -> list[np.ndarray]:
    """The columns :data:`RULE_COUNTS` for each text of a block."""
    characters = (block.data & 0xC0) != 0x80
    sums = np.concatenate([[0], np.cumsum(characters)])
    word_chars = np.bincount(
        block.text_of_word, weights=sums[block.word_ends] - sums[block.word_starts], minlength=len(block)
    )
    return [block.words_per_text, word_chars.astype(np.int64), block.count_per_text(_SYMBOLS[block.data]),
            _duplicate_lines(block), _repeated_words(block)]


def trusted_ids(labels: DataFrame, trusted: str, doc_id: str = "doc_id", limit: int = TRUSTED_SAMPLE) -> DataFrame:
    """At most ``limit`` ids of the documents for which the condition ``trusted`` holds, evenly spread by hash."""
    return (labels.where(trusted).select(doc_id).dropna().distinct()
            .orderBy(F.xxhash64(doc_id), doc_id).limit(limit))


def log_ratios(docs: DataFrame, trusted: DataFrame, doc_id: str = "doc_id", text: str = "text") -> np.ndarray:
    """``log p_trusted - log p_corpus`` of every bucket.

    The trusted distribution is smoothed towards the corpus's, so a bucket that
    little trusted text speaks for has a ratio near zero.

    ``trusted`` holds the ids of trusted documents, a bounded set (see
    :func:`trusted_ids`). One pass counts both sides; only the
    :data:`BUCKETS` sums reach the driver.
    """
    flags = trusted.select(F.col(doc_id).alias("_id"), F.lit(True).alias("_trusted"))
    rows = docs.select(F.col(doc_id).alias("_id"), F.col(text).alias("_text"))
    rows = rows.join(F.broadcast(flags), "_id", "left").select("_text", F.col("_trusted").isNotNull().alias("_trusted"))

    def count(batches):
        sums = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            flag = batch.column(1).to_numpy(zero_copy_only=False)
            for first, after, block in text_blocks(batch.column(0)):
                buckets, n = _buckets(block)
                whole = np.ones(len(buckets), bool)
                for short in range(1, _NGRAM):  # the last bytes of a text start no n-gram
                    whole[(block.starts[1:] - short)[np.diff(block.starts) >= short]] = False
                sums[1] += np.bincount(buckets[whole], minlength=BUCKETS)
                whole &= np.repeat(flag[first:after], np.diff(block.starts))
                sums[0] += np.bincount(buckets[whole], minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), *map(pa.array, sums)],
                                         ["bucket", "trusted", "corpus"])

    counted = (rows.mapInArrow(count, "bucket long, trusted long, corpus long")
               .groupBy("bucket").agg(F.sum("trusted"), F.sum("corpus")).collect())
    sums = np.zeros((2, BUCKETS))
    for bucket, *pair in counted:
        sums[:, bucket] = pair
    seen = sums[1] > 0
    ratios = np.zeros(BUCKETS)
    corpus = sums[1, seen] / max(1.0, sums[1].sum())
    ratios[seen] = np.log((sums[0, seen] / corpus + PRIOR_COUNT) / (sums[0].sum() + PRIOR_COUNT))
    return ratios


def _judge(ratios: np.ndarray, column: pa.Array) -> list[np.ndarray]:
    parts = []
    for _, _, block in text_blocks(column):
        counts = rule_counts(block)
        buckets, n = _buckets(block)
        sums = np.concatenate([[0.0], np.cumsum(ratios[buckets])])
        score = (sums[block.starts[:-1] + n] - sums[block.starts[:-1]]) / np.maximum(n, 1)
        words, repeats = counts[0], counts[4]
        failed = (words < MIN_WORDS) | (100 * repeats > MAX_REPEAT_PERCENT * words)
        parts.append([*counts, score, failed, ~failed & (score >= MIN_LOG_RATIO)])
    return [np.concatenate(x) for x in zip(*parts, strict=True)] if parts else [[] for _ in RESULT]


def judge_documents(docs: DataFrame, ratios: np.ndarray, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document its id and the columns :data:`RESULT`: rule counts, score and verdict."""
    return add_text_columns(docs.select(doc_id, text), text, RESULT, lambda: lambda column: _judge(ratios, column))


def keep_good_documents(docs: DataFrame, ratios: np.ndarray, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that pass, with all their columns."""
    return keep_rows(docs, text, lambda: lambda column: _judge(ratios, column)[-1])
