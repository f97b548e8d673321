"""Near-copy groups by SimHash: fingerprints within a few bits of each other link their documents.

A text's fingerprint has a bit set where more than half of its word shingles'
XXH64 hashes have it. Documents with equal fingerprints collapse into one node
first, so thousands of copies of a text cost one row from there on.

Linking different fingerprints has two parts:

* **Shards.** A fingerprint is cut into :data:`BLOCKS` blocks of bits. Two
  fingerprints that differ in at most ``radius`` bits agree in at least
  ``BLOCKS - radius`` whole blocks, so each is sent to one shard for every
  choice of that many blocks, keyed by their value. No link is lost, and a
  shard holds only fingerprints that already share most of their bits.
* **BK-trees.** Each shard builds a tree whose children are keyed by their
  integer Hamming distance to the parent. A search follows only the edges whose
  key lies within ``radius`` of the distance to the node (triangle inequality).
  All fingerprints of the shard go down the tree together, as arrays.

The links are turned into groups by :mod:`fillmark.llm.components`; the
smallest document id of a group names it.

Null and empty texts have fingerprint zero and link like any other. Rows
without an id get their group's name, but never name a group; a group of
such rows alone has a null name. Repeated rows stay repeated. A very long text is
held whole by one task, with eight bytes for each of its words.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fillmark.functions.shipping import ship_by_value
from fillmark.llm.components import connected_components
from fillmark.llm.mapping import add_text_columns
from fillmark.session import shared_dir

ship_by_value(__name__)

SHINGLE_WORDS = 3
RADIUS = 2
SEED = 42
#: Blocks that a fingerprint is cut into; more blocks make more, smaller shards.
BLOCKS = 5

_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text as an unsigned 64-bit integer."""
    words = (text or "").encode().lower().split()  # on bytes, both touch ASCII only
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(joined, SEED)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[:-shingle_words].tolist()]
    ends = (ends[shingle_words - 1 :] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, ends, strict=True)], "<u8")
    octets = hashes.view(np.uint8).reshape(-1, 8)
    counts = np.concatenate([np.bincount(octets[:, k], minlength=256) @ _BITS_OF_BYTE for k in range(8)])
    return int.from_bytes(np.packbits(2 * counts > len(hashes), bitorder="little").tobytes(), "little")


class BKTree:
    """A Burkhard-Keller tree over distinct fingerprints, searched by many at a time."""

    def __init__(self, prints: np.ndarray):
        self.prints = prints
        self.children: list[dict[int, int]] = []
        # Each node takes the first of its fingerprints and hands the others to children by distance.
        waiting = [(None, 0, np.arange(len(prints)))] if len(prints) else []
        self.nodes: list[int] = []
        while waiting:
            parent, distance, members = waiting.pop()
            node = len(self.nodes)
            self.nodes.append(int(members[0]))
            self.children.append({})
            if parent is not None:
                self.children[parent][distance] = node
            rest = members[1:]
            away = np.bitwise_count(prints[rest] ^ prints[members[0]])
            waiting += [(node, int(d), rest[away == d]) for d in np.unique(away)]

    def links(self, radius: int) -> np.ndarray:
        """Pairs (i, j) with i < j of fingerprints within ``radius`` bits that join all that are linked.

        A fingerprint already joined to the node's group through an earlier pair is
        not paired with it again, so there are fewer pairs than fingerprints.
        """
        group = np.arange(len(self.prints))

        def top(i: int) -> int:
            while group[i] != i:
                group[i] = group[group[i]]
                i = int(group[i])
            return i

        pairs = []
        waiting = [(0, np.arange(len(self.prints)))] if self.nodes else []
        while waiting:
            node, seekers = waiting.pop()
            own = self.nodes[node]
            away = np.bitwise_count(self.prints[seekers] ^ self.prints[own]).astype(np.int64)
            for i in seekers[(away <= radius) & (seekers > own)].tolist():
                a, b = top(i), top(own)
                if a != b:
                    group[max(a, b)] = min(a, b)
                    pairs.append((own, i))
            for distance, child in self.children[node].items():
                follow = seekers[np.abs(away - distance) <= radius]
                if len(follow):
                    waiting.append((child, follow))
        return np.array(pairs, np.int64).reshape(-1, 2)


def _shard_keys(print_column: str, radius: int) -> F.Column:
    """One key for every choice of blocks that can stay equal between two linked fingerprints."""
    edges = [64 * k // BLOCKS for k in range(BLOCKS + 1)]
    masks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]
    keys = []
    for number, chosen in enumerate(combinations(masks, BLOCKS - radius)):
        mask = reduce(int.__or__, chosen)
        signed = mask - (1 << 64) if mask >> 63 else mask
        keys.append(F.struct(F.lit(number).alias("choice"), F.col(print_column).bitwiseAND(F.lit(signed)).alias("bits")))
    return F.array(*keys)


def fingerprint_links(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links ``(a, b)`` between distinct fingerprints (column ``print``) of at most ``radius`` different bits.

    They join every fingerprint to all that it reaches, though not each pair directly.
    """
    shards = prints.select("print", F.explode(_shard_keys("print", radius)).alias("shard"))
    keys = shards.groupBy("shard").agg(F.collect_list("print").alias("prints")).where(F.size("prints") > 1)

    def search(batches):
        for batch in batches:
            found = []
            lists = batch.column(0)
            values, offsets = lists.flatten().to_numpy(), np.cumsum([0, *np.asarray(lists.value_lengths())])
            for a, b in zip(offsets, offsets[1:]):
                members = np.sort(values[a:b])
                found.append(members[BKTree(members.view(np.uint64)).links(radius)])
            pairs = np.concatenate([np.zeros((0, 2), np.int64), *found])
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    return keys.select("prints").mapInArrow(search, "a long, b long").distinct()


def _grouped_prints(docs: DataFrame, doc_id: str, text: str, shingle_words: int, radius: int) -> tuple[DataFrame, DataFrame]:
    """Per document ``id`` and ``print``; per distinct print its smallest id ``first_id`` and its group's ``root``."""
    def prints(column: pa.Array) -> list[np.ndarray]:
        values = np.array([fingerprint(t, shingle_words) for t in column.to_pylist()], np.uint64)
        return [values.view(np.int64)]

    shared_dir(docs.sparkSession)  # sets a checkpoint folder where the session has none
    added = T.StructType([T.StructField("print", T.LongType())])
    # The text's digest tells apart rows that share an id.
    rows = docs.select(F.col(doc_id).alias("id"), F.xxhash64(text).alias("digest"), F.col(text).alias("text"))
    # Written once: the texts are hashed a single time though the fingerprints are read twice.
    rows = add_text_columns(rows, "text", added, lambda: prints).checkpoint()
    nodes = rows.groupBy("print").agg(F.min("id").alias("first_id"))
    roots = connected_components(fingerprint_links(nodes, radius))
    groups = nodes.join(roots.withColumnRenamed("node", "print"), "print", "left")
    return rows, groups.select("print", "first_id", F.coalesce("root", "print").alias("root"))


def near_copy_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                     shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """Per document: id, ``fingerprint`` (16 hex digits) and ``component_id``, the smallest id of its group."""
    rows, groups = _grouped_prints(docs, doc_id, text, shingle_words, radius)
    names = groups.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = groups.join(names, "root").select("print", "component_id")
    return rows.join(named, "print").select(
        F.col("id").alias(doc_id), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_of_each_group(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                           shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """One row of ``docs`` for each group, with all its columns: the one with the smallest id, then text digest.

    Rows without an id stand behind those with one.
    """
    rows, groups = _grouped_prints(docs, doc_id, text, shingle_words, radius)
    rank = F.struct(F.col("id").isNull().alias("no_id"), "id", "digest")
    # First within each fingerprint, so that many copies of a text are one row when they meet their group.
    firsts = rows.groupBy("print").agg(F.min(rank).alias("first"))
    firsts = firsts.join(groups.select("print", "root"), "print").groupBy("root").agg(F.min("first").alias("first"))
    chosen = firsts.select(F.col("first.id").alias("chosen_id"), F.col("first.digest").alias("chosen_digest"))
    # The row travels as one column, so that none of its names can clash.
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(doc_id).alias("id"), F.xxhash64(text).alias("digest"))
    kept = whole.join(chosen, F.col("id").eqNullSafe(F.col("chosen_id")) & (F.col("digest") == F.col("chosen_digest")), "left_semi")
    return kept.dropDuplicates(["id", "digest"]).select("row.*")
