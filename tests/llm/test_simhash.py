"""SimHash groups against a brute-force version over all pairs."""

from __future__ import annotations

import re

import numpy as np
import xxhash

from fillmark.llm import simhash
from fillmark.llm.components import connected_components


def fingerprint_plainly(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_plainly(edges, nodes):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_fingerprints():
    texts = [None, "", " \n", "one", "One TWO", "a b c", "A B c d", "É é\tx\x0by", "x y z " * 50, "no break space here now"]
    assert [simhash.fingerprint(t) for t in texts] == [fingerprint_plainly(t) for t in texts]


def test_tree_links_join_what_brute_force_joins():
    rng = np.random.default_rng(3)
    for centres in (1, 4, 200):
        base = rng.integers(0, 1 << 63, centres, dtype=np.uint64)
        prints = base[rng.integers(0, centres, 300)]
        for _ in range(4):
            prints = prints ^ (np.uint64(1) << rng.integers(0, 64, 300, dtype=np.uint64))
        prints = np.unique(prints)
        n = range(len(prints))
        want = [(i, j) for i in n for j in n if i < j and int(prints[i] ^ prints[j]).bit_count() <= 2]
        got = simhash.BKTree(prints).links(2).tolist()
        assert {tuple(p) for p in got} <= set(want)
        assert groups_plainly(got, n) == groups_plainly(want, n)


def test_components(spark):
    rng = np.random.default_rng(4)
    chain = [(i, i + 1) for i in range(60)]
    star = [(1000, 1000 + i) for i in range(1, 80)]
    loose = [tuple(map(int, rng.integers(2000, 2200, 2))) for _ in range(90)]
    edges = chain + star + loose + [(5, 5), (3, 2), (3, 2)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    want = groups_plainly(edges, {n for e in edges for n in e})
    linked = {n for a, b in edges if a != b for n in (a, b)}
    assert got == {n: r for n, r in want.items() if n in linked}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_groups_of_documents(spark):
    rng = np.random.default_rng(7)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = []
    for _ in range(25):
        words = list(rng.choice(vocabulary, 120))
        texts.append(" ".join(words))
        for _ in range(int(rng.integers(0, 8))):  # near copies with a word or two changed, and exact ones
            if rng.random() < 0.7:
                words[int(rng.integers(0, 120))] = str(rng.choice(vocabulary))
            texts.append(" ".join(words))
    texts += [None, "", "  ", "tiny", "TINY", "tiny"]
    rows = [(1000 - i, t, i % 3, "x") for i, t in enumerate(texts)] + [(1000, texts[0], 0, "x"), (None, texts[0], 0, "x"),
                                                                     (None, "a text of its own", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id int, print string")
    got = simhash.near_copy_groups(docs).collect()
    assert len(got) == len(rows)
    prints = [fingerprint_plainly(t) for _, t, *_ in rows]
    n = range(len(rows))
    links = [(i, j) for i in n for j in n if i < j and (prints[i] ^ prints[j]).bit_count() <= 2]
    root = groups_plainly(links, n)
    names = {g: min((rows[i][0] for i in n if root[i] == g and rows[i][0] is not None), default=None) for g in set(root.values())}
    want = [(str(rows[i][0]), f"{prints[i]:016x}", names[root[i]]) for i in n]
    assert sorted((str(r.doc_id), r.fingerprint, r.component_id) for r in got) == sorted(want, key=str)
    kept = simhash.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == sorted(x for x in names.values() if x is not None)
    assert [r.text for r in kept.where("doc_id IS NULL").collect()] == ["a text of its own"]


def test_every_group_keeps_one_row_whatever_the_ids(spark):
    one, two, three = (" ".join(f"{k}{i}" for i in range(50)) for k in ("a", "b", "c"))
    rows = [(1, one), (1, two), (2, two), (2, one), (None, three), (None, three), (3, one), (1, one)]
    kept = simhash.keep_one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.text, r.doc_id) for r in kept) == [(one, 1), (two, 1), (three, None)]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_copy_groups(docs).count() == 0
    assert simhash.keep_one_of_each_group(docs).count() == 0


def test_column_names_cannot_clash(spark):
    names = "doc_id text _id _chosen _digest id digest print row root chosen_id chosen_digest".split()
    docs = spark.createDataFrame([(k, "one text" if k < 3 else "something else here", *"abcdefghij") for k in range(5)], names)
    kept = simhash.keep_one_of_each_group(docs)
    assert kept.columns == names
    assert sorted(map(tuple, kept.collect())) == [(0, "one text", *"abcdefghij"), (3, "something else here", *"abcdefghij")]
