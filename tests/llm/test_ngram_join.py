import random
import re

import numpy as np
import pytest

from ordermill.llm import ngram_join
from ordermill.llm.components import components, links_between
from ordermill.llm.ngram_join import (
    DEPTH, TREES, candidate_links, near_duplicates, prefix_length, shingles, tree_labels)


def altered_copy(items: np.ndarray, similarity: float, random: np.random.Generator) -> np.ndarray:
    """A set of the same size that is just similar enough."""
    kept = int(np.ceil(2 * len(items) * similarity / (1 + similarity) - 1e-9))
    return np.append(random.permutation(items)[:kept], random.integers(0, 2 ** 64, len(items) - kept, np.uint64))


def shared_depths(items: np.ndarray, similarity: float, copies: int) -> list[int]:
    """For each of some altered copies, the longest prefix that it shares with the original in any tree."""
    random = np.random.default_rng(items[:1])
    items = random.permutation(items)
    label = tree_labels(items).view(np.uint8).reshape(TREES, DEPTH)[:, ::-1]
    depths = []
    for _ in range(copies if len(items) else 0):
        other = tree_labels(altered_copy(items, similarity, random)).view(np.uint8).reshape(TREES, DEPTH)[:, ::-1]
        depths.append(int((label == other).cumprod(1).sum(1).max()))
    return depths


def runs(text):
    words = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
    n = min(5, len(words))
    return {tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if words else set()


def brute(rows):
    sets = {i: runs(t) for i, t in rows}
    near = {i: {j for j in sets if j != i and sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])}
            for i in sets}
    found = {}
    for i in sorted(sets):
        waiting = [i]
        while waiting:
            j = waiting.pop()
            if j not in found:
                found[j] = i
                waiting += near[j]
    return {i: (found[i], len(near[i])) for i in sets}


@pytest.mark.parametrize("block", [512, 7])
def test_same_as_comparing_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(ngram_join, "BLOCK_DOCUMENTS", block)
    rng = random.Random(4)
    texts = [None, "", "...", "two words", "Two, WORDS!", "two  other", "é è ê ë ē", "x " * 9000]
    for group in range(12):
        base = [f"w{rng.randrange(500)}" for _ in range(120)]
        for _ in range(10):
            copy = list(base)
            for _ in range(rng.choice([0, 1, 1, 2, 4])):
                copy[rng.randrange(120)] = f"n{rng.randrange(99)}"
            texts.append(" ".join(copy))
    rows = list(enumerate(texts))
    documents = spark.createDataFrame([(i, t, 1, "x") for i, t in rows + rows[20:30]],
                                      "doc_id long, text string, size int, node string").repartition(5)
    found = near_duplicates(documents).collect()
    assert len(found) == len(rows) + 10
    assert {r.doc_id: (r.class_id, r.n_links) for r in found} == brute(rows)


def test_missing_ids_and_empty_table(spark):
    schema = "doc_id long, text string"
    rows = [(None, "a b c d e f"), (4, "a b c d e f"), (None, "g h"), (5, "i j")]
    found = near_duplicates(spark.createDataFrame(rows, schema)).collect()
    assert {(r.doc_id, r.class_id) for r in found} >= {(4, 4), (5, 5)}
    assert near_duplicates(spark.createDataFrame([], schema)).collect() == []


def test_shingles_follow_the_words_only():
    assert len(shingles("a b c d e f")) == 2
    assert (shingles("A, b?c  d\ne...F") == shingles("a b c d e f ")).all()
    assert not len(np.intersect1d(shingles("ab c d e f"), shingles("a bc d e f")))


def test_components_of_a_long_chain(spark):
    order = random.Random(1).sample(range(200), 200)
    edges = spark.createDataFrame([*zip(order, order[1:]), (500, 501)], "node long, other long")
    assert {r.node: r.component for r in components(edges).collect()} == dict.fromkeys(range(200), 0) | {500: 500, 501: 500}


def test_only_links_between_components_are_followed_further(spark):
    pairs = [(a, b) for a in range(30) for b in range(a)] + [(a, b) for a in range(40, 50) for b in range(30)]
    names = spark.createDataFrame([(n, 0 if n < 30 else 40) for n in [*range(30), *range(40, 50)]], "node long, component long")
    links = links_between(spark.createDataFrame(pairs, "node long, other long"), names)
    assert [tuple(row) for row in links.collect()] == [(40, 0)]


@pytest.mark.parametrize("seed", range(3))
def test_components_of_random_graphs(spark, seed):
    rng = random.Random(seed)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)]
    name = {node: node for edge in edges for node in edge}
    for a, b in edges:
        a, b = sorted((name[a], name[b]))
        name = {node: a if n == b else n for node, n in name.items()}
    found = components(spark.createDataFrame(edges, "node long, other long")).collect()
    assert sorted(map(tuple, found)) == sorted(name.items())


@pytest.mark.parametrize("prefix", [8, 2, 1])
def test_documents_below_one_node_of_the_trie_are_tied(spark, prefix):
    rng = random.Random(prefix)
    labels = {node: [rng.choice([-5, rng.randrange(-2 ** 63, 2 ** 63), rng.randrange(9) << 44]) for _ in range(3)]
              for node in range(400)}
    rows = spark.createDataFrame([*labels.items()], "doc_id long, labels array<long>")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # several stretches of the trie
    try:
        links = [tuple(row) for row in candidate_links(rows, prefix).collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")

    def partition(edges):
        name = {node: node for node in labels}
        for a, b in edges:
            a, b = sorted((name[a], name[b]))
            name = {node: a if n == b else n for node, n in name.items()}
        return name

    below = {}
    for node, own in labels.items():
        for tree, label in enumerate(own):
            below.setdefault((tree, label >> 8 * (8 - prefix)), []).append(node)
    assert partition(links) == partition((nodes[0], node) for nodes in below.values() for node in nodes[1:])


def test_prefixes_shorten_until_altered_copies_are_found():
    rng = random.Random(6)
    lengths = [prefix_length(similarity) for similarity in (0.95, 0.8, 0.6)]
    assert lengths == sorted(lengths, reverse=True) and lengths[0] == 8 and lengths[2] < lengths[1] < 8
    others = [shingles(" ".join(f"v{rng.randrange(5000)}" for _ in range(150))) for _ in range(40)]
    depths = [depth for items in others for depth in shared_depths(items, 0.8, 50)]
    assert sum(depth >= lengths[1] for depth in depths) >= 0.997 * len(depths)


def test_altered_copies_are_just_similar_enough():
    rng = np.random.default_rng(3)
    for size in (1, 4, 9, 100, 333):
        items = np.unique(rng.integers(0, 2 ** 64, size, np.uint64))
        both = len(np.intersect1d(items, altered_copy(items, 0.8, rng)))
        assert both / (2 * size - both) >= 0.8 > (both - 1) / (2 * size - both + 1)


def test_near_copies_have_few_links_whatever_the_number_of_trees(spark):
    rng = random.Random(8)
    common = [rng.randrange(-2 ** 63, 2 ** 63) for _ in range(24)]
    # In each tree one copy in ten is below some other node; the last two hashes of all labels differ.
    labels = [(node, [label >> 16 << 16 | rng.randrange(1 << 16) if rng.random() < 0.9 else rng.randrange(-2 ** 63, 2 ** 63)
                      for label in common])
              for node in rng.sample(range(10 ** 6), 2000)]
    links = candidate_links(spark.createDataFrame(labels, "doc_id long, labels array<long>").coalesce(1), 6)
    assert links.count() < 6 * 2000
