"""Near-duplicate documents: all pairs whose five-word shingles have a Jaccard similarity of 0.8 or more.

A MinHash LSH forest proposes the pairs.  In each tree a document has a label of
eight hashes, and the sorted labels are a trie: documents below one of its nodes
share a prefix and are candidates.  Whole labels miss many pairs, so prefixes are
as short as the target recall at the threshold needs.  Documents tied by candidates form clusters; within
a cluster all pairs are verified on their whole shingle sets, block by block, so
that a task holds two blocks at most and emits counts and spanning links instead
of pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermill.llm.components import components
from ordermill.llm.shared import join_groups, materialize, read_table
from ordermill.llm.words import WORD_BYTES

SHINGLE_WORDS = 5
SIMILARITY = 0.8
RECALL = 0.999
TREES = 24
DEPTH = 8  # hashes of a label
LEVEL_BITS = 64 // DEPTH
# Documents and shingles of a block at most, on average.
BLOCK_DOCUMENTS = 512
BLOCK_SHINGLES = 1 << 21
COLUMNS = 4096
ROWS_AT_ONCE = 128  # so that the products stay in the processor's cache
BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xBF58476D1CE4E5B9)


@lru_cache(maxsize=4)
def powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``2 ** bits`` powers of the base and of its inverse, modulo ``2 ** 64``."""
    def of(base: int) -> np.ndarray:
        factors = np.full(1 << bits, base, np.uint64)
        factors[0] = 1
        return np.multiply.accumulate(factors)

    return of(BASE), of(pow(BASE, -1, 2 ** 64))


def shingles(text: str | None, words: int = SHINGLE_WORDS) -> np.ndarray:
    """Hashes of all runs of ``words`` words, sorted and each once; a shorter text is one run."""
    characters = np.frombuffer((" " + (text or "")).encode().translate(WORD_BYTES) + b" ", np.uint8)
    inside = characters != 0x20
    characters = characters[inside | np.append(False, inside[:-1])]  # one space after each word
    ends = np.flatnonzero(characters == 0x20)
    if not len(ends):
        return np.zeros(0, np.uint64)
    starts = np.append(0, ends[:-1] + 1)
    words = min(words, len(ends))
    up, down = powers(max(16, len(characters).bit_length()))
    upto = np.append(np.uint64(0), np.cumsum((characters.astype(np.uint64) + np.uint64(1)) * up[:len(characters)]))
    starts, ends = starts[:len(starts) - words + 1], ends[words - 1:]
    hashes = (upto[ends] - upto[starts]) * down[starts]
    return np.unique((hashes ^ (hashes >> np.uint64(31))) * _MIX)


def min_hashes(items: np.ndarray, count: int, seed: int = 1) -> np.ndarray:
    """The smallest of the items under each of ``count`` hash functions."""
    factors = np.random.default_rng(seed).integers(0, 2 ** 63, count, np.uint64) * np.uint64(2) + np.uint64(1)
    least = np.full(count, np.iinfo(np.uint64).max)
    for start in range(0, len(items), ROWS_AT_ONCE):
        least = np.minimum(least, (items[start:start + ROWS_AT_ONCE, None] * factors).min(0))
    return least


def set_hash(items: np.ndarray) -> tuple[int | None, int | None]:
    """128 bits that tell shingle sets apart; none for an empty set."""
    digest = hashlib.blake2b(items.tobytes(), digest_size=16).digest()
    return tuple(np.frombuffer(digest, np.int64).tolist()) if len(items) else (None, None)


def tree_labels(items: np.ndarray) -> np.ndarray:
    """The label of a shingle set in every tree: 64 bits, the first hash in the leading ones."""
    hashes = (min_hashes(items, TREES * DEPTH) * _MIX) >> np.uint64(64 - LEVEL_BITS)
    return hashes.astype(np.uint8).view(">i8").astype(np.int64)


def signatures(texts: pa.Array) -> pa.Array:
    """Of each text a 128-bit hash of its shingle set, the set's size and its label in every tree."""
    high, low, sizes, labels = [], [], [], []
    for text in texts:
        items = shingles(text.as_py())
        digest = set_hash(items)
        high.append(digest[0])
        low.append(digest[1])
        sizes.append(len(items))
        labels.append(tree_labels(items) if len(items) else [])
    return pa.StructArray.from_arrays(
        [pa.array(high, pa.int64()), pa.array(low, pa.int64()), pa.array(sizes, pa.int64()),
         pa.array(labels, pa.list_(pa.int64()))], ["high", "low", "size", "labels"])


def prefix_length(similarity: float, recall: float = RECALL) -> int:
    """The longest prefix by which pairs at the threshold are found with the target recall.

    Two sets share a MinHash with a probability equal to their similarity, so a
    tree finds a pair by a prefix of ``n`` hashes with the ``n``-th power of it.
    """
    return max((length for length in range(1, DEPTH + 1) if 1 - (1 - similarity ** length) ** TREES >= recall), default=1)


def subtree_links(prefix: int):
    """Links from documents to the smallest one below the same node of a sorted trie.

    Near copies are mostly below one node in every tree, and there have the
    same smallest document, so that all trees give them few different links.  A task sees a stretch of the trie.  Its first and its last row come out
    without ``other``, as their subtrees may go on in other stretches.
    """
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(tree, key, node, other) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(tree, pa.int32()), pa.array(key, pa.int64()),
                                               pa.array(node, pa.int64()), pa.array(other, pa.int64())],
                                              ["tree", "key", "node", "other"])

        before = None  # tree, key and a document of the subtree that is open
        for batch in batches:
            if not len(batch):
                continue
            tree, label, node = (batch[name].to_numpy() for name in ("tree", "label", "node"))
            key = label >> (64 - prefix * LEVEL_BITS)
            if before is None:
                before = tree[0], key[0], node[0]
                yield rows(tree[:1], key[:1], node[:1], [None])
            opens = np.flatnonzero(np.append(True, (tree[1:] != tree[:-1]) | (key[1:] != key[:-1])))
            least = np.minimum.reduceat(node, opens)
            if (tree[0], key[0]) == before[:2]:
                yield rows(tree[:1], key[:1], least[:1], [before[2]])
            before = tree[-1], key[-1], least[-1]
            other = np.repeat(least, np.diff(np.append(opens, len(node))))
            linked = other != node
            yield rows(tree[linked], key[linked], node[linked], other[linked])
        if before is not None:
            yield rows(*([value] for value in before), [None])

    return link


def candidate_links(representatives: DataFrame, prefix: int) -> DataFrame:
    """``node, other``: links that tie all documents together that share a prefix in some tree."""
    order = ["tree", "label", "node"]
    forest = (representatives.select(F.posexplode("labels").alias("tree", "label"), F.col("doc_id").alias("node"))
              .repartitionByRange(*order).sortWithinPartitions(*order))
    links = materialize(forest.mapInArrow(subtree_links(prefix), "tree int, key long, node long, other long"))
    # Two rows of each task.
    ends = links.filter("other IS NULL").withColumn("other", F.min("node").over(Window.partitionBy("tree", "key")))
    return (links.filter("other IS NOT NULL").unionByName(ends).filter("node != other")
            .select("node", "other").distinct())


def shared_items(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many items each set on the left shares with each on the right."""
    sets = left + right
    items, column = np.unique(np.concatenate(sets), return_inverse=True)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    held = np.bincount(column)
    number = np.cumsum(held > 1) - 1  # an item of one set alone is shared with none
    row, column = row[held[column] > 1], number[column[held[column] > 1]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    counts = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, number[-1] + 1 if len(number) else 0, COLUMNS):
        some = slice(*np.searchsorted(column, [start, start + COLUMNS]))
        table = np.zeros((len(sets), COLUMNS), np.float32)
        table[row[some], column[some] - start] = 1
        counts += table[:len(left)] @ table[len(left):].T
    return counts


def verify_blocks(similarity: float):
    """Links within a block, or between two blocks, of one cluster."""
    def verify(members: pa.Table) -> pa.Table:
        members = members.take(np.unique(members["node"].to_numpy(), return_index=True)[1])  # repeated rows
        part, first, second = (members[name].to_numpy() for name in ("part", "first", "second"))
        nodes, copies = members["node"].to_numpy(), members["copies"].to_numpy()
        items = [row.values.to_numpy() for row in members["items"]]
        left, right = np.flatnonzero(part == first), np.flatnonzero(part == second)
        sizes = np.array([len(s) for s in items])
        both = shared_items([items[i] for i in left], [items[i] for i in right])
        either = sizes[left][:, None] + sizes[right][None, :] - both
        linked = (both >= similarity * either - 1e-6) & (left[:, None] != right[None, :])
        links = np.zeros(len(nodes), np.int64)
        links[left] += linked @ copies[right]
        if first[0] != second[0]:
            links[right] += copies[left] @ linked
        return pa.table({"node": nodes, "links": links, "other": least_linked(nodes, left, right, linked)})

    return verify


def least_linked(nodes: np.ndarray, left: np.ndarray, right: np.ndarray, linked: np.ndarray) -> np.ndarray:
    """For each node the smallest one that links lead to."""
    least, none = nodes.copy(), np.iinfo(np.int64).max
    while True:
        before = least.copy()
        least[left] = np.minimum(least[left], np.where(linked, least[right][None, :], none).min(1, initial=none))
        least[right] = np.minimum(least[right], np.where(linked, least[left][:, None], none).min(0, initial=none))
        if (least == before).all():
            return least


def shingle_sets(texts: pa.Array) -> pa.Array:
    """The shingles of each text, and half of the hash that tells sets apart."""
    items = [shingles(text.as_py()) for text in texts]
    return pa.StructArray.from_arrays(
        [pa.array([s.view(np.int64) for s in items], pa.list_(pa.int64())),
         pa.array([set_hash(s)[0] for s in items], pa.int64())], ["items", "found"])


def verified_links(documents: DataFrame, members: DataFrame, similarity: float) -> DataFrame:
    """``node, links, other`` for the ``members (node, component, high, size, copies)`` of clusters.

    ``links`` counts documents, copies included; ``other`` is a node that links lead to, or the node itself.
    """
    clusters = materialize(members.groupBy("component").agg(
        F.count("*").alias("members"),
        F.ceil(F.greatest(F.count("*") / BLOCK_DOCUMENTS, F.sum("size") / BLOCK_SHINGLES)).alias("parts")))
    placed = join_groups(members, clusters, ["component"], "members", members.count())
    sets = F.arrow_udf(shingle_sets, "items array<long>, found long")
    blocks = (placed.join(documents.select(F.col("doc_id").alias("node"), "text"), "node")
              .withColumn("set", sets("text")).filter("set.found = high")
              .withColumn("part", F.pmod(F.xxhash64("node"), "parts"))
              .withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
              .select("component", "node", "copies", "set.items", "part", F.least("part", "with").alias("first"),
                      F.greatest("part", "with").alias("second")))
    found = blocks.groupBy("component", "first", "second").applyInArrow(
        verify_blocks(similarity), "node long, links long, other long")
    return materialize(found)


def near_duplicates(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row per document: ``doc_id, class_id, n_links``.

    ``n_links`` counts the other documents whose shingles have at least the
    given Jaccard similarity, copies included, and ``class_id`` is the smallest
    id that such links lead to.  Words are runs of letters, digits and characters
    beyond ASCII, whatever their case.  A text of fewer than five words is one
    shingle; one without words, or null, is similar to none.  Rows with the same id and
    words are one document; rows without an id take no part, unless as copies.
    """
    sign = F.arrow_udf(signatures, "high long, low long, size long, labels array<long>")
    signs = materialize(documents.select("doc_id", sign("text").alias("sign")).select("doc_id", "sign.*"))
    copies = materialize(signs.filter("high IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", "high", "low")
                         .distinct().groupBy("high", "low")
                         .agg(F.min("doc_id").alias("node"), F.count("*").alias("copies")))
    firsts = materialize(signs.join(copies.withColumnRenamed("node", "doc_id"), ["doc_id", "high", "low"])
                         .dropDuplicates(["doc_id"]))
    links = candidate_links(firsts, prefix_length(similarity))
    members = materialize(components(links).join(
        firsts.select(F.col("doc_id").alias("node"), "high", "size", "copies"), "node"))
    found = verified_links(documents, members, similarity)
    classes = components(found.filter("node != other").select("node", "other"))
    linked = (copies.join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
              .join(classes, "node", "left")
              .select("high", "low", F.coalesce("component", "node").alias("class_id"), "copies",
                      (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    known = join_groups(signs.filter("high IS NOT NULL").select("doc_id", "high", "low"), materialize(linked),
                        ["high", "low"], "copies", signs.count())
    alone = signs.filter("high IS NULL").select("doc_id", F.col("doc_id").alias("class_id"),
                                                F.lit(0).cast("long").alias("n_links"))
    return known.select("doc_id", "class_id", "n_links").unionByName(alone)


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with the class of its near-duplicates and its number of links."""
    return near_duplicates(read_table(spark, tables, "documents"))
