"""Removing long passages that occur more than once anywhere in a corpus.

A byte goes when a string of ``length`` bytes that covers it starts at another
place too.  Each such string is a suffix's beginning, so the suffixes are put
into buckets, as a suffix array's construction does: first by a shared q-gram,
then, bucket by bucket, by what lies at further offsets.  A bucket's identifier
is reused in the next round, and a suffix that is alone in its bucket is done.

To keep far fewer rows than bytes, neighbouring suffixes travel together.  The
byte group with the least hash near the middle of a string anchors it, and equal
strings have equal anchors.  The suffixes of one anchor differ only in how far
before it they start.  All of them contain the ``core``, the q-gram around the
anchor, and all lie in the ``whole`` from the first one's start to the last
one's end:

- if no other place has the same core, none of the strings is repeated;
- if another place has the same whole, all of them are;
- otherwise the block is split into smaller ones, down to single strings.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from functools import reduce
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermill.llm.shared import join_groups, materialize, read_table, shared_files

PASSAGE_BYTES = 400
# Hash slots that tell which texts a join can leave out: at most so many rows are broadcast.
SLOTS = 1 << 20
# Two hashes name a text; copies share them, as the same strings are repeated in them.
KEY = ["key", "second_key"]
BLOCKS = T.ArrayType(T.StructType().add("anchor", "integer").add("first", "integer").add("last", "integer")
                     .add("core", "long").add("whole", "binary"))
SPANS = T.ArrayType(T.StructType().add("start", "integer").add("end", "integer"))


def margin(length: int) -> int:
    """How far from both ends of a string its anchor lies at least; the core has twice as many bytes."""
    return max(8, length * 9 // 50)


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the eight bytes at each place."""
    grams = data.astype(np.uint64)
    for held in (1, 2, 4):
        grams = grams[:-held] | (grams[held:] << np.uint64(8 * held))
    grams ^= grams >> np.uint64(29)
    grams *= np.uint64(0x9E3779B97F4A7C15)
    return grams


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbours, from running minima of blocks that meet inside them."""
    blocks = np.append(values, np.full(-len(values) % width, np.iinfo(values.dtype).max, values.dtype))
    blocks = blocks.reshape(-1, width)
    forward = np.minimum.accumulate(blocks, 1).ravel()
    backward = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(backward[:len(values) - width + 1], forward[width - 1:len(values)])


def anchors(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The anchors of all strings of ``length`` bytes, and the first and last start of the strings of each."""
    if len(text) < length:
        return (np.zeros(0, np.int64),) * 3
    edge = margin(length)
    grams = gram_hashes(np.frombuffer(text, np.uint8))
    # The place in the low half makes the first of equal hashes the least.
    grams = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    least = sliding_minimum(grams[edge:len(text) - edge + 1], length - 2 * edge + 1) & np.uint64(0xFFFFFFFF)
    first = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
    return least[first].astype(np.int64), first, np.append(first[1:], len(least)) - 1


def split(anchor: np.ndarray, first: np.ndarray, last: np.ndarray, size: int, length: int):
    """Cut the strings of each anchor into blocks of ``size``, by their distance from it: also the block's number."""
    edge = margin(length)
    low, high = (anchor - last - edge) // size, (anchor - first - edge) // size
    counts = high - low + 1
    number = np.arange(counts.sum()) - np.repeat(counts.cumsum() - counts - low, counts)
    anchor, first, last = (np.repeat(column, counts) for column in (anchor, first, last))
    nearest = anchor - edge - number * size
    return anchor, np.maximum(first, nearest - size + 1), np.minimum(last, nearest), number


def blocks_of(text: bytes, held, size: int, length: int):
    """The blocks of one text, with the identifiers of their cores and wholes."""
    anchor, first, last, number = split(*held, size, length)
    edge = margin(length)
    nearest = anchor - edge - number * size
    furthest = np.maximum(nearest - size + 1, anchor - length + edge)
    cores, wholes = [], []
    for a, f, e, n, start, end in zip(*(column.tolist() for column in (
            anchor, first, last + length, number, nearest, furthest + length))):
        cores.append(blake2b(text[start:end], digest_size=8, salt=n.to_bytes(4, "little")).digest())
        wholes.append(blake2b(text[f:e], digest_size=16, salt=(a - f).to_bytes(4, "little")).digest())
    return anchor, first, last, b"".join(cores), b"".join(wholes)


def list_array(counts: np.ndarray, fields: dict[str, pa.Array]) -> pa.Array:
    values = pa.StructArray.from_arrays([*fields.values()], [*fields])
    return pa.ListArray.from_arrays(np.append(0, counts.cumsum()).astype(np.int32), values)


def held_blocks(column: pa.Array) -> Iterator[tuple[np.ndarray, ...]]:
    """The fields of each row's structs as arrays, which are empty for a null row."""
    fields = [field.to_numpy(zero_copy_only=False).astype(np.int64) for field in column.flatten().flatten()]
    ends = pc.list_value_length(column).fill_null(0).to_numpy(zero_copy_only=False).cumsum()
    for start, end in zip(np.append(0, ends[:-1]), ends):
        yield tuple(field[start:end] for field in fields)


def identified_blocks(size: int, length: int, whole_text: bool):
    """A column function from texts, and the blocks still open in them, to smaller blocks."""
    def identify(texts: pa.Array, held: Iterator) -> pa.Array:
        found = [blocks_of(text, blocks, size, length) for text, blocks in zip(texts, held)]
        anchor, first, last = (np.concatenate([np.zeros(0, np.int64), *(row[i] for row in found)]) for i in range(3))
        whole = pa.Array.from_buffers(pa.binary(), len(anchor), [
            None, pa.py_buffer(np.arange(0, 16 * len(anchor) + 1, 16, np.int32)),
            pa.py_buffer(b"".join(row[4] for row in found))])
        return list_array(np.array([len(row[0]) for row in found], np.int64), {
            "anchor": pa.array(anchor, pa.int32()), "first": pa.array(first, pa.int32()),
            "last": pa.array(last, pa.int32()),
            "core": pa.array(np.frombuffer(b"".join(row[3] for row in found), np.int64)), "whole": whole})

    def all_blocks(texts: pa.Array) -> pa.Array:
        texts = texts.to_pylist()
        return identify(texts, (anchors(text, length) for text in texts))

    def open_blocks(texts: pa.Array, held: pa.Array) -> pa.Array:
        return identify(texts.to_pylist(), held_blocks(held))

    return F.arrow_udf(all_blocks if whole_text else open_blocks, BLOCKS)


def settle(blocks: DataFrame, written: Callable[[DataFrame], DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Stretches of starts whose strings are all repeated, and the blocks to split further.

    Buckets are counted before anything is joined, so a passage that a large
    part of all texts share is one row by then.  Of blocks with the same whole
    one goes on, for others to be compared with.
    """
    total = blocks.count()
    wholes = written(blocks.groupBy("core", "whole").agg(F.count("*").alias("places")))
    cores = written(wholes.groupBy("core").agg(F.sum("places").alias("near"),
                                               F.count_if(F.col("places") == 1).alias("single")).filter("near > 1"))
    shared = written(join_groups(wholes, cores, ["core"], "near", total).drop("near"))
    found = written(join_groups(blocks, shared, ["core", "whole"], "places", total))
    return (found.filter("places > 1").select(*KEY, "first", "last"),
            found.filter("single > 0").select(*KEY, "anchor", "first", "last", "whole").dropDuplicates(["whole"]))


def with_found(texts: DataFrame, found: DataFrame, total: int, how: str = "inner") -> DataFrame:
    """Join texts to what was found in some of them; only texts in the hash slots of those are shuffled."""
    slot = F.pmod("key", F.lit(SLOTS)).alias("slot")
    slots = F.broadcast(materialize(found.select(slot).distinct()))
    texts = texts.select("*", slot)
    joined = join_groups(texts.join(slots, "slot", "left_semi"), found, KEY, "copies", total, how=how)
    if how == "left":
        joined = joined.unionByName(texts.join(slots, "slot", "left_anti"), allowMissingColumns=True)
    return joined.drop("slot", "copies")


@F.arrow_udf(SPANS)
def merged_spans(column: pa.Array) -> pa.Array:
    """Spans in order, those that overlap or touch made into one."""
    counts, starts, ends = [], [], []
    for start, end in held_blocks(column):
        order = np.argsort(start)
        start, end = start[order], np.maximum.accumulate(end[order])
        fresh = np.append(True, start[1:] > end[:-1])[:len(start)]
        starts.append(start[fresh])
        ends.append(end[np.append(fresh[1:], True)[:len(end)]])
        counts.append(len(starts[-1]))
    none = np.zeros(0, np.int64)
    return list_array(np.array(counts, np.int64), {"start": pa.array(np.concatenate([none, *starts]), pa.int32()),
                                                   "end": pa.array(np.concatenate([none, *ends]), pa.int32())})


@F.arrow_udf(T.BinaryType())
def without_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """The bytes of each text outside its spans."""
    kept = []
    for text, (start, end) in zip(texts.to_pylist(), held_blocks(spans)):
        kept.append(None if text is None else
                    b"".join(text[e:s] for e, s in zip([0, *end.tolist()], [*start.tolist(), len(text)])))
    return pa.array(kept, pa.binary())


def repeated_spans(texts: DataFrame, copies: DataFrame, length: int, total: int) -> DataFrame:
    """The merged ``spans`` of every text of ``texts`` that holds a repeated string, and its number of ``copies``."""
    width = length - 2 * margin(length) + 1
    found = []
    with ExitStack() as files:
        def written(df: DataFrame) -> DataFrame:
            return files.enter_context(shared_files(df))

        blocks = texts.select(*KEY, identified_blocks(width, length, True)("body").alias("blocks"))
        for size in (width, math.isqrt(width), 1):
            if found:
                held = still.groupBy(KEY).agg(F.collect_set(F.struct("anchor", "first", "last")).alias("held"))
                # Of copies one is enough, as what they share has been found.
                blocks = with_found(texts, written(held.join(copies, KEY)), total).select(
                    *KEY, identified_blocks(size, length, False)("body", "held").alias("blocks")).dropDuplicates(KEY)
            repeated, still = settle(written(blocks).select(*KEY, F.inline("blocks")), written)
            found.append(repeated.select(*KEY, F.col("first").alias("start"), (F.col("last") + length).alias("end")))
        spans = reduce(DataFrame.unionByName, found).groupBy(KEY).agg(
            F.collect_set(F.struct("start", "end")).alias("spans"))
        return materialize(spans.join(copies, KEY).withColumn("spans", merged_spans("spans")))


def remove_repeated(documents: DataFrame, length: int = PASSAGE_BYTES) -> DataFrame:
    """One row per document: ``doc_id, text_bytes, spans, kept``.

    ``spans`` are the stretches of the text's UTF-8 bytes that strings of
    ``length`` bytes (24 or more) cover which start at another place too, in the
    same document or another one; ``kept`` holds the other bytes, and may begin
    or end within a character.  All copies of a passage go, the first one as
    well.  A null text is empty; repeated rows are copies of each other; other
    columns are ignored.
    """
    if length < 24:
        raise ValueError("passages need 24 bytes or more")
    body = F.coalesce("text", F.lit("")).cast("binary")
    texts = documents.select("doc_id", body.alias("body"), F.xxhash64(body).alias("key"),
                             F.xxhash64(F.lit(1), body).alias("second_key"))
    long = texts.filter(F.octet_length("body") >= length).select(*KEY, "body")
    copies = materialize(long.groupBy(KEY).agg(F.count("*").alias("copies")))
    total = documents.count()
    joined = with_found(texts, repeated_spans(long, copies, length, total), total, "left")
    cut = without_spans(F.when(F.col("spans").isNotNull(), F.col("body")), "spans")
    return joined.select("doc_id", F.octet_length("body").cast("long").alias("text_bytes"),
                         F.coalesce("spans", F.array().cast(SPANS)).alias("spans"),
                         F.coalesce(cut, "body").alias("kept"))


def documents_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """How much of every document repeats passages of 400 bytes, and a digest of what remains."""
    found = remove_repeated(read_table(spark, tables, "documents"))
    return found.select("doc_id", F.col("text_bytes").alias("n_bytes"),
                        (F.col("text_bytes") - F.octet_length("kept")).alias("n_removed"),
                        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
