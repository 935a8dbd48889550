"""Exact membership from a cascade of Bloom filters.

The first filter encodes the listed keys, the second the other keys that pass
the first, the third the listed keys that pass the second, and so on until none
is left.  For every key of the universe it was built over, the cascade answers
exactly, and a lookup reads one word of each filter.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.llm.shared import materialize

# Listed keys per cascade; a longer list is dealt out to several cascades.
CASCADE_KEYS = 1 << 20
KEYS_PER_WORD = 4
BITS_PER_KEY = 4


def word_and_mask(key: Column, level: int, words: int) -> tuple[Column, Column]:
    """The 64-bit word that a filter keeps for ``key`` and the bits that are set in it."""
    spread = F.xxhash64(key, F.lit(level))
    places = [F.shiftrightunsigned(spread, 6 * i).bitwiseAND(F.lit(63)).cast("int") for i in range(BITS_PER_KEY)]
    bits = [F.call_function("shiftleft", F.lit(1).cast("long"), place) for place in places]
    return F.pmod(F.xxhash64(F.lit(level), key), F.lit(words)), reduce(Column.bitwiseOR, bits)


def bloom_filter(keys: DataFrame, level: int, count: int):
    """A function from a key to whether the filter over ``keys`` holds it; never false for its own keys."""
    words = count // KEYS_PER_WORD + 1
    word, mask = word_and_mask(F.col("key"), level, words)
    filled = {r.word: r.bits for r in keys.groupBy(word.alias("word")).agg(F.bit_or(mask).alias("bits")).collect()}
    # A constant for the optimizer, sent as one string.
    table = F.split(F.lit(",".join(str(filled.get(i, 0)) for i in range(words))), ",").cast("array<bigint>")

    def holds(key: Column) -> Column:
        word, mask = word_and_mask(key, level, words)
        return F.get(table, word.cast("int")).bitwiseAND(mask) == mask

    return holds


def cascade(universe: DataFrame):
    """A function from a key to whether it is listed, exact for every row of ``universe (key, listed)``."""
    levels = []
    while True:
        passed = [holds(F.col("key")) for holds in levels]
        encoded = universe.filter(reduce(Column.__and__, passed, F.col("listed") == (len(levels) % 2 == 0)))
        count = encoded.count()
        if not count:
            break
        levels.append(bloom_filter(encoded, len(levels), count))

    def listed(key: Column) -> Column:
        answer = F.lit(len(levels) % 2 == 1)
        for level in reversed(range(len(levels))):
            answer = F.when(levels[level](key), answer).otherwise(F.lit(level % 2 == 1))
        return answer

    return listed


def listed_keys(rows: DataFrame, keys: str, listed: DataFrame, found: str, size: int = CASCADE_KEYS) -> DataFrame:
    """``rows`` with the array column ``found``: those of its array column ``keys`` that are in ``listed (key)``.

    Null keys are never found.  No join takes place, neither to build the filters nor to ask them.
    """
    universe = materialize(
        rows.select(F.explode(keys).alias("key"), F.lit(False).alias("listed"))
        .unionByName(listed.select("key", F.lit(True).alias("listed")))
        .filter("key IS NOT NULL").groupBy("key").agg(F.max("listed").alias("listed")))
    shares = -(-universe.filter("listed").count() // size) or 1
    rows = rows.withColumn(found, F.array().cast("array<string>"))
    for share in range(shares):
        def mine(key: Column) -> Column:
            return F.pmod(F.xxhash64(F.lit("share"), key), F.lit(shares)) == share

        holds = cascade(universe.filter(mine(F.col("key"))))
        rows = rows.withColumn(found, F.concat(found, F.filter(keys, lambda key: mine(key) & holds(key))))
        if shares > 1:
            rows = materialize(rows)  # so that a task holds the filters of one cascade at a time
    return rows
