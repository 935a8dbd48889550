"""Turning documents into fill-in-the-middle examples and back.

Two cuts part a text into prefix, middle and suffix.  A sentinel goes before
each part, and the parts are exchanged within one buffer: turning a stretch
around as a whole, and each of its two halves as well, swaps the halves.  The
same rotations in reverse order restore the text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermill.llm.shared import read_table

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
SENTINELS = (PREFIX, SUFFIX, MIDDLE)
# The order of the parts: prefix, suffix, middle or suffix, prefix, middle.
PSM, SPM, PLAIN = "psm", "spm", "plain"
EXAMPLE = (T.StructType().add("output", "binary").add("prefix_chars", "long").add("middle_chars", "long"))
SEED = 7


def exchange(buffer: bytearray, start: int, middle: int, end: int) -> None:
    """Swap ``buffer[start:middle]`` with ``buffer[middle:end]`` in place, by three reversals."""
    view = np.frombuffer(buffer, np.uint8)
    for first, last in ((start, middle), (middle, end), (start, end)):
        view[first:last] = view[first:last][::-1]


def line_end(text: bytes, lines: int) -> int:
    """The place after the first ``lines`` lines."""
    place = 0
    for _ in range(lines):
        place = text.find(b"\n", place) + 1
        if not place:
            return len(text)
    return place


def rearrange(text: bytes, form: str, first: int, second: int) -> bytearray:
    """The example of a text that is cut at two places."""
    buffer = bytearray(text)
    buffer[second:second] = SUFFIX
    buffer[first:first] = MIDDLE
    buffer[0:0] = PREFIX
    middle, suffix = first + len(PREFIX), second + len(PREFIX) + len(MIDDLE)
    exchange(buffer, middle, suffix, len(buffer))
    if form == SPM:
        exchange(buffer, 0, middle, middle + len(buffer) - suffix)
    return buffer


def restore(example: bytes, form: str) -> bytes:
    """The text that an example was made of."""
    if form == PLAIN:
        return example
    buffer = bytearray(example)
    middle = buffer.index(MIDDLE)
    if form == SPM:
        exchange(buffer, 0, buffer.index(PREFIX), middle)
    suffix = buffer.index(SUFFIX)
    exchange(buffer, suffix, middle, len(buffer))
    for sentinel in (SUFFIX, MIDDLE, PREFIX):
        place = buffer.index(sentinel)
        del buffer[place:place + len(sentinel)]
    return bytes(buffer)


def characters(text: bytes) -> int:
    return len(text) - int(np.count_nonzero((np.frombuffer(text, np.uint8) & 0xC0) == 0x80))


@F.arrow_udf(EXAMPLE)
def rearranged(texts: pa.Array, forms: pa.Array, firsts: pa.Array, seconds: pa.Array) -> pa.Array:
    rows = []
    for text, form, first, second in zip(*(column.to_pylist() for column in (texts, forms, firsts, seconds))):
        if form == PLAIN:
            rows.append((text, None, None))
            continue
        first = line_end(text, first)
        second = first + line_end(text[first:], second)
        rows.append((bytes(rearrange(text, form, first, second)), characters(text[:first]),
                     characters(text[first:second])))
    output, prefix, middle = zip(*rows) if rows else ((), (), ())
    return pa.StructArray.from_arrays(
        [pa.array(output, pa.binary()), pa.array(prefix, pa.int64()), pa.array(middle, pa.int64())],
        ["output", "prefix_chars", "middle_chars"])


@F.arrow_udf(T.BinaryType())
def restored(examples: pa.Array, forms: pa.Array) -> pa.Array:
    return pa.array(map(restore, examples.to_pylist(), forms.to_pylist()), pa.binary())


def draws(key: Column, seed: int) -> list[Column]:
    """Four whole numbers below 2^32 that depend on the row's key and the seed alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]


def fill_in_middle(documents: DataFrame, rate: int = 100, spm_rate: int = 50, seed: int = SEED) -> DataFrame:
    """One row per document: ``doc_id, text, n, form, prefix_chars, middle_chars``.

    ``rate`` percent of the documents are rearranged, ``spm_rate`` percent of
    those with the suffix first; the others stay ``plain``, as do empty texts and
    those that hold a sentinel already.  Cuts lie between the ``n`` lines of a
    text.  A null text is empty, a row without an id draws like any other id,
    repeated rows give equal examples, and other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    first, second, form, order = draws(F.col("doc_id"), seed)
    lines = (F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit("")))
             + (~text.endswith("\n") & (text != "")).cast("int")).cast("long")
    taken = F.lit(False)
    for sentinel in SENTINELS:
        taken = taken | F.contains(text, F.lit(sentinel.decode()))
    cut = documents.select(
        "doc_id", text.cast("binary").alias("body"), lines.alias("n"),
        F.when((text == "") | taken | (form % 100 >= rate), PLAIN)
        .when(order % 100 < spm_rate, SPM).otherwise(PSM).alias("form"),
        (first % (lines + 1)).alias("a"), (second % (lines + 1)).alias("b"))
    example = rearranged("body", "form", F.least("a", "b"), F.abs(F.col("a") - F.col("b")))
    return cut.withColumn("example", example).select(
        "doc_id", F.col("example.output").cast("string").alias("text"), "n", "form", "example.prefix_chars",
        "example.middle_chars")


def original_text(text: Column | str, form: Column | str) -> Column:
    """The text that ``fill_in_middle`` made an example of."""
    return restored((F.col(text) if isinstance(text, str) else text).cast("binary"), form).cast("string")


def document_examples(spark: SparkSession, tables: str) -> DataFrame:
    """The fill-in-the-middle form of every document, with digests of the example and of the text restored from it."""
    examples = fill_in_middle(read_table(spark, tables, "documents"))
    return examples.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                           F.sha2("text", 256).alias("output_sha256"),
                           F.sha2(original_text("text", "form"), 256).alias("restored_sha256"))
