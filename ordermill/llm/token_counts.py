"""Token counts of whole documents, without keeping the tokens."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm.pieces import model_bytes, model_path, parts, units
from ordermill.llm.shared import read_table

TOKEN_LIMIT = 4096
# Characters of text that are cut into units at a time, and distinct units whose lengths are remembered.
BATCH_CHARS = 1 << 22
REMEMBERED = 400_000


def count_parts(texts: list[str], encode, known: dict[str, int]) -> list[int]:
    """Tokens of each part of a text; ``known`` maps units to their lengths and is filled on the way."""
    cut = [units(text) for text in texts]
    new = list(set().union(*cut).difference(known))
    known.update(zip(new, map(len, encode(new))))
    known[""] = 1  # a space that no word follows
    return [sum(map(known.__getitem__, found)) for found in cut]


def batches_by_size(texts: pa.Array, size: int = BATCH_CHARS) -> Iterator[tuple[list[int], list[str]]]:
    """Parts of the texts, and the row of each, in batches of about ``size`` characters."""
    rows, batch, held = [], [], 0
    for row, text in enumerate(texts):
        for part in parts(text.as_py() or "", size):
            rows.append(row)
            batch.append(part)
            held += len(part)
            if held >= size:
                yield rows, batch
                rows, batch, held = [], [], 0
    yield rows, batch


def token_count(text: Column, model: bytes) -> Column:
    """Number of tokens that the SentencePiece model gives for ``text``, without special tokens."""

    @F.arrow_udf("long")
    def lengths(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        known: dict[str, int] = {}
        for texts in columns:
            counts = np.zeros(len(texts), np.int64)
            for rows, batch in batches_by_size(texts):
                np.add.at(counts, rows, count_parts(batch, lambda new: processor.encode(new, num_threads=1), known))
                if len(known) > REMEMBERED:
                    known.clear()
            yield pa.array(counts)

    return lengths(text)


def count_tokens(documents: DataFrame, model: bytes, limit: int = TOKEN_LIMIT) -> DataFrame:
    """One row per document: ``doc_id, n_bytes, n_tokens, over_limit``.

    Each text counts whole, however long; a null or empty text has 0 bytes and
    0 tokens.  Repeated rows give repeated results, and other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    return (documents
            .select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"),
                    token_count(text, model).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))


def document_token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Token counts of every document, and which exceed the context of 4,096 tokens."""
    return count_tokens(read_table(spark, tables, "documents"), model_bytes(model_path()))
