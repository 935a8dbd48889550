"""License notices in documents: an exact set-similarity join of text blocks with templates.

A block is a stretch of as many words as the template has.  It matches when it
holds at least the threshold share of the template's words.  Words are ordered
by how many documents hold them, rarest first, so every matching block holds
one of a template's first few words (prefix filter); only blocks around those
are looked at, if enough words are there (length filter) and enough of the
template's later words can still follow (positional filter).
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm.shared import read_table
from ordermill.llm.words import words_of


@dataclass(frozen=True)
class Template:
    """Words of a notice.  A ``phrase`` matches only as it stands, word by word."""

    label: str
    words: str
    phrase: bool = False


PHRASES = [
    Template("mit", "under the mit license", phrase=True),
    Template("apache-2", "apache license version 2", phrase=True),
    Template("cc-by-nc", "cc by nc", phrase=True),
]
# Openings of the notices that projects and publishers put into their files.
NOTICES = [
    Template("agpl", "licensed under the gnu affero general public license version 3"),
    Template("apache-2", "licensed under the apache license version 2 0 you may not use this file except in "
                         "compliance with the license"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    Template("cc-by", "licensed under a creative commons attribution 4 0 international license"),
    Template("cc-by-sa", "licensed under a creative commons attribution sharealike 4 0 international license"),
    Template("gpl", "this program is free software you can redistribute it and or modify it under the terms of the "
                    "gnu general public license"),
    Template("gpl", "licensed under the gnu general public license version 3"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    Template("mpl-2", "subject to the terms of the mozilla public license v 2 0"),
]
CONTAINMENT = 0.8

BLOCKS = pa.list_(pa.struct([("label", pa.string()), ("phrase", pa.bool_()), ("start", pa.int64()),
                             ("words", pa.int64()), ("containment", pa.float64())]))


class TemplateIndex:
    """Templates by the words that a matching block must hold one of."""

    def __init__(self, templates: list[Template], frequency: dict[bytes, int], threshold: float):
        self.templates = []
        self.prefixes: dict[bytes, list[tuple]] = {}
        for template in templates:
            words = words_of(template.words)
            order = sorted(set(words), key=lambda w: (frequency.get(w, 0), w))
            needed = len(order) if template.phrase else math.ceil(threshold * len(order) - 1e-9)
            for rank, word in enumerate(order[:len(order) - needed + 1]):
                self.prefixes.setdefault(word, []).append((template, words, order, needed, rank))

    def blocks(self, text: list[bytes]) -> list[dict]:
        """Matches in the order of the templates' words; notices that overlap count once, at their best block."""
        found: dict[tuple, float] = {}
        for word in self.prefixes.keys() & set(text):
            at = -1
            for _ in range(text.count(word)):
                at = text.index(word, at + 1)
                for template, words, order, needed, rank in self.prefixes[word]:
                    if template.phrase:
                        start = at - words.index(word)
                        if start >= 0 and text[start:start + len(words)] == words:
                            found[template, start, len(words)] = 1.0
                    elif best := self.best_block(text, at, words, order, needed, rank):
                        found[template, best[0], len(words)] = best[1]
        return self.without_overlaps(found)

    @staticmethod
    def best_block(text, at, words, order, needed, rank) -> tuple[int, float] | None:
        first, last = max(0, at - len(words) + 1), min(len(text), at + len(words))
        around = text[first:last]
        # Blocks with an earlier word of the order are found from that word.
        if last - first < needed or len(set(order[rank:]).intersection(around)) < needed:
            return None
        wanted, held, best = set(order), Counter(), (0, 0)
        for i, word in enumerate(around):
            if word in wanted:
                held[word] += 1
            if i >= len(words) and (gone := around[i - len(words)]) in wanted:
                held[gone] -= 1
                if not held[gone]:
                    del held[gone]
            best = max(best, (len(held), -max(0, i - len(words) + 1)))
        return (first - best[1], best[0] / len(order)) if best[0] >= needed else None

    @staticmethod
    def without_overlaps(found: dict[tuple, float]) -> list[dict]:
        kept, ends = [], {}
        for (template, start, length), share in sorted(
                found.items(), key=lambda x: (x[0][0].phrase, x[0][0].label, x[0][0].words, x[0][1])):
            if not template.phrase and start < ends.get(template, 0):
                kept[-1]["containment"] = max(kept[-1]["containment"], share)
                continue
            ends[template] = start + length
            kept.append({"label": template.label, "phrase": template.phrase, "start": start, "words": length,
                         "containment": share})
        return kept


def document_frequency(documents: DataFrame, vocabulary: set[bytes]) -> dict[bytes, int]:
    """How many documents hold each word of the templates."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = Counter()
        for batch in batches:
            for text in batch.column("text"):
                held.update(vocabulary.intersection(words_of(text.as_py())))
        yield pa.RecordBatch.from_pydict({"word": [w.decode() for w in held], "documents": [*held.values()]})

    counts = documents.select("text").mapInArrow(count, "word string, documents long")
    return {r.word.encode(): r.total for r in counts.groupBy("word").agg(F.sum("documents").alias("total")).collect()}


def scan_licenses(documents: DataFrame, templates: list[Template], threshold: float = CONTAINMENT) -> DataFrame:
    """One row per document: ``doc_id, n_words, blocks``.

    ``blocks`` lists each match with its label, whether it is a phrase, its
    first word (from 0), its length in words and its containment.  A null text
    is empty.  Repeated rows give repeated results.
    """
    index = TemplateIndex(templates, document_frequency(
        documents, {word for template in templates for word in words_of(template.words)}), threshold)

    @F.arrow_udf("n_words long, blocks array<struct<label string, phrase boolean, start long, words long, "
                 "containment double>>")
    def scan(texts: pa.Array) -> pa.Array:
        lengths, blocks = [], []
        for text in texts:
            words = words_of(text.as_py())
            lengths.append(len(words))
            blocks.append(index.blocks(words))
        return pa.StructArray.from_arrays([pa.array(lengths, pa.int64()), pa.array(blocks, BLOCKS)],
                                          ["n_words", "blocks"])

    return documents.select("doc_id", scan("text").alias("found")).select("doc_id", "found.*")


def labels_of(blocks: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(F.transform(blocks, lambda b: b["label"]))), ",")


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """Licenses that each document names: ``n_base`` counts known phrases, ``labels`` adds whole notices."""
    phrases = F.filter("blocks", lambda b: b["phrase"])
    starts = F.transform(phrases, lambda b: b["start"])
    return scan_licenses(read_table(spark, tables, "documents"), PHRASES + NOTICES).select(
        "doc_id", "n_words", F.size(phrases).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), labels_of(phrases).alias("base_labels"),
        labels_of(F.col("blocks")).alias("labels"),
        F.coalesce(F.array_max(F.transform("blocks", lambda b: b["containment"])), F.lit(0.0)).alias("score"))
