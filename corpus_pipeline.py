"""Preparing a training corpus: from raw documents to sampled token pieces.

``run`` applies the stages one after another.  Each works on all documents that
the stage before it kept, and its result is written to shared files before the
next one reads it.
"""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm.exact_dedup import exact_duplicates
from ordermill.llm.mixing import mix
from ordermill.llm.ngram_join import near_duplicates
from ordermill.llm.pieces import model_bytes, model_path
from ordermill.llm.sampled_pieces import encode_documents
from ordermill.llm.shared import materialize, read_table, shared_files
from ordermill.llm.toxicity import score, train


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that are more likely harmless than toxic."""
    return docs.filter(score(F.col("text"), train(docs, read_table(spark, sf_dir, "labels"))) < 0.5)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of the documents that differ in white space at most."""
    return docs.join(exact_duplicates(docs).filter("NOT kept").select("doc_id"), "doc_id", "left_anti").select(
        docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    return docs.join(near_duplicates(docs).filter("doc_id != class_id").select("doc_id"), "doc_id",
                     "left_anti").select(docs.columns)


def balance(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents so that sources, languages and topics have their target shares."""
    return mix(docs).filter("selected").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut every text into sampled vocabulary pieces."""
    return encode_documents(docs, model_bytes(model_path()))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("mixing", balance),
    ("pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The pieces of all documents that pass every stage."""
    docs = read_table(spark, sf_dir, "documents")
    with ExitStack() as files:
        for _, stage in STAGES[:-1]:
            docs = files.enter_context(shared_files(stage(spark, docs, sf_dir)))
        return materialize(STAGES[-1][1](spark, docs, sf_dir))
