import os

import pytest

from ordermill.llm.exact_dedup import DUPLICATE_DOCUMENTS_SQL, duplicate_documents, exact_duplicates
from tests.conftest import data_dir
from tests.frames import compare, duck


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_same_as_sql(spark, folder):
    tables = os.path.join(data_dir(), folder)
    assert compare(duplicate_documents(spark, tables), duck(tables), DUPLICATE_DOCUMENTS_SQL) is None


def brute(rows):
    groups = {}
    for doc_id, text in rows:
        groups.setdefault("".join(c for c in text or "" if c not in " \t\n\x0b\f\r"), []).append((doc_id, text or ""))
    return sorted((i, keep, len(g), i == keep) for g in groups.values()
                  for keep in [min(g, key=lambda r: (-len(r[1]), r[0]))[0]] for i, _ in g)


@pytest.mark.parametrize("capacity, hash_bits", [(1 << 22, 64), (200, 64), (200, 2), (5000, 1)])
def test_split_buckets_and_chained_hashes(spark, capacity, hash_bits):
    texts = [None, "", " \n", "a b", "ab ", "a b", "ab", "é" * 500] + [f"text {i % 40}" for i in range(300)]
    rows = [(i, t) for i, t in enumerate(texts + ["hot copy"] * 200)]
    documents = spark.createDataFrame([(i, t, 0, "x") for i, t in rows], "doc_id long, text string, hash int, sha string")
    found = exact_duplicates(documents, capacity, hash_bits).collect()
    assert sorted(tuple(r)[:4] for r in found) == brute(rows)


def test_empty_table_and_missing_ids(spark):
    schema = "doc_id long, text string"
    assert exact_duplicates(spark.createDataFrame([], schema)).collect() == []
    found = exact_duplicates(spark.createDataFrame([(None, "a"), (7, "a"), (None, "b"), (8, "c"), (8, "c")], schema))
    assert sorted(((r.doc_id, r.keep_id, r.group_size, r.kept) for r in found.collect()), key=str) == [
        (7, 7, 2, True), (8, 8, 2, True), (8, 8, 2, True), (None, 7, 2, False), (None, None, 1, True)]
