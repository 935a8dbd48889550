import math
import random

import pytest

from ordermill.llm import vector_search
from ordermill.llm.vector_search import top_k

SCHEMA = "vec_id long, embedding array<float>, score string"


def brute(rows, queries, k):
    def whole(v):
        return [math.floor(1024 * x) for x in v]

    rows = [(i, v) for i, v, _ in rows if i is not None and v and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for q, a in sorted((i, v) for i, v in rows if i in queries):
        scores = sorted((-min(max(sum(x * y for x, y in zip(whole(a), whole(b))), -2**63), 2**63 - 1), i)
                        for i, b in rows if i != q and len(a) == len(b))
        found += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scores[:k])]
    return found


@pytest.mark.parametrize("block", [1 << 18, 24])
def test_same_as_scoring_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(vector_search, "BLOCK_COMPONENTS", block)
    rng = random.Random(5)
    rows = [(i, [rng.randint(-512, 512) / 512 for _ in range(6)], "x") for i in range(400)]
    rows += [(i, rows[3][1], None) for i in range(400, 700)]  # many ties
    rows += [(700, None, ""), (701, [], ""), (702, [None] * 6, ""), (703, [math.nan] * 6, ""), (None, [1.0] * 6, ""),
             (704, [math.inf] * 6, ""), (800, [1.0, 2.0], ""), (801, [3.0, 4.0], "")]
    data = spark.createDataFrame(rows, SCHEMA)
    queries = {*range(0, 700, 100), 700, 703, 800}
    found = top_k(data, data.filter(data.vec_id.isin(queries)), 10).collect()
    assert sorted(map(tuple, found)) == brute(rows, queries, 10)


def test_huge_components_and_empty_table(spark):
    rows = [(i, [(-1.0) ** i * 2.0 ** (10 * i), 1.0], "") for i in range(9)]
    data = spark.createDataFrame(rows, SCHEMA)
    assert sorted(map(tuple, top_k(data, data, 3).collect())) == brute(rows, set(range(9)), 3)
    assert top_k(data.limit(0), data.limit(0)).collect() == []
