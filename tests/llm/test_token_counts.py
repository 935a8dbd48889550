import pytest
import sentencepiece

from ordermill.llm.pieces import model_bytes, model_path
from ordermill.llm.token_counts import batches_by_size, count_parts, count_tokens

TEXTS = ["", " ", "  ", "a", "a ", " a", "a  b", "a\n b\t c", "▁", "x▁ y", "é 梦 😀  ", "<s> </s> <unk>", "\x00 a",
         "word " * 300, "no" * 2000, "  lead   and trail   ", None]


@pytest.fixture(scope="module")
def processor():
    return sentencepiece.SentencePieceProcessor(model_file=model_path())


def test_counts_match_the_library(spark, processor):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)] + [(3, "a", "x"), (None, "a b", None)]
    found = count_tokens(spark.createDataFrame(rows, "doc_id long, text string, n_tokens string"),
                         model_bytes(model_path()), limit=200).collect()
    expected = [(i, len((t or "").encode()), n := len(processor.encode(t or "")), n > 200) for i, t, _ in rows]
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)


@pytest.mark.parametrize("size", [1, 3, 50])
def test_parts_of_any_size_add_up(processor, size):
    import pyarrow as pa

    counts = [0] * len(TEXTS)
    for rows, batch in batches_by_size(pa.array(TEXTS), size):
        for row, n in zip(rows, count_parts(batch, processor.encode, {})):
            counts[row] += n
    assert counts == [len(processor.encode(t or "")) for t in TEXTS]


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert count_tokens(empty, model_bytes(model_path())).collect() == []
