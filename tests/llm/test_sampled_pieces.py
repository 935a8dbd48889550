import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from ordermill.llm import sampled_pieces as module
from ordermill.llm.pieces import model_bytes, model_path
from ordermill.llm.sampled_pieces import Vocabulary, decoded_text, encode_documents, encoder

TEXTS = ["", " ", "a", " lead", "trail  ", "a  b\n\n c\t", "▁ x▁y", "é 梦 😀 \x00", "<s> </s>", "hello world " * 400,
         "nospace" * 3000, "\n", None, "hello world"]


@pytest.fixture(scope="module")
def model():
    return model_bytes(model_path())


def test_round_trip_is_lossless_and_repeatable(spark, model):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)] + [(None, "no id", ""), (2, "a", "")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, pieces string")
    found = encode_documents(documents, model)
    decoded = found.withColumn("text", decoded_text(found.pieces, model)).collect()
    assert sorted((str(r.doc_id), r.text) for r in decoded) == sorted((str(i), t or "") for i, t, _ in rows)
    again = {r.doc_id: r.pieces for r in encode_documents(documents.repartition(5), model).collect()}
    assert again == {r.doc_id: r.pieces for r in decoded}
    assert encode_documents(documents, model, seed=1).collect() != found.collect()
    assert encode_documents(documents.limit(0), model).collect() == []


def test_batches_do_not_change_the_draws(model, monkeypatch):
    columns = pa.array(TEXTS), pa.array(np.arange(len(TEXTS)))
    whole = next(encoder(model)(iter([columns])))
    monkeypatch.setattr(module, "BATCH_CHARS", 50)
    monkeypatch.setattr(module, "LATTICE_CHARS", 20)
    assert next(encoder(model)(iter([columns]))).equals(whole)


def test_batches_without_words(model, monkeypatch):
    # The last text fills the batch exactly, with the space before it.
    monkeypatch.setattr(module, "BATCH_CHARS", 6)
    monkeypatch.setattr(module, "LATTICE_CHARS", 6)
    for texts in ([], [""], [None, ""], ["", "12345", ""], ["12345"], ["", "12 45 12 45 12 45"]):
        keys = pa.array(range(len(texts)), pa.int64())
        found = next(encoder(model)(iter([(pa.array(texts, pa.string()), keys)]))).to_pylist()
        assert [bool(pieces) for pieces in found] == [bool(text) for text in texts]


@pytest.mark.parametrize("text", [text or "" for text in TEXTS] + ["a\nb c\n\nd \n e", "\n a", "a\0 b"])
def test_words_with_and_without_the_pattern(text):
    assert module.words_of(text) == module.WORD.findall(" " + text)


def test_segmentations_are_drawn_by_their_weight(model):
    vocabulary, n = Vocabulary(model), 20_000
    ids = {text.decode(): i for i, text in vocabulary.text.items() if i >= 259}
    paths = {}

    def extend(rest, path, weight):
        if not rest:
            paths[path] = weight
        for end in range(1, len(rest) + 1):
            if rest[:end] in ids:
                piece = ids[rest[:end]]
                extend(rest[end:], (*path, piece), weight * math.exp(vocabulary.log_weight[piece]))

    extend(" then", (), 1.0)
    drawn = Counter(map(tuple, next(encoder(model)(iter([(pa.array(["then"] * n), pa.array(range(n)))]))).to_pylist()))
    assert set(drawn) <= set(paths)
    for path, weight in paths.items():
        share = weight / sum(paths.values())
        assert abs(drawn[path] / n - share) < 5 * math.sqrt(share / n) + 1e-4
