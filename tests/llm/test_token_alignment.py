import os
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers

from ordermill.llm import token_alignment as module
from ordermill.llm.pieces import model_bytes, model_path
from ordermill.llm.token_alignment import (
    align,
    align_documents,
    aligner,
    byte_level_tokens,
    piece_bytes,
    vocabulary_text,
    with_pair_counts,
)

TEXTS = ["", None, "a", " ", "  ", "a ", " a", "hello world, it's", "naïve café 梦想 😀😀", "a  b \n\n c\t d \n e", "x▁y", "<s> </s>",
         "<|endoftext|> <unk>", "\x00\x1f a  b　 c", "unbelievable tokenization " * 60, "nospace" * 500, "\r\n 12345 67,89",
         "hello world, it's", "don't  stop\n  now   ", "é ﬁ Ω Ⅷ"]


@pytest.fixture(scope="module")
def models():
    return vocabulary_text(), model_bytes(model_path())


def brute_force(text, first, second, names):
    """Encode the whole text with the libraries and compare the end of every token with all others."""
    if not text:
        return 0, 0, 0, "", {}
    a = first.encode(" " + text, add_special_tokens=False).ids
    b = second.encode(text)
    if any(b"".join(names[k][i] for i in ids) != (" " + text).encode() for k, ids in enumerate((a, b))):
        return 0, 0, 0, "", {}
    spans = [[], []]
    for k, ids in enumerate((a, b)):
        place = 0
        for i in ids:
            spans[k].append((place, place + len(names[k][i]), i))
            place += len(names[k][i])
    cuts = sorted({end for _, end, _ in spans[0]} & {end for _, end, _ in spans[1]})
    groups, start = [], 0
    for cut in cuts:
        groups.append("|".join(",".join(str(i) for s, e, i in side if start <= s and e <= cut) for side in spans))
        start = cut
    links = Counter((i, j) for s, e, i in spans[0] for u, v, j in spans[1] if max(s, u) < min(e, v))
    return len(a), len(b), len(groups), ";".join(groups), dict(links)


def expected_rows(texts, models):
    first = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_proto=models[1])
    names = byte_level_tokens(models[0]), {i: piece_bytes(second, i) for i in range(second.get_piece_size())}
    return [brute_force(text, first, second, names) for text in texts]


def as_tuples(arrays):
    return [(r["n_a"], r["n_b"], r["n_groups"], r["groups"], {(x["a"], x["b"]): x["times"] for x in r["links"]})
            for array in arrays for r in array.to_pylist()]


@pytest.mark.parametrize("size, rows", [(1 << 20, 1000), (40, 7)])
def test_alignments_match_the_libraries(models, monkeypatch, size, rows):
    monkeypatch.setattr(module, "ROWS", rows)
    draw = random.Random(size)  # texts made up for the test
    texts = TEXTS + ["".join(draw.choices("ab eé\n.,'1 T梦", k=80)) for _ in range(60)]
    assert as_tuples(aligner(*models, size)(iter([pa.array(texts)]))) == expected_rows(texts, models)


@pytest.mark.parametrize("stretch", [2, 7, 1000])
def test_groups_end_where_both_sequences_do(stretch):
    draw = np.random.default_rng(stretch)
    for _ in range(30):
        a, b = (np.append(np.flatnonzero(draw.random(200) < draw.choice([0.2, 0.9])), 200) for _ in range(2))
        (first_a, first_b), links = align(a, b, stretch)
        cuts = np.intersect1d(a, b)
        assert first_a.tolist() == [0, *(np.searchsorted(a, cuts[:-1]) + 1)]
        assert first_b.tolist() == [0, *(np.searchsorted(b, cuts[:-1]) + 1)]
        ends = np.union1d(a, b)
        assert sorted(zip(*links)) == [*zip(np.searchsorted(a, ends), np.searchsorted(b, ends))]


def test_pair_counts_cover_all_documents(spark, models):
    rows = [(i, text, "x") for i, text in enumerate(TEXTS)] + [(None, "a b", ""), (2, "a", "")]
    table = spark.createDataFrame(rows, "doc_id long, text string, links string").repartition(3)
    found = with_pair_counts(align_documents(table, *models)).collect()
    expected = expected_rows([text for _, text, _ in rows], models)
    held, most = Counter(pair for *_, links in expected for pair in links), defaultdict(int)
    for (a, _), count in held.items():
        most[a] = max(most[a], count)
    wanted = [(doc, *counts, groups, sum(links.values()), sum(held[p] * n for p, n in links.items()),
               sum(n for p, n in links.items() if held[p] == most[p[0]]))
              for (doc, _, _), (*counts, groups, links) in zip(rows, expected)]
    columns = ("doc_id", "n_a", "n_b", "n_groups", "groups", "n_links", "count_sum", "n_best")
    assert sorted((tuple(r[c] for c in columns) for r in found), key=str) == sorted(wanted, key=str)
    assert with_pair_counts(align_documents(table.limit(0), *models)).collect() == []
