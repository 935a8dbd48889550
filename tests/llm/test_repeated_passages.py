import random
from collections import Counter

import pytest

from ordermill.llm.repeated_passages import remove_repeated


def covered(texts: list[bytes], length: int) -> list[set[int]]:
    """Brute force: the places in each text that repeated strings cover."""
    counts = Counter(text[i:i + length] for text in texts for i in range(len(text) - length + 1))
    return [{i + k for i in range(len(text) - length + 1) if counts[text[i:i + length]] > 1 for k in range(length)}
            for text in texts]


def check(spark, rows, length):
    texts = [(text or "").encode() for _, text, _ in rows]
    expected = []
    for (doc, *_), text, gone in zip(rows, texts, covered(texts, length)):
        starts = sorted(i for i in gone if i - 1 not in gone)
        ends = sorted(i + 1 for i in gone if i + 1 not in gone)
        expected.append((doc, len(text), list(zip(starts, ends)), bytes(b for i, b in enumerate(text) if i not in gone)))
    table = spark.createDataFrame(rows, "doc_id long, text string, key string").repartition(3)
    found = [(r.doc_id, r.text_bytes, [tuple(s) for s in r.spans], bytes(r.kept))
             for r in remove_repeated(table, length).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)
    return expected


def made_up_texts(seed: int, length: int) -> list[str]:
    """Texts made up for the test: random words, with passages copied between and within them, some edited."""
    draw = random.Random(seed)

    def words(n):
        return " ".join("".join(draw.choices("abcdé梦", k=draw.randint(1, 7))) for _ in range(n))

    passages = [words(length // 5 * draw.randint(1, 3)) for _ in range(6)]
    texts = []
    for _ in range(40):
        parts = [words(draw.randint(0, 30)) for _ in range(draw.randint(1, 4))]
        for passage in draw.choices(passages, k=draw.randint(0, 3)):
            cut = draw.randint(0, len(passage) // 3)
            parts.insert(draw.randint(0, len(parts)), passage[cut:])
        texts.append("".join(parts))
    for text in draw.choices(texts, k=10):
        place = draw.randint(0, len(text))
        texts.append(text[:place] + draw.choice(["", "x", words(5)]) + text[place:])
    return texts


@pytest.mark.parametrize("length", [24, 61])
def test_equals_brute_force(spark, length):
    rows = [(i, text, "x") for i, text in enumerate(made_up_texts(length, length))]
    expected = check(spark, rows, length)
    assert any(spans for _, _, spans, _ in expected) and any(not spans for _, _, spans, _ in expected)


def test_odd_rows(spark):
    rows = [(1, None, "x"), (2, "", None), (None, "é" * 200, "x"), (4, "ab" * 150, ""), (5, "c" * 29, ""), (5, "c" * 29, ""),
            (6, "d" * 30, ""), (7, "e" * 31, ""), (8, "f" * 30, ""), (8, "f" * 30, ""), (9, "".join(map(chr, range(300))), "")]
    check(spark, rows, 30)


def test_empty_table_and_short_passages(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeated(empty).collect() == []
    with pytest.raises(ValueError):
        remove_repeated(empty, 10)
