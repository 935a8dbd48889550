import hashlib
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from ordermill.llm.fill_in_middle import exchange, fill_in_middle, original_text, rearrange, restore

TEXTS = ["", None, "a", "\n", "\n\n\n", "one\ntwo\nthree\n", "one\ntwo\nthree", "é\n梦😀\n\n x", "has <S> inside\nx",
         "<P\n>", "line of text\n" * 3000, "no line break " * 5000, "a\r\nb\rc\x85d e\n"]


def expected(doc, text, rate, spm_rate):
    """The definition, step by step over whole strings."""
    text = text or ""
    digest = hashlib.sha256(f"7:{'' if doc is None else doc}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    n = len(lines)
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= rate:
        return doc, text, n, "plain", None, None
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    form = "spm" if h[3] % 100 < spm_rate else "psm"
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return doc, output, n, form, len(prefix), len(middle)


@pytest.mark.parametrize("rate, spm_rate", [(100, 50), (60, 0)])
def test_examples_follow_the_definition_and_restore_exactly(spark, rate, spm_rate):
    rows = [(i * 100 + j, text, "x") for i, text in enumerate(TEXTS) for j in range(8)] + [(None, "a\nb", ""), (5, "a", "")]
    found = fill_in_middle(spark.createDataFrame(rows, "doc_id long, text string, form string"), rate, spm_rate)
    found = found.withColumn("original", original_text("text", "form")).collect()
    assert sorted((tuple(r)[:-1] for r in found), key=str) == sorted((expected(i, t, rate, spm_rate) for i, t, _ in rows), key=str)
    assert sorted((str(r.doc_id), r.original) for r in found) == sorted((str(i), t or "") for i, t, _ in rows)


@given(st.text(alphabet="ab<>PSM\né", max_size=30), st.integers(0, 40), st.integers(0, 40), st.sampled_from(["psm", "spm"]))
def test_rotations_are_undone(text, first, second, form):
    text = text.encode()
    if not any(s in text for s in (b"<P>", b"<S>", b"<M>")):
        first, second = sorted((min(first, len(text)), min(second, len(text))))
        example = bytes(rearrange(text, form, first, second))
        assert restore(example, form) == text


def test_exchange():
    buffer = bytearray(b"_abcDE_")
    exchange(buffer, 1, 4, 6)
    assert buffer == b"_DEabc_"


def test_empty_table(spark):
    assert fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).collect() == []
