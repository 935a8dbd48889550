import random
import re

from ordermill.llm.license_scan import NOTICES, PHRASES, Template, TemplateIndex, scan_licenses
from ordermill.llm.words import words_of

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
GPL = NOTICES[5].words
TEXTS = [None, "", "Under the MIT License. under THE mit-license!", "the mit license", "é cc by nc, by nc cc BY NC",
         "x " * 5000 + "Apache License, Version 2.0", "under the mit license " * 400, "ccé by nc", GPL, "So: " + GPL.upper(),
         GPL.replace("free", "good").replace("software", "stuff"), " ".join(reversed(GPL.split()[:12])),
         " filler ".join(GPL.split())]


def lower(text):
    return re.sub("[A-Z]", lambda c: c[0].lower(), text or "")


def places(text):
    words = WORD.findall(lower(text))
    return sorted((p.label, i) for p in PHRASES for q in [p.words.split()] for i in range(len(words))
                  if words[i:i + len(q)] == q)


def test_phrases_match_a_plain_search(spark):
    documents = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, blocks int")
    found = {r.doc_id: r for r in scan_licenses(documents, PHRASES + NOTICES).collect()}
    for i, text in enumerate(TEXTS):
        assert found[i].n_words == len(WORD.findall(lower(text)))
        assert sorted((b.label, b.start) for b in found[i].blocks if b.phrase) == places(text)
    gpl = {i for i, r in found.items() if any(b.label == "gpl" for b in r.blocks)}
    assert gpl == {8, 9, 10}
    assert scan_licenses(documents.limit(0), PHRASES).collect() == []


def test_no_block_above_the_threshold_is_missed():
    rng = random.Random(3)
    template = Template("t", "a b c d e f g h i j")
    index = TemplateIndex([template], {b"a": 5, b"b": 3, b"c": 9}, 0.8)
    for _ in range(3000):
        text = words_of(" ".join(rng.choice("abcdefghijxyz") for _ in range(rng.randint(0, 40))))
        reached = max((len(set(text[i:i + 10]) & set(words_of(template.words))) for i in range(len(text))), default=0)
        blocks = index.blocks(text)
        assert bool(blocks) == (reached >= 8)
        assert not blocks or max(b["containment"] for b in blocks) == reached / 10
