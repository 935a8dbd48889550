"""Aligning the tokens that two tokenizers give for the same text.

Both token sequences cover the same bytes.  Where tokens of both end at the same
byte, a group ends; most groups hold one token of each.  As long as that goes
on, the n-th next ends agree at the current shift between the two sequences, so
ever wider windows of ends are compared and skipped as a whole.  Where they
differ, the group is resolved token by token, and the shift changes.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermill.llm.pieces import SPACE, model_bytes, model_path
from ordermill.llm.shared import join_groups, materialize, read_table, shared_files

# Words, numbers, marks and white space, as byte-level vocabularies of this kind split a text before merging.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# No token of either kind of tokenizer spans the place before a space that follows anything but white space.
CUT = re.compile(r"(?<=\S)(?= )")
UNEVEN = re.compile(r"\s ")
# Words that cannot be joined by spaces and then encoded as they are alone.
APART = re.compile(rf"[ {SPACE}]|\s\Z|\A\Z")
# Rows and characters aligned at a time, words whose tokens are remembered, and tokens in a stretch that is aligned
# beside others.
ROWS = 500
BATCH_CHARS = 1 << 19
REMEMBERED = 200_000
STRETCH = 256
# Pairs that are broadcast: each is at least this part of all links.
FREQUENT_PAIRS = 1 << 20
ALIGNMENT = (T.StructType().add("n_a", "long").add("n_b", "long").add("n_groups", "long").add("groups", "string")
             .add("links", T.ArrayType(T.StructType().add("a", "integer").add("b", "integer").add("times", "integer"))))


def byte_level_alphabet() -> dict[str, int]:
    """The characters that stand for bytes: visible ones for themselves, the rest from U+0100 on in order."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


def byte_level_tokens(vocabulary: str) -> dict[int, bytes]:
    """The bytes of each ordinary token of a byte-level vocabulary in JSON.

    Fails when ids don't follow the order of merges, which the encoder relies on.
    """
    entries, alphabet = json.loads(vocabulary), byte_level_alphabet()
    special = {token["id"] for token in entries["added_tokens"]}
    ids = entries["model"]["vocab"]
    merged = [ids["".join(pair if isinstance(pair, list) else pair.split(" "))] for pair in entries["model"]["merges"]]
    if merged != sorted(merged):
        raise ValueError("the vocabulary's ids don't follow its merges")
    return {i: bytes(map(alphabet.__getitem__, token)) for token, i in ids.items() if i not in special}


def piece_bytes(processor: sentencepiece.SentencePieceProcessor, piece: int) -> bytes:
    name = processor.id_to_piece(piece)
    return bytes([int(name[3:5], 16)]) if processor.is_byte(piece) else name.replace(SPACE, " ").encode()


class Tokenizers:
    """Both tokenizers, and the tokens of words seen before: a word's number leads to its stretch of each ``tokens``."""

    def __init__(self, vocabulary: str, model: bytes):
        first = byte_level_tokens(vocabulary)
        self.encoding = tiktoken.Encoding("byte-level", pat_str=PATTERN, special_tokens={},
                                          mergeable_ranks={token: i for i, token in first.items()})
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        second = {i: piece_bytes(self.processor, i) for i in range(self.processor.get_piece_size())}
        self.bytes = first, second
        self.sizes = tuple(max(tokens) + 1 for tokens in self.bytes)
        self.lengths = tuple(np.array([len(tokens.get(i, b"")) for i in range(size)])
                             for tokens, size in zip(self.bytes, self.sizes))
        # Ids as text, followed by the mark that comes between tokens, sides or groups.
        names = [f"{i}{mark}" for size, last in zip(self.sizes, "|;") for mark in ("," + last) for i in range(size)]
        self.names = np.array(names, "S").view(np.uint8).reshape(len(names), -1)
        self.name_lengths = np.array([*map(len, names)])
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.tokens = [np.zeros(0, np.int64)] * 2
        self.counts = [np.zeros(0, np.int64)] * 2

    def encode(self, text: str) -> list[np.ndarray]:
        """The tokens of a text that is not empty, with a space before it; none if they have other bytes than it."""
        ids = self.encoding.encode_ordinary(" " + text), self.processor.encode(text)
        spelled = {b"".join(map(names.__getitem__, found)) for found, names in zip(ids, self.bytes)}
        return [np.array(found if spelled == {b" " + text.encode()} else [], np.int64) for found in ids]

    def learn(self, words: set[str]) -> None:
        """Remember the tokens of words, each with a space before it; none for those with other bytes than the word."""
        if len(self.known) > REMEMBERED:
            self.forget()
        new = words.difference(self.known)
        # Words that can stand side by side in one text are encoded at once.
        single = [*filter(APART.search, new)]
        joined = [*new.difference(single)]
        text = " ".join(joined)
        ids = self.encode(text) if joined else []
        if joined and not len(ids[0]):
            single, joined, ids = single + joined, [], []
        found = [([side], [self.word_lengths(text, side, lengths)]) for side, lengths in zip(ids, self.lengths)]
        found = found or [([], []), ([], [])]
        for word in single:
            pair = self.encode(word) if word else [np.array(self.encoding.encode_ordinary(" ")),
                                                   np.array([self.processor.piece_to_id(SPACE)])]
            for (tokens, counts), side in zip(found, pair):
                tokens.append(side)
                counts.append([len(side)])
        self.known.update(zip(joined + single, range(len(self.known), len(self.known) + len(new))))
        self.tokens = [np.concatenate([old, *tokens]) for old, (tokens, _) in zip(self.tokens, found)]
        self.counts = [np.concatenate([old, *counts]) for old, (_, counts) in zip(self.counts, found)]

    @staticmethod
    def word_lengths(text: str, tokens: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """How many of the tokens belong to each word of ``text``."""
        spaces = np.flatnonzero(np.frombuffer((" " + text).encode(), np.uint8) == ord(" "))
        return np.diff(np.append(np.searchsorted(lengths[tokens].cumsum(), spaces, "right"), len(tokens)))

    def find(self, words: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """All tokens of the words, and how many each word has, for both tokenizers."""
        self.learn(set(words))
        numbers = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
        counts = [held[numbers] for held in self.counts]
        return [tokens[expand([(held.cumsum() - held)[numbers]], [count])]
                for tokens, held, count in zip(self.tokens, self.counts, counts)], counts


@cache
def tokenizers_of(vocabulary: str, model: bytes) -> Tokenizers:
    return Tokenizers(vocabulary, model)


def words_of(text: str) -> list[str]:
    """The text, with a space before it, in parts that are encoded independently, each without its first space."""
    if text[:1] == " " or UNEVEN.search(text):
        return [part[1:] for part in CUT.split(" " + text)]
    return text.split(" ")


def expand(starts: list[np.ndarray], counts: list[np.ndarray]) -> np.ndarray:
    """All whole numbers from each start on, as many as its count says."""
    starts, counts = np.concatenate(starts), np.concatenate(counts)
    return np.arange(counts.sum()) + np.repeat(starts - counts.cumsum() + counts, counts)


def align(a: np.ndarray, b: np.ndarray, stretch: int = STRETCH):
    """Align tokens by their ends: the first tokens of each group, and all pairs of tokens that overlap.

    Places about every ``stretch`` tokens where both have an end part the
    sequences into stretches, which are walked side by side.
    """
    probes = np.arange(stretch - 1, len(a) - 1, stretch)
    found = np.searchsorted(b, a[probes])
    both = b[found] == a[probes]
    i, j = np.append(0, probes[both] + 1), np.append(0, found[both] + 1)
    stop = np.append(i[1:], len(a))
    a, b = np.append(a, -1), np.append(b, -2)
    starts, runs, groups, links = ([], []), [], [], ([], [])
    while len(i):
        begin, width, probing = i.copy(), 4, np.arange(len(i))
        while len(probing):
            ahead = np.arange(width)
            differ = (a.take(i[probing, None] + ahead, mode="clip") != b.take(j[probing, None] + ahead, mode="clip"))
            run = np.where(differ.any(1), differ.argmax(1), width)
            run = np.minimum(run, stop[probing] - i[probing])
            i[probing] += run
            j[probing] += run
            probing = probing[(run == width) & (i[probing] < stop[probing])]
            width *= 2
        irregular = i < stop
        starts[0].append(begin)
        starts[1].append(j - i + begin)
        runs.append(i - begin)
        groups.append(i - begin + irregular)
        i, j, stop = i[irregular], j[irregular], stop[irregular]
        inside = np.arange(len(i))
        while len(inside):
            p, q = i[inside], j[inside]
            links[0].append(p)
            links[1].append(q)
            i[inside] += a[p] <= b[q]
            j[inside] += a[p] >= b[q]
            inside = inside[a[p] != b[q]]
        unfinished = i < stop
        i, j, stop = i[unfinished], j[unfinished], stop[unfinished]
    return (tuple(np.sort(expand(side, groups)) for side in starts),
            tuple(np.concatenate([expand(side, runs), *single]) for side, single in zip(starts, links)))


def written_groups(ids, firsts, tokenizers: Tokenizers) -> tuple[bytes, np.ndarray]:
    """All groups as text, ``a1,a2|b1;a3|b2,b3;``, and where each one begins in it."""
    sizes = [np.diff(np.append(first, len(tokens))) for first, tokens in zip(firsts, ids)]
    last = [np.append(first[1:], len(tokens)) - 1 for first, tokens in zip(firsts, ids)]
    codes, base = np.zeros(len(ids[0]) + len(ids[1]), np.int64), 0
    # A group's tokens of the first kind follow all of the second kind in earlier groups, and so on.
    for tokens, end, size, before, vocabulary in zip(ids, last, sizes, (firsts[1], last[0] + 1), tokenizers.sizes):
        code = tokens + base
        code[end] += vocabulary
        codes[np.arange(len(tokens)) + np.repeat(before, size)] = code
        base += 2 * vocabulary
    letters = tokenizers.names[codes].ravel()
    places = np.append(0, tokenizers.name_lengths[codes].cumsum())
    return letters[letters != 0].tobytes(), places[firsts[0] + firsts[1]]


class Rows:
    """The alignments of the texts of one column, gathered batch by batch."""

    def __init__(self, count: int, tokenizers: Tokenizers):
        self.tokenizers, self.counts = tokenizers, np.zeros((3, count), np.int64)
        self.groups: list[list[bytes]] = [[] for _ in range(count)]
        self.links: list[np.ndarray] = []
        self.misspelled = np.zeros(count, bool)

    def add(self, rows: np.ndarray, parts: np.ndarray, words: list[str]) -> None:
        """Align parts of texts: the row of each and its number of words; parts of the same text come in order."""
        ids, counts = self.tokenizers.find(words)
        part = np.repeat(np.arange(len(parts)), parts)
        self.misspelled[rows[part[counts[0] == 0]]] = True
        numbers = [np.bincount(part, count, len(parts)).astype(np.int64) for count in counts]
        firsts, links = align(*(length[tokens].cumsum() for length, tokens in zip(self.tokenizers.lengths, ids)))
        text, places = written_groups(ids, firsts, self.tokenizers)
        ends = numbers[0].cumsum()
        begins = np.searchsorted(firsts[0], ends - numbers[0])
        places = np.append(places, len(text))[np.append(begins, len(firsts[0]))].tolist()
        for row, start, end in zip(rows.tolist(), places, places[1:]):
            self.groups[row].append(text[start:end])
        for total, number in zip(self.counts, (*numbers, np.diff(np.append(begins, len(firsts[0]))))):
            np.add.at(total, rows, number)
        row = rows[np.searchsorted(ends, links[0], "right")]
        pair = ids[0][links[0]] * self.tokenizers.sizes[1] + ids[1][links[1]]
        self.links.append(np.stack(np.unique(row * np.prod(self.tokenizers.sizes) + pair, return_counts=True)))

    def array(self) -> pa.Array:
        """The gathered alignments; empty ones for texts of which a word is spelled otherwise."""
        pairs, times = np.concatenate([np.zeros((2, 0), np.int64), *self.links], 1)
        if len(self.links) > 1:
            pairs, inverse = np.unique(pairs, return_inverse=True)
            times = np.bincount(inverse, times, len(pairs))
        row, pair = np.divmod(pairs, np.prod(self.tokenizers.sizes))
        if self.misspelled.any():
            right = ~self.misspelled[row]
            row, pair, times = row[right], pair[right], times[right]
            self.counts[:, self.misspelled] = 0
        ends = np.searchsorted(row, np.arange(self.counts.shape[1] + 1)).astype(np.int32)
        links = pa.StructArray.from_arrays(
            [pa.array(column.astype(np.int32)) for column in (*np.divmod(pair, self.tokenizers.sizes[1]), times)],
            ["a", "b", "times"])
        texts = [b"" if wrong else b"".join(parts)[:-1] for parts, wrong in zip(self.groups, self.misspelled)]
        self.groups.clear()
        groups = pa.Array.from_buffers(pa.string(), len(texts), [
            None, pa.py_buffer(np.append(0, np.cumsum([*map(len, texts)])).astype(np.int32)),
            pa.py_buffer(b"".join(texts))])
        return pa.StructArray.from_arrays([*map(pa.array, self.counts), groups, pa.ListArray.from_arrays(ends, links)],
                                          ["n_a", "n_b", "n_groups", "groups", "links"])


def batches(texts: pa.Array, size: int) -> Iterator[tuple[np.ndarray, np.ndarray, list[str]]]:
    """Words of the texts in batches of about ``size`` characters, with the row and the number of words of each part."""
    rows, parts, batch, held = [], [], [], 0
    for row, text in enumerate(texts.to_pylist()):
        words = words_of(text) if text else []
        share = len(words) if len(text or "") <= size else max(1, len(words) * size // len(text))
        for start in range(0, len(words), share or 1):
            part = words[start:start + share]
            rows.append(row)
            parts.append(len(part))
            batch += part
            held += len(text) * len(part) // len(words)
            if held >= size:
                yield np.array(rows), np.array(parts), batch
                rows, parts, batch, held = [], [], [], 0
    if batch:
        yield np.array(rows), np.array(parts), batch


def aligner(vocabulary: str, model: bytes, size: int = BATCH_CHARS
            ) -> Callable[[Iterator[pa.Array]], Iterator[pa.Array]]:
    """A function from texts to alignments of their tokens, which are much longer and so leave it some at a time."""
    def aligned(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizers = tokenizers_of(vocabulary, model)
        for texts in columns:
            for start in range(0, len(texts), ROWS):
                some = texts.slice(start, ROWS)
                rows = Rows(len(some), tokenizers)
                for batch in batches(some, size):
                    rows.add(*batch)
                yield rows.array()

    return aligned


def align_documents(documents: DataFrame, vocabulary: str, model: bytes) -> DataFrame:
    """One row per document: ``doc_id, n_a, n_b, n_groups, groups, links``.

    The first tokenizer, a byte-level ``vocabulary``, encodes the text with a
    space before it; the second, a SentencePiece ``model``, puts one there itself.
    ``groups`` lists the ids of both as ``a1,a2|b1;a3|b2,b3``; ``links`` says how
    often tokens ``a`` and ``b`` overlap.  A null or empty text has no tokens, nor
    has one that either tokenizer spells otherwise.  Repeated rows give repeated
    results, and other columns are ignored.
    """
    aligned = F.arrow_udf(aligner(vocabulary, model), ALIGNMENT)("text")
    return documents.select("doc_id", aligned.alias("aligned")).select("doc_id", "aligned.*")


def with_pair_counts(alignments: DataFrame) -> DataFrame:
    """Add to each alignment how common its links are in the whole corpus.

    ``n_links`` counts them, ``count_sum`` sums the documents that hold each
    link's pair, and ``n_best`` counts the links whose pair is in as many
    documents as any of its first token.
    """
    with shared_files(alignments.withColumn("row", F.monotonically_increasing_id())) as rows:
        links = rows.select("row", F.inline("links"))
        pairs = materialize(links.groupBy("a", "b").agg(F.count("*").alias("held_by")))
        # One row per token of the first vocabulary.
        most = F.broadcast(pairs.groupBy("a").agg(F.max("held_by").alias("most")))
        total = pairs.agg(F.sum("held_by")).first()[0] or 0
        counted = join_groups(links, materialize(pairs.join(most, "a")), ["a", "b"], "held_by", total, FREQUENT_PAIRS)
        sums = counted.groupBy("row").agg(
            F.sum("times").alias("n_links"), F.sum(F.col("times") * F.col("held_by")).alias("count_sum"),
            F.sum(F.when(F.col("held_by") == F.col("most"), F.col("times")).otherwise(0)).alias("n_best"))
        return materialize(rows.drop("links").join(sums, "row", "left").drop("row")
                           .fillna(0, ["n_links", "count_sum", "n_best"]))


def vocabulary_text(tokenizers: str | None = None) -> str:
    """The byte-level vocabulary in ``tokenizers``, by default the folder in ``TOKENIZER_DIR``."""
    with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def document_alignments(spark: SparkSession, tables: str) -> DataFrame:
    """How the tokens of two vocabularies align in every document, and how common their links are in the corpus."""
    aligned = align_documents(read_table(spark, tables, "documents"), vocabulary_text(), model_bytes(model_path()))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    counted = with_pair_counts(aligned.select("doc_id", "n_a", "n_b", "n_groups", digest, "links"))
    return counted.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
