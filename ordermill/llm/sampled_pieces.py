"""Sampled segmentations of texts into SentencePiece pieces, and their way back.

All ways to cut a word into pieces form a lattice.  Forward filtering sums the
weights of the paths to each place in it; backward sampling then draws one path
from the end, piece by piece, in proportion to its weight.  The draws depend on
the row's key and the place in the text only, so a row always gets the same
segmentation, whatever task or batch it is in.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm.pieces import SPACE, model_bytes, model_path
from ordermill.llm.shared import read_table

# The vocabulary lists pieces by falling frequency but without weights: the piece of rank r weighs (r + 1) ** -SLOPE.
SLOPE = 1.0
# Characters sampled at a time, and characters of distinct words whose lattices are built at a time.
BATCH_CHARS = 1 << 20
LATTICE_CHARS = 1 << 16
# No piece spans a line break or leads up to a space, so the lattice falls apart there.
WORD = re.compile("\n| +[^ \n]*|[^ \n]+")
BASE = np.uint64(0x9E3779B97F4A7C15)


class Vocabulary:
    """Pieces with their weights; ids from ``size`` on stand for characters that are written as bytes."""

    def __init__(self, model: bytes):
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.size = processor.get_piece_size()
        special = [i for i in range(self.size) if processor.is_control(i) or processor.is_unknown(i)]
        self.first_byte = processor.piece_to_id("<0x00>")
        names = {i: processor.id_to_piece(i) for i in range(self.size)
                 if i not in special and not processor.is_byte(i)}
        # A literal ▁ is written as bytes, so that it doesn't come back as a space.
        names = {i: name.replace(SPACE, " ") for i, name in names.items()}
        self.longest = max(map(len, names.values()))
        self.log_weight = -SLOPE * np.log(np.arange(self.size) + 1.0)
        self.text = {i: name.encode() for i, name in names.items()} | {
            self.first_byte + b: bytes([b]) for b in range(256)}
        # Pieces by the hash of their characters; most other strings already differ in the leading bits.
        lengths = np.array([*map(len, names.values())])
        by_length = substring_hashes(codes("".join(names.values())), self.longest)
        hashes = np.array([by_length[n - 1][at] for n, at in zip(lengths, lengths.cumsum() - lengths)], np.uint64)
        order = np.argsort(hashes)
        self.hashes, self.ids = hashes[order], np.array([*names])[order]
        self.leading = np.zeros(1 << 22, bool)
        self.leading[hashes >> np.uint64(42)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the hashes belong to pieces, and the pieces' ids."""
        likely = np.flatnonzero(self.leading[hashes >> np.uint64(42)])
        at = np.minimum(np.searchsorted(self.hashes, hashes[likely]), len(self.hashes) - 1)
        equal = self.hashes[at] == hashes[likely]
        return likely[equal], self.ids[at[equal]]

    def decode(self, pieces: list[int]) -> str:
        """The text of some pieces, without the space that encoding puts before it."""
        return b"".join(map(self.text.__getitem__, pieces)).decode()[1:]


def codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64)


def substring_hashes(characters: np.ndarray, longest: int) -> list[np.ndarray]:
    """For each length up to ``longest``, the hashes of all substrings of that length."""
    hashes, found = np.zeros(len(characters) + 1, np.uint64), []
    for length in range(1, longest + 1):
        hashes = (hashes[:-1] + characters[length - 1:] + np.uint64(1)) * BASE
        hashes ^= hashes >> np.uint64(29)
        found.append(hashes)
    return found


@dataclass
class Lattices:
    """Lattices of words: each place has edges, from ``first[place]`` on, for the pieces that end there.

    ``share`` is the summed chance of a place's edges up to this one, ``back``
    the place where the edge's piece starts, or -1 at the start of the word.
    """

    ends: np.ndarray
    first: np.ndarray
    share: np.ndarray
    piece: np.ndarray
    back: np.ndarray


def build_lattices(words: list[str], vocabulary: Vocabulary) -> Lattices:
    """Forward filtering for all words at once, place by place; words come longest first."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    starts = np.append(0, (lengths + 1).cumsum()[:-1]).astype(np.int64)
    characters = codes("\n" + "\n".join(words))
    place = np.arange(len(characters)) - np.repeat(starts, lengths + 1)
    longest = min(vocabulary.longest, lengths[0])
    piece = np.full((len(characters), longest), -1, np.int64)
    weight = np.full(piece.shape, -np.inf)
    for length, hashes in enumerate(substring_hashes(characters, longest), 1):
        at, ids = vocabulary.find(hashes)
        end = at + length - 1
        inside = place[end] >= length
        piece[end[inside], length - 1] = ids[inside]
        weight[end[inside], length - 1] = vocabulary.log_weight[ids[inside]]
    odd = np.flatnonzero((piece[:, 0] < 0) & (place > 0))
    written = 1 + sum((characters[odd] >= limit).astype(int) for limit in (0x80, 0x800, 0x10000))
    piece[odd, 0] = characters[odd].astype(np.int64) + vocabulary.size
    weight[odd, 0] = written * vocabulary.log_weight[-1]
    sums = np.zeros(len(characters))
    for step in range(1, lengths[0] + 1):
        at = starts[:np.searchsorted(-lengths, -step, "right")] + step
        reach = min(step, longest)
        paths = sums[at[:, None] - np.arange(1, reach + 1)] + weight[at, :reach]
        top = paths.max(1)
        shares = np.exp(paths - top[:, None]).cumsum(1)
        sums[at] = top + np.log(shares[:, -1])
        weight[at, :reach] = shares / shares[:, -1:]
    end, length = np.nonzero(piece >= 0)
    back = end - length - 1
    return Lattices(starts + lengths, np.append(0, np.bincount(end, minlength=len(characters)).cumsum()),
                    weight[end, length], piece[end, length], np.where(place[back] == 0, -1, back))


def lattices_of(words: list[str], vocabulary: Vocabulary) -> Lattices:
    """The lattices of distinct words, built for some at a time; words come longest first."""
    built, batch, held = [], [], 0
    for word in words:
        batch.append(word)
        held += len(word)
        if held >= LATTICE_CHARS:
            built.append(build_lattices(batch, vocabulary))
            batch, held = [], 0
    if batch:
        built.append(build_lattices(batch, vocabulary))
    places = np.append(0, np.cumsum([len(part.first) - 1 for part in built]))
    edges = np.append(0, np.cumsum([len(part.share) for part in built]))
    return Lattices(np.concatenate([part.ends + n for part, n in zip(built, places)]),
                    np.append(np.concatenate([part.first[:-1] + n for part, n in zip(built, edges)]), edges[-1]),
                    np.concatenate([part.share for part in built]), np.concatenate([part.piece for part in built]),
                    np.concatenate([np.where(part.back < 0, -1, part.back + n) for part, n in zip(built, places)]))


def uniform(key: np.ndarray, word: np.ndarray, step: int) -> np.ndarray:
    """Numbers from 0 to 1 that depend on row key, word and step alone."""
    x = key + word.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(step * 0xD1B54A32D192ED03 % 2 ** 64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return ((x ^ (x >> np.uint64(31))) >> np.uint64(11)) * 2.0 ** -53


def sample(words: np.ndarray, keys: np.ndarray, places: np.ndarray, lattices: Lattices):
    """Backward sampling of each word, given by the end of its lattice: all pieces, and their number per word."""
    active, at, drawn = np.arange(len(words)), words, []
    while len(active):
        chance = uniform(keys[active], places[active], len(drawn))
        edge, last = lattices.first[at], lattices.first[at + 1] - 1
        lower = np.flatnonzero((lattices.share[edge] < chance) & (edge < last))
        while len(lower):
            edge[lower] += 1
            lower = lower[(lattices.share[edge[lower]] < chance[lower]) & (edge[lower] < last[lower])]
        drawn.append((active, lattices.piece[edge]))
        at = lattices.back[edge]
        active, at = active[at >= 0], at[at >= 0]
    counts = np.zeros(len(words), np.int64)
    for owner, _ in drawn:
        counts[owner] += 1
    ends, pieces = counts.cumsum(), np.zeros(counts.sum(), np.int64)
    for step, (owner, found) in enumerate(drawn):
        pieces[ends[owner] - 1 - step] = found
    return pieces, counts


def with_bytes(pieces: np.ndarray, counts: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Replace characters without a piece by the pieces of their bytes."""
    odd = np.flatnonzero(pieces >= vocabulary.size)
    if not len(odd):
        return pieces, counts
    written = [np.frombuffer(chr(c).encode(), np.uint8) for c in pieces[odd] - vocabulary.size]
    lengths = np.ones(len(pieces), np.int64)
    lengths[odd] = [len(b) for b in written]
    owner = np.repeat(np.arange(len(counts)), counts)
    out = np.repeat(pieces, lengths)
    out[np.repeat(pieces >= vocabulary.size, lengths)] = np.concatenate(written) + vocabulary.first_byte
    return out, np.bincount(owner, lengths, len(counts)).astype(np.int64)


def words_of(text: str) -> list[str]:
    """What ``WORD`` finds in a text with its leading space; without a pattern where no spaces come together."""
    text = " " + text
    if "  " in text or "\0" in text:
        return WORD.findall(text)
    return [*filter(None, text.replace("\n", "\0\n\0").replace(" ", "\0 ").split("\0"))]


def chunks(text: str, size: int) -> Iterator[list[str]]:
    """The words of a text with its leading space, some at a time."""
    found, held = [], 0
    for word in WORD.finditer(" " + text) if len(text) > size else ():
        found.append(word[0])
        held += len(word[0])
        if held >= size:
            yield found
            found, held = [], 0
    yield found if len(text) > size else words_of(text)


def encoder(model: bytes):
    """A function from texts and row keys to arrays of pieces."""
    def encode(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        vocabulary = Vocabulary(model)
        for texts, keys in columns:
            counts, pieces = np.zeros(len(texts), np.int64), []
            words, rows, places = [], [], []

            def flush() -> None:
                if not words:
                    return
                distinct = sorted(set(words), key=len, reverse=True)
                number = dict(zip(distinct, range(len(distinct))))
                lattices = lattices_of(distinct, vocabulary)
                ends = lattices.ends[np.fromiter(map(number.__getitem__, words), np.int64, len(words))]
                row = np.repeat([r for r, _ in rows], [n for _, n in rows]).astype(np.int64)
                found, lengths = with_bytes(*sample(ends, seeds[row], np.concatenate([*places, np.zeros(0, int)]),
                                                    lattices), vocabulary)
                pieces.append(found.astype(np.int32))
                np.add.at(counts, row, lengths)
                words.clear(), rows.clear(), places.clear()

            seeds, held = keys.to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64), 0
            for row, text in enumerate(texts):
                done = 0
                for part in chunks(text.as_py(), BATCH_CHARS) if text.as_py() else ():
                    words += part
                    rows.append((row, len(part)))
                    places.append(np.arange(done, done + len(part)))
                    done += len(part)
                    held += sum(map(len, part))
                    if held >= BATCH_CHARS:
                        flush()
                        held = 0
            flush()
            yield pa.ListArray.from_arrays(np.append(0, counts.cumsum()).astype(np.int32),
                                           np.concatenate([np.zeros(0, np.int32), *pieces]))

    return encode


def sampled_pieces(text: Column, key: Column, model: bytes, seed: int = 0) -> Column:
    """Piece ids of a segmentation of ``text`` drawn with ``key``; none for an empty or null text."""
    def encode(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        return encoder(model)(columns)

    encode.__annotations__ = {"columns": Iterator[tuple[pa.Array, pa.Array]], "return": Iterator[pa.Array]}
    return F.arrow_udf(encode, "array<int>")(text, F.xxhash64(F.lit(seed), key))


def decoded_text(pieces: Column, model: bytes) -> Column:
    """The text that was encoded, character for character."""
    def decode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = Vocabulary(model)
        for column in columns:
            yield pa.array([vocabulary.decode(row.values.to_numpy()) for row in column], pa.string())

    decode.__annotations__ = {"columns": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(decode, "string")(pieces)


def encode_documents(documents: DataFrame, model: bytes, seed: int = 0) -> DataFrame:
    """One row per document: ``doc_id, pieces``.

    The same id, text and seed give the same pieces.  A null text is empty and
    has no pieces; a null id is a key like any other.
    """
    return documents.select("doc_id", sampled_pieces(F.col("text"), F.col("doc_id"), model, seed).alias("pieces"))


def document_pieces(spark: SparkSession, tables: str) -> DataFrame:
    """A sampled segmentation of every document, with the text that its pieces decode to."""
    model = model_bytes(model_path())
    return encode_documents(read_table(spark, tables, "documents"), model).withColumn(
        "text", decoded_text(F.col("pieces"), model))
