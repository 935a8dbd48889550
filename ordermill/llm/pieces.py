"""The vocabulary of a SentencePiece model and the places where a text can be cut.

SentencePiece writes a space as ``▁`` and puts one more ``▁`` before the text.
No piece of the vocabularies used here holds a ``▁`` after another character,
so a text falls apart before each run of spaces, and the parts can be encoded
one by one.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import sentencepiece

SPACE = "▁"
UNIT = re.compile(f"[ {SPACE}]+[^ {SPACE}]*")
_CUT = re.compile(f"(?<=[^ {SPACE}])[ {SPACE}]")


def model_path(tokenizers: str | None = None) -> str:
    """The 32,000-piece model in ``tokenizers``, by default the folder in ``TOKENIZER_DIR``."""
    return os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def model_bytes(path: str) -> bytes:
    """The model as bytes, to send to executors, which need no copy of the file.

    Fails when a piece has a ``▁`` after another character, as texts could not be cut then.
    """
    processor = sentencepiece.SentencePieceProcessor(model_file=path)
    if any(SPACE in processor.id_to_piece(i).lstrip(SPACE) for i in range(processor.get_piece_size())):
        raise ValueError(f"{path} has pieces that span words")
    return processor.serialized_model_proto()


def parts(text: str, size: int = 1 << 20) -> Iterator[str]:
    """``text`` in parts of about ``size`` characters, cut where a space follows another character.

    Each later part lacks that space: the encoder puts it back, as it does before the first.
    """
    start = 0
    while start < len(text):
        cut = _CUT.search(text, start + size)
        end = cut.start() if cut else len(text)
        yield text[start:end]
        start = end + 1
        if start == len(text):
            yield ""


def units(part: str) -> list[str]:
    """``part`` cut before each run of spaces, every unit without its first space.

    The encoder gives the same tokens for the units as for the part.
    """
    if SPACE in part or "  " in part or part[:1] == " ":
        return [unit[1:] for unit in UNIT.findall(" " + part)]
    return part.split(" ")
