"""Words of a text, as bytes."""

from __future__ import annotations

# Bytes of a UTF-8 text: words are digits, letters in lower case and all that is not ASCII.
WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in bytes(range(256)).lower())


def words_of(text: str | None) -> list[bytes]:
    """Stretches of digits, letters and characters beyond ASCII, with A-Z in lower case."""
    return (text or "").encode().translate(WORD_BYTES).split()
