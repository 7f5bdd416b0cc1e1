"""Words of long texts, a bounded piece at a time."""

from __future__ import annotations

from collections.abc import Iterator

PIECE = 1 << 20
SPACE = b" \t\n\r\x0b\x0c"


def word_pieces(text: bytes, piece: int = PIECE) -> Iterator[list[bytes]]:
    """The words between ASCII white space, from about ``piece`` bytes of text at a time."""
    start = 0
    while start < len(text):
        end = start + piece
        while end < len(text) and text[end] not in SPACE:
            end += 1
        yield text[start:end].split()
        start = end
