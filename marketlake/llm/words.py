"""Words of whole texts as bytes, in pieces of bounded size.

Texts are read as UTF-8. A word is a run of the ASCII characters that a table keeps and of any
characters beyond ASCII. Only A-Z are lower-cased.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import pyarrow as pa

#: Bytes of a text that are handled at a time.
PIECE = 1 << 20


def word_bytes(kept: str) -> bytes:
    """A table for bytes.translate: `kept` and what is beyond ASCII stay, A-Z turn into a-z where
    these are kept, and all else becomes a space."""
    return bytes(b if b > 127 or chr(b) in kept else ord(chr(b).lower())
                 if chr(b) in string.ascii_uppercase and chr(b).lower() in kept else 32
                 for b in range(256))


LETTERS = word_bytes(string.ascii_lowercase)
LETTERS_AND_DIGITS = word_bytes(string.ascii_lowercase + string.digits)


def utf8(texts: pa.Array) -> list[bytes | None]:
    """The bytes of a column of texts."""
    return texts.cast(pa.large_binary() if pa.types.is_large_string(texts.type) else pa.binary()).to_pylist()


def pieces(text: bytes | None, table: bytes, size: int = PIECE) -> Iterator[bytes]:
    """The text's words, parted by spaces, in pieces that end between words."""
    text = text or b""
    start = 0
    while start < len(text):
        piece = text[start:start + size].translate(table)
        if start + size < len(text):
            cut = piece.rfind(b" ")
            while cut < 0:  # a word that is longer than a piece
                more = text[start + len(piece):start + len(piece) + size].translate(table)
                at = more.find(b" ")
                piece, cut = (piece + more[:at + 1], len(piece) + at) if at >= 0 else (
                    piece + more, -1 if more else len(piece))
            piece = piece[:cut + 1]
        yield piece
        start += len(piece)
