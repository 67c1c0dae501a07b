"""Token ids of whole texts from a byte-level BPE tokenizer, with each word encoded once.

A byte-level BPE splits a text into words before it merges, and never joins a white-space
character to what stands before it. So a text can be cut in front of every run of white
space, and the ids of the cuts, put together, are the ids of the text. Natural text repeats
its words, which makes a table of cuts several times faster than encoding each text anew.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from functools import lru_cache

import numpy as np
import regex

#: A run of white space with the word after it, or white space that ends the text.
_CUTS = re.compile(r"\s*\S+|\s+")
#: Control characters that Python takes for white space, but a tokenizer doesn't: a text that has
#: one is encoded in one piece.
_NO_SPACE = ("\x1c", "\x1d", "\x1e", "\x1f")
#: Marks that are a word of their own when a single one ends a cut.
_MARKS = frozenset(".,;:!?")
#: How a byte-level BPE splits text into words.
_WORDS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Entries kept in a worker process (about 150 bytes each); what comes later is encoded without
#: being kept, and the common words come early.
_KEPT = 1_000_000


def _byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in a byte-level vocabulary."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = (b for b in range(256) if b not in set(printable))
    return {b: chr(b) for b in printable} | {b: chr(256 + n) for n, b in enumerate(others)}


class ChunkTokenizer:
    """Encodes texts to little-endian unsigned 32-bit ids, as the tokenizer itself would.

    Texts with the name of an added token, such as "<|endoftext|>", are encoded as a whole, since
    the name stands for that token's id. So is every text if the tokenizer is no plain byte-level BPE.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        made = json.loads(tokenizer_json)
        self._whole = [*_NO_SPACE, *(t["content"] for t in made.get("added_tokens") or ())]
        split = made["pre_tokenizer"] or {}
        self._plain = (made["normalizer"] is None and made["model"]["type"] == "BPE"
                       and split.get("type") == "ByteLevel" and split.get("use_regex", True)
                       and not split["add_prefix_space"])
        self._model = self._tokenizer.model
        self._letters = _byte_letters()
        self._cuts: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        if not text:
            return b""
        if not self._plain or any([name in text for name in self._whole]):
            ids = self._tokenizer.encode(text, add_special_tokens=False).ids
            return np.array(ids, "<u4").tobytes()
        known = self._cuts
        return b"".join([known.get(cut) or self._cut(cut) for cut in _CUTS.findall(text)])

    def _cut(self, cut: str) -> bytes:
        """A cut's ids; most cuts are one word, or one with a mark after it."""
        mark = cut[-1] if cut[-1] in _MARKS else ""
        word = cut[:-1] if mark else cut
        known = self._cuts
        if (word[1:] if word[:1] == " " else word).isalpha():
            ids = known.get(word) or self._word(word)
            if not mark:
                return ids  # _word has kept it
            ids += known.get(mark) or self._word(mark)
        else:
            ids = b"".join([known.get(part) or self._word(part) for part in _WORDS.findall(cut)])
        if len(known) < _KEPT:
            known[cut] = ids
        return ids

    def _word(self, word: str) -> bytes:
        spelled = word if word.isascii() and word.isalpha() else word.encode().decode(
            "latin-1").translate(self._letters)
        ids = array("I", [token.id for token in self._model.tokenize(spelled)]).tobytes()
        if len(self._cuts) < _KEPT:
            self._cuts[word] = ids
        return ids


@lru_cache(maxsize=2)
def chunk_tokenizer(tokenizer_json: str) -> ChunkTokenizer:
    """One tokenizer, with its tables of words, per worker process."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
    return ChunkTokenizer(tokenizer_json)
