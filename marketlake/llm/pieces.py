"""SentencePiece encoding by streaming Viterbi, and decoding back to the exact text.

Of all ways to spell a text with the model's pieces, the one with the highest sum of the
pieces' stored scores wins (of equal sums, the one whose last piece is longest). The search
keeps only the best path to each of the last few positions, as many as the longest piece has
letters. Whenever all of these paths come through one boundary, the ids before it are final and
are handed out, so memory depends on the model, not on the text's length.

Letters that no piece has become byte pieces, and so does a "▁" in the text itself, which
the model uses for spaces. Decoding therefore gives back every text exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StringType, StructField, StructType

#: The vocabulary's sign for a space.
SPACE = "▁"
#: What an unknown letter costs beyond the lowest score of any piece.
UNKNOWN_PENALTY = 10.0
#: Words kept with their ids per worker process (about 200 bytes each); later new words are
#: encoded each time, and the common words come early.
_KEPT = 600_000
#: Rows that a worker encodes or decodes at a time.
ROWS_AT_ONCE = 500


class Spelling:
    """What each id of a SentencePiece vocabulary with byte fallback stands for."""

    def __init__(self, model: bytes):
        import sentencepiece

        loaded = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(loaded.get_piece_size())
        plain = [i for i in ids if not (loaded.is_control(i) or loaded.is_unknown(i)
                                        or loaded.is_unused(i) or loaded.is_byte(i))]
        self._pieces = {loaded.id_to_piece(i).replace(SPACE, " "): (loaded.get_score(i), i)
                        for i in plain}
        self._bytes = [loaded.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if not all(map(loaded.is_byte, self._bytes)):
            raise ValueError("the model has no byte pieces, so it can't spell every text")
        self._spelled = [b""] * len(ids)
        for piece, (_, i) in self._pieces.items():
            self._spelled[i] = piece.encode()
        for b, i in enumerate(self._bytes):
            self._spelled[i] = bytes([b])

    def decode(self, ids: np.ndarray) -> str:
        """The text of some ids, without the space that encoding puts in front."""
        spelled = self._spelled
        return b"".join([spelled[i] for i in ids.tolist()])[1:].decode()


class Pieces(Spelling):
    """The same vocabulary with its tables for encoding."""

    def __init__(self, model: bytes):
        super().__init__(model)
        # Every beginning of a piece, with None where it is no piece itself.
        self._starts = {piece[:n]: None for piece in self._pieces for n in range(1, len(piece))}
        self._starts |= self._pieces
        self._longest = max(map(len, self._pieces))
        self._unknown = min(score for score, _ in self._pieces.values()) - UNKNOWN_PENALTY
        # Two letters that no piece has side by side are a boundary of every path.
        self._joined = {piece[n:n + 2] for piece in self._pieces for n in range(len(piece) - 1)}
        cuttable = not any(" " in piece.lstrip(" ") or "\n" in piece for piece in self._pieces)
        self._words = re.compile(r" *[^ \n]+| +|\n+" if cuttable else r"(?s).+")
        self._known: dict[str, bytes] = {}
        self._known_parts: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        """The text's ids as little-endian 32-bit integers; none for an empty text."""
        if not text:
            return b""
        known = self._known
        return b"".join([known.get(word) or self._word(word)
                         for word in self._words.findall(" " + text)])

    def _word(self, word: str) -> bytes:
        """The ids of one word, put together from the parts between its sure boundaries."""
        known, joined, start, ids = self._known_parts, self._joined, 0, b""
        for at in range(1, len(word) + 1):
            if word[at - 1:at + 1] not in joined:
                part = word[start:at]
                found = known.get(part)
                if found is None:
                    found = np.array([i for run in self.stream(part) for i in run], "<i4").tobytes()
                    if len(part) <= 64 and len(known) < _KEPT:
                        known[part] = found
                ids += found
                start = at
        if len(word) <= 64 and len(self._known) < _KEPT:
            self._known[word] = ids
        return ids

    def stream(self, text: str) -> Iterator[list[int]]:
        """Runs of final ids, each handed out as soon as every surviving path agrees on it."""
        starts, n, longest = self._starts, len(text), self._longest
        best: dict[int, float] = {0: 0.0}
        back: dict[int, tuple[int, int]] = {}  # end of a piece: its start and id, -1 if unknown
        done, check = 0, 4 * longest
        for at in range(n):
            score = best.pop(at)
            end, one = at + 1, False
            while end <= n and (found := starts.get(text[at:end], 0)) != 0:
                if found:
                    one = one or end == at + 1
                    total = score + found[0]
                    if end not in best or total > best[end]:
                        best[end], back[end] = total, (at, found[1])
                end += 1
            if not one:
                total = score + self._unknown
                if at + 1 not in best or total > best[at + 1]:
                    best[at + 1], back[at + 1] = total, (at, -1)
            if at + 1 - done >= check and at + 1 < n:
                # Follow the paths to all open positions back until they are one.
                ends = set(best)
                while len(ends) > 1:
                    ends.add(back[last][0] if (last := max(ends)) > done else done)
                    ends.discard(last)
                boundary = ends.pop()
                if boundary > done:
                    yield self._ids(text, back, done, boundary)
                    # Scores count from the lowest open path, so they stay exact at any length.
                    least = min(best.values())
                    best = {end: score - least for end, score in best.items()}
                    done, check = boundary, 4 * longest
                else:
                    check *= 2
        if n > done:
            yield self._ids(text, back, done, n)

    def _ids(self, text: str, back: dict[int, tuple[int, int]], start: int, end: int) -> list[int]:
        """Ids of the path from start to end, whose steps are then forgotten."""
        ids: list[int] = []
        at = end
        while at > start:
            before, i = back[at]
            ids.extend([i] if i >= 0 else
                       [self._bytes[b] for b in reversed(text[before:at].encode())])
            at = before
        for at in range(start + 1, end + 1):
            back.pop(at, None)
        return ids[::-1]


@lru_cache(maxsize=2)
def _pieces(model: bytes) -> Pieces:
    """One vocabulary, with its table of words, per worker process."""
    return Pieces(model)


@lru_cache(maxsize=2)
def _spelling(model: bytes) -> Spelling:
    """One vocabulary for decoding alone per worker process."""
    return Spelling(model)


def _few_at_once(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that a worker holds little beside its tables."""
    for batch in batches:
        for start in range(0, len(batch), ROWS_AT_ONCE):
            yield batch.slice(start, ROWS_AT_ONCE)


def encode_pieces(docs: DataFrame, model: bytes, verify: bool = False) -> DataFrame:
    """`docs` (text, any others) with ids array<int>, the text's pieces, in place of any `ids`.

    Null and empty texts have no ids, and an empty table gives an empty result. With `verify`,
    column exact says whether the ids spell the text again. Nothing is shuffled; each task holds a
    few hundred rows at a time.
    """
    added = [StructField("ids", ArrayType(IntegerType()))] + verify * [StructField("exact", BooleanType())]
    kept = [c for c in docs.columns if c.lower() not in [field.name for field in added]]
    at = next(n for n, c in enumerate(kept) if c.lower() == "text")

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pieces(model)
        for batch in _few_at_once(batches):
            texts = [text or "" for text in batch.column(at).to_pylist()]
            ids = [pieces.encode(text) for text in texts]
            ends = np.cumsum([0, *(len(i) // 4 for i in ids)])
            columns = [pa.LargeListArray.from_arrays(
                pa.array(ends, pa.int64()), pa.array(np.frombuffer(b"".join(ids), "<i4"))).cast(
                pa.list_(pa.int32()))]
            if verify:
                columns.append(pa.array([pieces.decode(np.frombuffer(i, "<i4")) == text
                                         for i, text in zip(ids, texts)], pa.bool_()))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *columns], names=[*batch.schema.names, *(f.name for f in added)])

    rows = docs.select(*[f"`{c}`" for c in kept])
    return rows.mapInArrow(encoded, StructType([*rows.schema, *added]))


def decode_pieces(encoded: DataFrame, model: bytes, ids: str = "ids") -> DataFrame:
    """`encoded` with column decoded: the text that its ids spell; empty where ids are null."""
    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = _spelling(model).decode
        for batch in _few_at_once(batches):
            lists = batch.column(at)
            texts = [decode(lists[n].values.to_numpy()) if lists[n].is_valid else ""
                     for n in range(len(lists))]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(texts, pa.string())], names=[*batch.schema.names, "decoded"])

    kept = [c for c in encoded.columns if c.lower() != "decoded"]
    at = kept.index(ids)
    rows = encoded.select(*[f"`{c}`" for c in kept])
    return rows.mapInArrow(decoded, StructType(
        [*rows.schema, StructField("decoded", StringType())]))
