"""Document quality by a generalised additive model with pairwise interactions.

Each text becomes a dozen measures of its letters, words and lines. The model has a lookup
table per measure and one per pair of measures that still explains something together. The
tables are learned by cyclic boosting: measure after measure, round after round, a shallow tree
over the measure's bins is fitted to what the tables so far leave unexplained, and a small part
of it is added to that measure's table. A score is the sum of the looked-up values through the
logistic function, so anyone can read off what each measure contributes.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

#: Labelled rows that a model is fitted on at most, chosen by a hash of their ids.
TRAINING_ROWS = 20_000

MEASURES = ("log_words", "word_length", "distinct_words", "commonest_word", "upper", "digits",
            "spaces", "stops", "symbols", "bars", "exclamations", "other_bytes", "line_words",
            "repeated_lines", "repeated_pairs")

_CLASSES = np.zeros(256, np.intp)
for _n, _set in enumerate((b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\n\r\x0b\x0c",
                           b".,;:", b"#$%&*+=<>@^_~\\/{}[]", b"|", b"!?"), 1):
    _CLASSES[list(_set)] = _n
_CLASSES[128:] = 8


def measure(text: str) -> list[float]:
    """The text's MEASURES; all 0 for a text without words."""
    words = text.split()
    if not words:
        return [0.0] * len(MEASURES)
    raw = text.encode(errors="replace")
    letters = np.bincount(_CLASSES, np.bincount(np.frombuffer(raw, "u1"), minlength=256), 9)
    counts = Counter(words)
    lines = [line for line in text.split("\n") if line]
    pairs = len(set(zip(words, words[1:])))
    n = len(words)
    return [np.log(n), len(raw) / n, len(counts) / n, max(counts.values()) / n,
            *(letters[1:] / len(raw)), np.log(n / max(len(lines), 1)),
            1 - len(set(lines)) / max(len(lines), 1), 1 - pairs / max(n - 1, 1)]


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        x = np.array([measure(t or "") for t in batch["text"].to_pylist()], "f8")
        yield pa.RecordBatch.from_arrays(
            [batch["quality"], *x.reshape(-1, len(MEASURES)).T], names=["quality", *MEASURES])


@dataclass
class AdditiveModel:
    """Bin edges and lookup tables; `pairs` maps two measures' numbers to a table of both."""

    base: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray]

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of measures."""
        bins = _binned(x, self.edges)
        total = np.full(len(x), self.base)
        for table, column in zip(self.tables, bins.T):
            total += table[column]
        for (i, j), table in self.pairs.items():
            total += table[bins[:, i] // _PAIR_STEP, bins[:, j] // _PAIR_STEP]
        return 1 / (1 + np.exp(-total))


_BINS, _PAIR_STEP = 48, 6
_PAIR_BINS = _BINS // _PAIR_STEP


def _binned(x: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    return np.stack([np.searchsorted(e, c, side="right") for e, c in zip(edges, x.T)], axis=1)


def _tree(gain: np.ndarray, weight: np.ndarray, cuts: int) -> np.ndarray:
    """A value per bin, from a tree with so many cuts: each the best that the bins allow."""
    borders = [0, len(gain)]
    g, w = np.concatenate([[0], np.cumsum(gain)]), np.concatenate([[0], np.cumsum(weight)])
    fit = lambda a, b: (g[b] - g[a]) ** 2 / (w[b] - w[a] + 1.0)
    for _ in range(cuts):
        best = max(((fit(a, m) + fit(m, b) - fit(a, b)).max(initial=-1.0), a, b)
                   for a, b in zip(borders, borders[1:]) if (m := np.arange(a + 1, b)).size or True)
        if best[0] <= 1e-9:
            break
        _, a, b = best
        m = np.arange(a + 1, b)
        borders = sorted({*borders, int(m[np.argmax(fit(a, m) + fit(m, b))])})
    values = np.zeros(len(gain))
    for a, b in zip(borders, borders[1:]):
        values[a:b] = (g[b] - g[a]) / (w[b] - w[a] + 1.0)
    return values


def fit(x: np.ndarray, y: np.ndarray, rounds: int = 150, rate: float = 0.15,
        pairs: int = 8) -> AdditiveModel:
    """Fit a model to measures `x` and labels `y` (0 or 1); without rows it scores 0.5."""
    if not len(y):
        return AdditiveModel(0.0, [np.empty(0)] * len(MEASURES), [np.zeros(_BINS)] * len(MEASURES), {})
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, _BINS + 1)[1:-1])) for c in x.T]
    bins = _binned(x, edges)
    share = (y.sum() + 0.5) / (len(y) + 1)
    base = float(np.log(share / (1 - share)))
    total = np.full(len(y), base)
    tables = [np.zeros(_BINS) for _ in edges]

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return y - p, p * (1 - p)

    for _ in range(rounds):
        for table, column in zip(tables, bins.T):
            g, w = slopes()
            step = rate * _tree(np.bincount(column, g, _BINS), np.bincount(column, w, _BINS), 3)
            table += step
            total += step[column]

    coarse = bins // _PAIR_STEP
    cells = {(i, j): coarse[:, i] * _PAIR_BINS + coarse[:, j]
             for i in range(x.shape[1]) for j in range(i)}
    g, w = slopes()
    gain = {pair: (np.bincount(c, g, _PAIR_BINS ** 2) ** 2
                   / (np.bincount(c, w, _PAIR_BINS ** 2) + 1.0)).sum() for pair, c in cells.items()}
    chosen = sorted(gain, key=gain.get, reverse=True)[:pairs]
    both = {pair: np.zeros((_PAIR_BINS, _PAIR_BINS)) for pair in chosen}
    for _ in range(rounds // 3):
        for pair, table in both.items():
            g, w = slopes()
            c = cells[pair]
            g, w = (np.bincount(c, v, _PAIR_BINS ** 2).reshape(table.shape) for v in (g, w))
            # One cut along the first measure, then a tree along the second on either side.
            cut = max(range(1, _PAIR_BINS), key=lambda m: sum(
                (half.sum(0) ** 2 / (by.sum(0) + 1.0)).sum()
                for half, by in ((g[:m], w[:m]), (g[m:], w[m:]))))
            step = rate * np.concatenate([
                np.tile(_tree(half.sum(0), by.sum(0), 1), (len(half), 1))
                for half, by in ((g[:cut], w[:cut]), (g[cut:], w[cut:]))])
            table += step
            total += step.ravel()[c]
    return AdditiveModel(base, edges, tables, both)


def train(docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS) -> AdditiveModel:
    """Fit a model to at most `max_rows` rows of `labels` (doc_id, quality 0 or 1).

    Rows are chosen by a hash of doc_id, so a rerun learns from the same ones. Labels that are
    null or of documents not in `docs` are left out.
    """
    chosen = (labels.where("quality in (0, 1) and doc_id is not null").select("doc_id", "quality")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(max_rows))
    # Broadcast: max_rows bounds its size.
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "quality")
    table = rows.mapInArrow(_measured, "quality int, " + ", ".join(f"{m} double" for m in MEASURES)
                            ).toPandas().sort_values(["quality", *MEASURES])
    return fit(table[list(MEASURES)].to_numpy("f8"), table["quality"].to_numpy("f8"))


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """`docs` (text, any others) with score, the probability that its label is 1.

    Only the text is looked at. Null counts as empty; an input column named score is replaced.
    """
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.array([measure(t or "") for t in batch.column(at).to_pylist()], "f8")
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(model.score(x.reshape(-1, len(MEASURES))))],
                names=[*batch.schema.names, "score"])

    kept = [c for c in docs.columns if c.lower() != "score"]
    at = next(n for n, c in enumerate(kept) if c.lower() == "text")
    rows = docs.select(*[f"`{c}`" for c in kept])
    return rows.mapInArrow(scored, StructType(
        [*rows.schema, StructField("score", DoubleType())]))
