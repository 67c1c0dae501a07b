"""The audit of sources against a plain count over made-up texts."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest

from marketlake.llm import divergence, words

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, lang string, source string, term string"


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def made_up_rows():
    rows = []
    for n in range(240):
        said = " ".join(f"w{'abcdefghij'[(n * k) % 10]} É{'xyz'[n % 3]}" for k in range(1, 2 + n % 7))
        rows.append((n, said, ["en", "de", None][n % 3], [None, "a", "b", "", "hot", "hot"][n % 6], "mine"))
    rows += [(900, None, "en", "silent", None), (901, "", "xx", "only", None), (902, "rare words", "xx", "o2", None),
             (903, "The the THE wa " * 50_000, "en", "a", None), (903, "wa", "en", "a", None)]
    return rows


def expected(rows, least, top):
    counts, having, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for _, text, lang, source, _ in rows:
        lang, source, found = lang or "", source or "", TERM.findall(lower(text or ""))
        groups[lang].add(source)
        counts[lang, source].update(found)
        having[lang].update(set(found))
    out = []
    for lang, sources in groups.items():
        kept = [t for t, n in having[lang].items() if n >= least]

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 1_000_000_000 * (count[t] + 2) // (total + 2 * len(kept)) for t in kept}

        def f(p, q):
            return (p - q) ** 2 // (p + q)

        whole = shares(sum((counts[lang, s] for s in sources), Counter()))
        of = {s: shares(counts[lang, s]) for s in sources}
        for s in sources:
            parts = {"pair": [(o, sum(f(of[s][t], of[o][t]) for t in kept)) for o in sources if o != s],
                     "term": [(t, f(of[s][t], whole[t])) for t in kept
                              if counts[lang, s][t] and of[s][t] > whole[t]]}
            for part, items in parts.items():
                items.sort(key=lambda i: (-i[1], i[0].encode()))
                out += [(lang, s, part, item, value, rank) for rank, (item, value) in enumerate(items, 1)
                        if part == "pair" or rank <= top]
    return out


@pytest.mark.parametrize("least, entries, sums", [(10, 1_000_000, 4_000_000), (3, 5, 5), (1000, 50, 5)])
def test_equals_a_plain_count(spark, monkeypatch, least, entries, sums):
    monkeypatch.setattr(divergence, "BLOCK_ENTRIES", entries)
    monkeypatch.setattr(divergence, "PAIR_SUMS", sums)
    monkeypatch.setattr(divergence, "ROWS_TOGETHER", 1 + least % 4)
    rows = made_up_rows()
    got = divergence.source_divergence(spark.createDataFrame(rows, SCHEMA).repartition(3), least, top_terms=4)
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, got.collect())) == sorted(expected(rows, least, 4))


def test_nothing(spark):
    assert divergence.source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0


def test_pieces_end_between_words():
    text = ("Abc dÉf9 " * 40 + "x" * 300 + " y").encode()
    cut = list(words.pieces(text, words.LETTERS, size=50))
    assert b"".join(cut) == text.translate(words.LETTERS)
    assert b" ".join(cut).split() == text.translate(words.LETTERS).split()
    assert len(cut) > 5 and list(words.pieces(None, words.LETTERS)) == []
