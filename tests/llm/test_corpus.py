"""Corpus jobs against brute force, exact round trips and held-out labels, on small made-up rows
with nulls, empty texts, ties, repeated rows and clashing column names."""

from __future__ import annotations

import itertools
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlake.llm import (
    chunk_tokens, exact_dedup, licenses, links, mixing, near_dedup, pieces, pseudonyms, quality, token_planes,
    token_rollups, vectors)
from marketlake.llm.queries import tokenizer_file
from marketlake.sources.storage import scratch_path

# All texts are made up for these tests.
LONG = " ".join(f"word{n % 97} item{n}" for n in range(3000))
TEXTS = [None, "", " ", "a  b\n\nc", "a b c", "a\tb c", LONG, LONG, LONG + "!", "é中文 ▁ <|endoftext|>  x\x1c y",
         "   ", "a" * 5000, "\n"]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(n, text, "en", f"s{n % 3}" if n % 4 else None, None, "mine") for n, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("bits", [1, 8])
def test_token_blocks_round_trip(spark, docs, bits):
    from tokenizers import Tokenizer

    made = tokenizer_file("byte_bpe_50k.json").decode()
    plain = Tokenizer.from_str(made)
    path = scratch_path(spark, "blocks")
    token_planes.write_token_blocks(docs, path, made, end_id=2, block_ids=64, plane_bits=bits)
    got = {r.doc_id: r for r in token_planes.read_token_ids(spark, path).collect()}
    start = 0
    for doc_id, text in enumerate(TEXTS):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 2]
        row = got[doc_id]
        assert (row.start, row.n_tokens) == (start, len(ids))
        assert zlib.crc32(row.ids) == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    assert len(got) == len(TEXTS)


def test_names_of_special_tokens_are_their_ids():
    from tokenizers import Tokenizer

    made = tokenizer_file("byte_bpe_50k.json").decode()
    for text in ("<|endoftext|>", "a <|endoftext|> b", "end.<|endoftext|>\n\nNew", "a <|endoftext| > b"):
        ids = np.frombuffer(chunk_tokens.ChunkTokenizer(made).encode(text), "<u4").tolist()
        assert ids == Tokenizer.from_str(made).encode(text, add_special_tokens=False).ids
        assert (50256 in ids) == ("<|endoftext|>" in text)


def test_ids_equal_the_tokenizers_own_for_any_mix_of_spaces_and_marks():
    from tokenizers import Tokenizer

    made = tokenizer_file("byte_bpe_50k.json").decode()
    plain, fast, draw = Tokenizer.from_str(made), chunk_tokens.ChunkTokenizer(made), random.Random(5)
    letters = [*"   \t\n\r\x0b\x0c\x85\xa0\u2003\u3000aabWé中9١.,;!?'-_²", "'s", "the", "\x1c", "..."]
    for _ in range(20_000):
        text = "".join(draw.choices(letters, k=draw.randrange(1, 14)))
        ids = np.frombuffer(fast.encode(text), "<u4").tolist()
        assert ids == plain.encode(text, add_special_tokens=False).ids, repr(text)


def test_token_blocks_of_nothing(spark, empty):
    path = scratch_path(spark, "blocks")
    token_planes.write_token_blocks(empty, path, tokenizer_file("byte_bpe_50k.json").decode(), 2)
    assert token_planes.read_token_ids(spark, path).count() == 0


def test_exact_copies(docs, empty):
    groups = defaultdict(list)
    for n, text in enumerate(TEXTS):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(n)
    want = {n: (min(g), len(g), n == min(g)) for g in groups.values() for n in g}
    rows = exact_dedup.exact_copies(docs, first_digit=2).collect()
    assert {r.row.doc_id: (r.keep_id, r.group_size, r.kept) for r in rows} == want
    assert all(r.row.kept == "mine" for r in rows)
    assert exact_dedup.exact_copies(empty).count() == 0


def test_one_of_repeated_rows_is_kept(docs):
    rows = exact_dedup.exact_copies(docs.unionByName(docs)).where("kept").collect()
    assert len(rows) == len({re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for t in TEXTS})


def test_pieces_spell_the_exact_text(docs, empty):
    model = tokenizer_file("piece_bpe_32k.model")
    rows = pieces.decode_pieces(pieces.encode_pieces(docs, model), model).collect()
    assert all(r.decoded == (r.text or "") for r in rows) and len(rows) == len(TEXTS)
    assert pieces.encode_pieces(empty, model).count() == 0
    clashing = docs.withColumnsRenamed({"kept": "Exact", "source": "IDS"})
    checked = pieces.encode_pieces(clashing, model, verify=True)
    assert checked.columns == ["doc_id", "text", "lang", "n_chars", "ids", "exact"]
    assert [r.ids for r in checked.orderBy("doc_id").collect()] == [
        r.ids for r in sorted(rows, key=lambda r: r.doc_id)] and checked.where("not exact").isEmpty()


def test_streamed_pieces_are_the_best_path():
    vocabulary = pieces.Pieces(tokenizer_file("piece_bpe_32k.model"))
    text = " " + "internationalisation" * 40
    best = [(0.0, 0)] + [(-np.inf, 0)] * len(text)
    for end in range(1, len(text) + 1):
        for start in range(max(0, end - 16), end):
            if found := vocabulary._pieces.get(text[start:end]):
                if best[start][0] + found[0] > best[end][0]:
                    best[end] = (best[start][0] + found[0], found[1])
    runs = list(vocabulary.stream(text))
    scores = {i: score for score, i in vocabulary._pieces.values()}
    assert len(runs) > 1  # handed out along the way
    assert sum(scores[i] for run in runs for i in run) == best[-1][0]


def test_mix_meets_targets(spark):
    rows = [(n, f"s{n % 7}" if n % 5 else None, n % 50, float(n % 3)) for n in range(5000)]
    sizes = spark.createDataFrame(rows, "doc_id long, source string, size long, weight double")
    plan = mixing.mix_plan(sizes).collect()
    taken, target, size = Counter(), {}, {}
    for r in plan:
        taken[r.source] += r["size"] * r.copies
        target[r.source], size[r.source] = r.target, r.source_size
    assert len(plan) == 5000 and sum(target.values()) == pytest.approx(1.5 * sum(size.values()))
    for source in target:
        assert target[source] <= 2 * size[source] + 1e-6
        assert abs(taken[source] - target[source]) <= 50
    assert sorted(plan) == sorted(mixing.mix_plan(sizes.repartition(5)).collect())
    assert mixing.mix_plan(sizes.limit(0)).count() == 0


def test_quality_model_on_held_out_rows():
    random = np.random.default_rng(3)
    x = random.normal(size=(3000, len(quality.MEASURES)))
    y = ((x[:, 0] > 0) ^ (x[:, 1] > 0)).astype("f8")  # only the pair of measures tells
    model = quality.fit(x[:2000], y[:2000])
    assert ((model.score(x[2000:]) > 0.5) == y[2000:]).mean() > 0.9


def test_quality_of_odd_texts(spark, docs, empty):
    labels = spark.createDataFrame([(n, n % 2) for n in range(9)], "doc_id long, quality int")
    model = quality.train(docs, labels)
    scores = [r.score for r in quality.score_quality(docs, model).collect()]
    assert len(scores) == len(TEXTS) and all(0 <= s <= 1 for s in scores)
    assert quality.score_quality(docs, quality.train(empty, labels)).where("score = 0.5").count() == len(TEXTS)


def test_near_duplicates(spark, empty):
    random = np.random.default_rng(5)
    vocabulary = [f"w{n}" for n in range(3000)]
    rows, group = [], {}
    for first in range(0, 200, 5):
        words = list(random.choice(vocabulary, 120))
        for n in range(5):  # one word of 120 changes: a similarity of 0.92 to the first
            other = list(words)
            other[20 * n + 3] = "new" if n else other[3]
            rows.append((first + n, " ".join(other)))
            group[first + n] = first
    rows += [(500, None), (501, ""), (502, "one two"), (None, "alone")]
    group |= {500: 500, 501: 500, 502: 502, None: None}
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = near_dedup.near_duplicates(docs).collect()
    assert {r.doc_id: r.group_id for r in got} == group
    assert sum(r.kept for r in got) == 43
    assert near_dedup.near_duplicates(empty).count() == 0


def test_near_copy_behind_more_alike_texts(spark):
    """Texts with a passage moved share more k-mers than the near copy, but are no near duplicates."""
    random = np.random.default_rng(4)
    words = [f"w{n}" for n in range(400)]
    rows = []
    for n in range(60):
        start = int(random.integers(0, 340))
        rest = words[:start] + words[start + 60:]
        to = int(random.choice([at for at in range(341) if abs(at - start) >= 60]))
        rows.append((n, " ".join(rest[:to] + words[start:start + 60] + rest[to:])))
    copy = [f"new{n}" if n % 57 == 30 else word for n, word in enumerate(words)]
    rows += [(100, " ".join(copy)), (101, " ".join(words))]
    got = dict(near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).select(
        "doc_id", "group_id").collect())
    assert (got[100], got[101]) == (100, 100)


def test_repeated_words_leave_others_as_they_are():
    once, twice = (near_dedup.kmers(near_dedup.word_hashes(t), 1) for t in ("a b c", "a b c a a"))
    assert once.tolist() == twice[:3].tolist() and len(set(twice.tolist())) == 5


def test_short_near_copies_share_a_sketch():
    for n in range(1000):
        short = " ".join(f"w{n}x{at}" for at in range(8))
        a, b = (near_dedup.sketches(near_dedup.word_hashes(t)) for t in (short, short + " more"))
        assert np.intersect1d(a, b).size


def test_near_duplicates_against_alignment_of_all_pairs(spark):
    """Made-up texts with 1 to 15% of their words changed, dropped or added."""
    random = np.random.default_rng(7)
    texts = []
    for n in range(60):
        words = [f"w{w}" for w in random.integers(0, 5000, random.integers(20, 140))]
        texts.append(words)
        for share in random.uniform(0.01, 0.15, 2):
            other = []
            for word in words:
                edit = random.integers(0, 3) if random.random() < share else 3
                other += [["new"], [], [word, "new"], [word]][edit]
            texts.append(other)
    linked = set()
    for a, b in itertools.combinations(range(len(texts)), 2):
        longer = max(len(texts[a]), len(texts[b]))
        if len(set(texts[a]) & set(texts[b])) > longer / 2 and edit_distance(texts[a], texts[b]) <= 0.2 * longer:
            linked.add((a, b))
    rows = [(n, " ".join(words)) for n, words in enumerate(texts)]
    group = dict(near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).select(
        "doc_id", "group_id").collect())
    assert len(linked) > 100
    assert sum(group[a] == group[b] for a, b in linked) >= 0.95 * len(linked)
    known = {b: a for a, b in sorted(linked, reverse=True)}
    assert all(n == g or n in known for n, g in group.items())


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_edit_distance_within_band():
    random = np.random.default_rng(1)
    for _ in range(500):
        a, b = (bytes(random.integers(0, 3, random.integers(0, 12)).astype("u1")) for _ in "ab")
        assert near_dedup.edits_within(a, b, 12) == edit_distance(a, b)
        assert (near_dedup.edits_within(a, b, 2) is None) == (edit_distance(a, b) > 2)


def test_components_of_a_chain(spark):
    chain = spark.createDataFrame([(n, n + 1) for n in range(40)] + [(100, 90), (7, 7)], "a long, b long")
    got = dict(links.components(chain).collect())
    assert got == {n: 0 for n in range(41)} | {90: 90, 100: 90}


def test_near_vectors_against_brute_force(spark):
    random = np.random.default_rng(2)
    centres = random.normal(size=(20, 16))
    x = (centres[random.integers(0, 20, 600)] + random.normal(size=(600, 16)) * 0.12).astype("f4")
    x[5] = x[6]
    rows = [(n, [float(v) for v in row], n % 2) for n, row in enumerate(x)]
    odd = [(900, None, 0), (901, [0.0] * 16, 0), (902, [float("nan")] * 16, 0), (903, [None] * 16, 1),
           (904, [float(v) for v in x[5]], None), (905, [], 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")
    unit = x.astype("f8") / np.linalg.norm(x.astype("f8"), axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.98) & (np.arange(600)[:, None] % 2 == np.arange(600) % 2)
    np.fill_diagonal(near, False)
    got = {r.vec_id: r for r in vectors.near_vectors(table, block_rows=16).collect()}
    assert [got[n].n_links for n in range(600)] == near.sum(1).tolist()
    root = np.arange(600)
    for _ in range(600):
        root = np.minimum(root, np.where(near, root[None, :], 600).min(1))
    assert [got[n].component_id for n in range(600)] == root.tolist()
    assert all(got[n].kept and got[n].n_links == 0 for n in range(900, 906))


def test_pseudonyms_keep_format_and_links():
    key = b"made up for this test"
    text = "4111 1111 1111 1111, ann.x7@mail.example, (555) 555-0100, 192.0.2.7, 1999-02-28, 1999-02-30"
    new, kinds = pseudonyms.pseudonymise(text, key)
    assert kinds == ["card", "mail", "phone", "address", "date"]
    assert re.sub(r"[a-z]", "a", re.sub(r"\d", "0", new.split(", (")[0])).startswith("0000 0000 0000 0000, aaa.a0@")
    card = re.sub(r"\D", "", new.split(",")[0])
    assert pseudonyms.luhn_digit(card[:-1]) == card[-1] and new.endswith("1999-02-30")
    assert pseudonyms.pseudonymise(text, key)[0] == new
    assert pseudonyms.pseudonymise("4111111111111112 and 12", key) == ("4111111111111112 and 12", [])
    assert sorted(pseudonyms.permute(n, 1000, key, "x") for n in range(1000)) == list(range(1000))


@pytest.mark.parametrize("number, rest, kind", [  # made up, or published as examples
    ("4111 1111 1111 1111", " 12/27", "card"), ("4111111111111111", " 123", "card"),
    ("AT61 1904 3002 3457 3201", " BIC", "bank")])
def test_pseudonyms_of_numbers_before_others(number, rest, kind):
    alone = pseudonyms.pseudonymise(number, b"k")
    assert alone[0] != number and alone[1] == [kind]
    assert pseudonyms.pseudonymise(number + rest, b"k") == (alone[0] + rest, [kind])
    assert pseudonyms.pseudonymise("3001 " + number, b"k") == ("3001 " + alone[0], [kind])


@pytest.mark.parametrize("value, kind", [(v, "date") for v in (  # all made up
    "17.05.1983", "05/17/1983", "17/05/1983", "5/7/1983", "1983/05/17", "05/17/83", "17 May 1983",
    "17th of June 1983", "Sept. 17, 1983", "MARCH 3rd, 1983")] + [(v, "phone") for v in (
        "+49 30 1234567", "+44 20 7946 0958", "+33 1 23 45 67 89", "+49 (0)30 1234567", "+4930123456")])
def test_pseudonyms_of_written_forms(value, kind):
    new, kinds = pseudonyms.pseudonymise(f"on {value}, or", b"k")
    assert kinds == [kind] and value not in new
    form = lambda text: re.sub(r"[a-z]+", "a", re.sub(r"\d+", "0", text.lower()))
    assert form(new) == form(f"on {value}, or")


def test_pseudonyms_of_dates_are_one_to_one():
    days = [f"{d:02d}/{m:02d}/{y}" for y in (1983, 1984) for m in range(1, 32) for d in range(1, 32)
            if min(m, d) <= 12 and max(m, d) <= 28]
    new = {pseudonyms.pseudonymise(day, b"k")[0] for day in days}
    assert len(new) == len(days)
    stamp = pseudonyms.pseudonymise("1983-05-17T08:00", b"k")[0]
    assert stamp == pseudonyms.pseudonymise("1983-05-17", b"k")[0] + "T08:00" != "1983-05-17T08:00"
    for plain in ("+1.23456789", "31.31.1983", "version 1.2.1983.4"):
        assert pseudonyms.pseudonymise(plain, b"k") == (plain, [])


def test_pseudonyms_of_odd_texts(docs, empty):
    rows = {r.doc_id: r for r in pseudonyms.pseudonymise_texts(docs, b"k").collect()}
    assert [rows[n].text for n in range(len(TEXTS))] == TEXTS
    assert pseudonyms.pseudonymise_texts(empty, b"k").count() == 0


def test_license_notices(spark):
    texts = ["Licensed under the Apache License, Version 2.0.", "ALL rights\nreserved; cc-by all rights reserved",
             "GNU General Public License v3 or MIT License", "accby generalpublic license", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in licenses.scan_licenses(docs).collect()}
    assert got[0].notice_labels == ["apache-2.0"] and got[0].first_word is None and got[0].score == 0.95
    assert (got[1].n_words, got[1].n_phrases, got[1].first_word, got[1].last_word) == (8, 3, 0, 5)
    assert sorted(got[1].phrase_labels) == ["cc-by", "reserved"]
    assert sorted(got[2].notice_labels) == ["gpl-3.0", "mit"] and got[2].phrase_labels == ["gpl"]
    for n in (3, 4, 5):
        assert got[n].n_phrases == 0 and got[n].score == 0 and not got[n].notice_labels


def test_license_identifiers(spark):
    texts = {"under GPL-3.0-only": "gpl-3.0", "LGPL-2.1+": "lgpl-2.1", "(MPL-2.0)": "mpl-2.0", "EUPL-1.2": "eupl-1.2",
             "BSL-1.0": "boost-1.0", "CC-BY-SA-4.0": "cc-by-sa-4.0", "Apache-2.0": "apache-2.0",
             "SPDX-License-Identifier: MIT": "mit", "# SPDX-License-Identifier: Apache-2.0 OR MIT\nx": "apache-2.0,mit",
             "SPDX-License-Identifier: BSD-3-Clause": "bsd-3-clause", '"license": "ISC"': "isc",
             "SPDX-License-Identifier: GPL-2.0": "gpl-2.0", "at MIT, with python and curl": ""}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: ",".join(sorted(r.notice_labels)) for r in licenses.scan_licenses(docs).collect()}
    assert [got[n] for n in range(len(texts))] == list(texts.values())


def test_token_totals_follow_changes(spark):
    def counts(rows):
        return spark.createDataFrame(
            rows, "doc_id long, source string, lang string, tokenizer string, tokens long")

    def now():
        return {(r.source, r.tokenizer): (r.docs, r.tokens) for r in token_rollups.totals(spark, store).collect()}

    store = scratch_path(spark, "totals")
    first = counts([(1, "a", "en", "v1", 10), (2, "a", "en", "v1", 5), (3, None, "en", "v1", 7),
                    (1, "a", "en", "v2", 9), (None, "a", "en", "v1", 1)])
    assert token_rollups.apply_batch(spark, store, "one", first)
    assert now() == {("a", "v1"): (3, 16), (None, "v1"): (1, 7), ("a", "v2"): (1, 9)}
    assert not token_rollups.apply_batch(spark, store, "one", first)  # sent again
    token_rollups.apply_batch(spark, store, "two", counts([(1, "b", "en", "v1", 12)]))
    assert now() == {("a", "v1"): (2, 6), ("b", "v1"): (1, 12), (None, "v1"): (1, 7), ("a", "v2"): (1, 9)}
    token_rollups.apply_batch(spark, store, "three", deletes=spark.createDataFrame([(1,), (3,), (8,)], "doc_id long"))
    assert now() == {("a", "v1"): (2, 6)}
    token_rollups.apply_batch(spark, store, "four", counts([(2, "a", "en", "v2", 4), (4, "a", "en", "v2", 3)]))
    token_rollups.apply_batch(spark, store, "five", counts([(2, "a", "en", "v1", 6), (4, "a", "en", "v1", 8)]),
                              spark.createDataFrame([(4,), (9,)], "doc_id long"))
    assert now() == {("a", "v1"): (3, 15), ("a", "v2"): (1, 4)}
