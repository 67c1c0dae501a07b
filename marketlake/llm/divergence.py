r"""How far the sources of each language differ in the terms they use.

Terms are `[^\x00-\x40\x5B-\x60\x7B-\x7F]+` after lower-casing A-Z. Texts are indexed in a single
pass: each task counts terms in memory until its block is full, hands the block out as a run in
the order of terms, and begins a new one. Runs are dealt to shards by a hash of language and term,
where Spark's sort merges them and one pass adds up the counts of each term.

A language keeps the terms that enough of its documents have. For each kept term, a group
(language and source) with `count` occurrences has the share p = 1 + floor(10^9 * (count + 2) /
(N + 2 * V)), where N is its occurrences of all V kept terms. Two shares differ by
f = floor((p - q)^2 / (p + q)), and two groups by the sum of f over all kept terms.

Most groups lack most terms. So the sum starts from V times the f of two absent terms. What a term
adds when one group has it depends on its count alone, and is worked out once per distinct count.
Only terms that both groups have are corrected one by one, in a stream over the terms. All of this
is exact arithmetic on whole numbers.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.llm.words import LETTERS, pieces, utf8
from marketlake.sources.storage import stage

#: Entries of a block in memory, at about 150 bytes each.
BLOCK_ENTRIES = 1_000_000
#: Sums of pairs that a task holds before it hands them on.
PAIR_SUMS = 4_000_000

#: Groups whose sums lie in one table.
ROWS_TOGETHER = 256

_COUNT = pa.schema([("lang", pa.string()), ("term", pa.string()), ("source", pa.string()),
                    ("n", pa.int64())])
#: A term's postings: its occurrences in each source and, under the source null, the documents of
#: the language that have it. The term null has all sources of the language, each with 0.
_POSTINGS = "lang string, term string, sources array<string>, counts array<long>"


def _term_ends(rows: pa.Table) -> np.ndarray:
    """Where a language or term begins or ends in sorted rows, from 0 to the number of rows."""
    new = np.ones(len(rows) + 1, bool)
    new[1:-1] = False
    for name in ("lang", "term"):
        codes = rows[name].combine_chunks().dictionary_encode().indices.fill_null(-1).to_numpy()
        new[1:-1] |= codes[1:] != codes[:-1]
    return np.flatnonzero(new)


def _postings(rows: pa.Table, firsts: np.ndarray, ends: np.ndarray, sources: pa.Array, n: np.ndarray) -> pa.RecordBatch:
    """The language and term of the rows `firsts`, each with its entries up to the next of `ends`."""
    keys = rows.select(["lang", "term"]).take(pa.array(firsts)).combine_chunks()
    offsets = pa.array(ends, pa.int32())
    return pa.RecordBatch.from_arrays(
        [keys["lang"].combine_chunks(), keys["term"].combine_chunks(), pa.ListArray.from_arrays(offsets, sources),
         pa.ListArray.from_arrays(offsets, pa.array(n, pa.int64()))], names=["lang", "term", "sources", "counts"])


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The postings of each block, in the order of language and term."""
    counts: dict[tuple[str, str], Counter] = defaultdict(Counter)
    having: dict[str, Counter] = defaultdict(Counter)

    def run() -> Iterator[pa.RecordBatch]:
        found = [(lang, source, counter) for (lang, source), counter in counts.items()]
        found += [(lang, None, counter) for lang, counter in having.items()]
        tables = [pa.table([pa.array([lang] * len(counter), pa.string()),
                            pa.array(counter.keys(), pa.binary()).cast(pa.string()),
                            pa.array([source] * len(counter), pa.string()),
                            pa.array(counter.values(), pa.int64())], schema=_COUNT)
                  for lang, source, counter in found]
        tables.append(pa.Table.from_pylist(
            [{"lang": lang, "source": source, "n": 0} for lang, source in counts], schema=_COUNT))
        rows = pa.concat_tables(tables).sort_by([("lang", "ascending"), ("term", "ascending")])
        if len(rows):
            ends = _term_ends(rows)
            made = _postings(rows, ends[:-1], ends, rows["source"].combine_chunks(), rows["n"].to_numpy())
            for start in range(0, len(made), 10_000):
                yield made.slice(start, 10_000)

    entries = 0
    for batch in batches:
        for lang, source, text in zip(batch["lang"].to_pylist(), batch["source"].to_pylist(),
                                      utf8(batch["text"])):
            count, have = counts[lang, source], having[lang]
            entries -= len(count) + len(have)
            terms: set[bytes] = set()
            for piece in pieces(text, LETTERS):
                words = piece.split()
                count.update(words)
                terms.update(words)
            have.update(terms)
            entries += len(count) + len(have)
            if entries >= BLOCK_ENTRIES:
                yield from run()
                counts.clear()
                having.clear()
                entries = 0
    yield from run()


def _entries(rows: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Row number, source and count of each posting."""
    lists = pa.concat_arrays(rows["sources"].chunks) if isinstance(rows, pa.Table) else rows["sources"]
    counts = pa.concat_arrays(rows["counts"].chunks) if isinstance(rows, pa.Table) else rows["counts"]
    sizes = pc.list_value_length(lists).to_numpy()
    return np.repeat(np.arange(len(lists)), sizes), lists.flatten(), counts.flatten().to_numpy()


def _added_up(rows: pa.Table) -> pa.RecordBatch:
    """Sorted postings, with those of the same language and term in one row."""
    ends = _term_ends(rows)
    row, sources, n = _entries(rows)
    coded = sources.dictionary_encode()
    null = len(coded.dictionary)
    entry = (np.repeat(np.arange(len(ends) - 1), np.diff(ends))[row] * (null + 1)
             + coded.indices.fill_null(null).to_numpy())
    order = np.argsort(entry, kind="stable")
    entry = entry[order]
    at = np.flatnonzero(np.concatenate([[True], entry[1:] != entry[:-1]]))
    term, source = np.divmod(entry[at], null + 1)
    return _postings(rows, ends[:-1], np.searchsorted(term, np.arange(len(ends))),
                     coded.dictionary.take(pa.array(source, mask=source == null)),
                     np.add.reduceat(n[order], at))


def _merge(least_docs: int):
    """Adds up sorted postings: one row per term that enough documents have."""
    def kept(rows: pa.RecordBatch) -> pa.RecordBatch:
        row, sources, n = _entries(rows)
        is_docs = sources.is_null().to_numpy(zero_copy_only=False)
        docs = np.zeros(len(rows), "i8")
        docs[row[is_docs]] = n[is_docs]
        keep = (docs >= least_docs) | rows["term"].is_null().to_numpy(zero_copy_only=False)
        own = keep[row] & ~is_docs
        total = np.zeros(len(rows), "i8")
        np.add.at(total, row[own], n[own])
        ends = pa.array(np.concatenate([[0], np.cumsum(np.bincount(row[own], minlength=len(rows))[keep])]), pa.int32())
        few = rows.filter(pa.array(keep))
        return pa.RecordBatch.from_arrays(
            [few["lang"], few["term"], pa.array(total[keep]), pa.ListArray.from_arrays(ends, sources.filter(pa.array(own))),
             pa.ListArray.from_arrays(ends, pa.array(n[own]))], names=["lang", "term", "total", "sources", "counts"])

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []  # the last term, which may go on in the next batch
        for batch in batches:
            if len(batch):
                rows = _added_up(pa.Table.from_batches([*held, batch]))
                held = [rows.slice(len(rows) - 1)]
                yield kept(rows.slice(0, len(rows) - 1))
        yield from map(kept, held)
    return merged


def term_frequencies(docs: DataFrame, least_docs: int = 10) -> DataFrame:
    """`docs` (text, lang, source; null counts as '') as lang, term, total, sources, counts.

    One row per term that at least `least_docs` documents of the language have, with its
    occurrences in each source that has it; and one per language whose term is null and whose
    sources are all of the language.
    """
    columns = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")]
    return (docs.select(*columns).mapInArrow(_runs, _POSTINGS)
            .repartition("lang", "term").sortWithinPartitions("lang", "term")
            .mapInArrow(_merge(least_docs), "lang string, term string, total long,"
                        " sources array<string>, counts array<long>"))


def _share(count: Column | str, total: str) -> Column:
    """p of a count, for column `total` (N) and column v (V)."""
    return F.expr(f"1 + cast({count} + 2 as decimal(20, 0)) * 1000000000"
                  f" div cast({total} + 2 * v as decimal(20, 0))")


def _differ(p: str, q: str) -> str:
    return f"(({p} - {q}) * ({p} - {q}) div ({p} + {q}))"


def _pair_corrections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per pair of groups that share terms: what these add beyond what each group adds alone."""
    sums: dict[tuple[str, int], np.ndarray] = {}  # by language and block of groups

    def f(p: np.ndarray, q: np.ndarray) -> np.ndarray:
        return (p - q) ** 2 // (p + q)

    def partial() -> Iterator[pa.RecordBatch]:
        for (lang, block), table in sums.items():
            number, other = np.nonzero(table)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(number), pa.string()), pa.array((number + block * ROWS_TOGETHER).astype("i4")),
                 pa.array(other.astype("i4")), pa.array(table[number, other])],
                names=["lang", "number", "other", "correction"])

    held = 0
    for batch in batches:
        for lang, n_groups, numbers, p, absent in zip(*(column.to_pylist() for column in batch.columns)):
            at = np.array(numbers)
            order = np.argsort(at)
            at, p, absent = at[order], np.array(p)[order], np.array(absent)[order]
            start = 0
            while start < len(at):
                block = int(at[start]) // ROWS_TOGETHER
                end = int(np.searchsorted(at, (block + 1) * ROWS_TOGETHER))
                if (lang, block) not in sums:
                    size = min(ROWS_TOGETHER, n_groups - block * ROWS_TOGETHER)
                    sums[lang, block] = np.zeros((size, n_groups), "i8")
                    held += size * n_groups
                own, lacks = p[start:end, None], absent[start:end, None]
                sums[lang, block][(at[start:end] - block * ROWS_TOGETHER)[:, None], at] += (
                    f(own, p) - f(own, absent) - f(lacks, p) + f(lacks, absent))
                start = end
            if held >= PAIR_SUMS:
                yield from partial()
                sums.clear()
                held = 0
    yield from partial()


def source_divergence(docs: DataFrame, least_docs: int = 10, top_terms: int = 10) -> DataFrame:
    """Audit `docs` (text, lang, source): lang, source, part, item, value, rank.

    Part `pair` has every other source of the language and how far the two differ (0 if the language
    keeps no term). Part `term` has the `top_terms` terms that the group uses more than its
    language does. Ranks run by falling value, equal values by item. Null columns count as ''. An
    empty table gives an empty result.
    """
    terms = stage(term_frequencies(docs, least_docs), "terms")
    postings = terms.select("lang", "term", F.col("total").alias("lang_n"), F.explode(
        F.arrays_zip("sources", "counts")).alias("at")).select(
        "lang", "term", "lang_n", F.col("at.sources").alias("source"), F.col("at.counts").alias("n"))
    langs = terms.groupBy("lang").agg(F.count("term").alias("v"), F.sum("total").alias("lang_total"))
    by_lang = Window.partitionBy("lang")
    groups = stage(
        postings.groupBy("lang", "source").agg(F.sum("n").alias("total")).join(langs, "lang")
        .withColumn("number", F.row_number().over(by_lang.orderBy("source")) - 1)
        .withColumn("n_groups", F.count("*").over(by_lang).cast("int"))
        .withColumn("absent", F.when(F.col("v") > 0, _share("0", "total"))), "groups")
    shares = postings.where("term is not null").join(groups, ["lang", "source"]).withColumn(
        "p", _share("n", "total"))

    top = Window.partitionBy("lang", "source").orderBy(F.desc("value"), F.asc("item"))
    own_terms = (shares.withColumn("q", _share("lang_n", "lang_total")).where("p > q")
                 .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                         F.expr(_differ("p", "q")).alias("value"))
                 .withColumn("rank", F.row_number().over(top)).where(F.col("rank") <= top_terms))

    corrections = (shares.groupBy("lang", "n_groups", "term").agg(
        F.collect_list(F.struct("number", "p", "absent")).alias("at"))
        .select("lang", "n_groups", "at.number", "at.p", "at.absent")
        .mapInArrow(_pair_corrections, "lang string, number int, other int, correction long")
        .groupBy("lang", "number", "other").agg(F.sum("correction").alias("correction")))
    others = groups.select("lang", F.col("number").alias("other"), F.col("source").alias("item"),
                           F.col("absent").alias("other_absent"))
    # What the terms of one group add to its difference from another that lacks them.
    alone = (shares.groupBy("lang", "number", "absent", "p").agg(F.count("*").alias("terms"))
             .join(others, "lang").where("number != other").groupBy("lang", "number", "other").agg(
        F.sum(F.expr(f"terms * ({_differ('p', 'other_absent')} - {_differ('absent', 'other_absent')})"))
        .alias("alone")))
    pairs = (groups.join(others, "lang").where("number != other")
             .join(corrections, ["lang", "number", "other"], "left")
             .join(alone, ["lang", "number", "other"], "left")
             .join(alone.select("lang", F.col("number").alias("other"), F.col("other").alias("number"),
                                F.col("alone").alias("other_alone")), ["lang", "number", "other"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), "item", F.expr(
                 f"coalesce(v * {_differ('absent', 'other_absent')}, 0) + coalesce(correction, 0)"
                 " + coalesce(alone, 0) + coalesce(other_alone, 0)").alias("value"))
             .withColumn("rank", F.row_number().over(top)))
    return pairs.unionByName(own_terms)
