"""Near-duplicate texts by Order MinHash and banded alignment.

A text is the sequence of its words, and its k-mers are the runs of WORDS of them; a run that
comes up again counts as another k-mer. For each of SKETCHES random orders, a text's sketch is
its first few k-mers in that order, put back into the order in which the text has them, so two
texts share a sketch if they have much in common in the same sequence. Texts that do are
candidates. A pair of them is linked if an alignment of their words leaves at least LEAST of the
longer text unedited. Words may be changed, added or dropped anywhere. The alignment stays within
the band of diagonals that so many edits can reach.

Copies of a text are handled as one. Each text is first compared with one other: of the smallest
ids in its buckets of texts with the same sketch, the one whose short signature of words is most
alike. That links most near copies. Then every pair of texts that share a bucket, are in different
groups and have signatures that allow a link is compared, in square blocks of bounded size. A block
only gives out links that join two groups, so no large group is written as pairs anywhere, and texts
are only fetched for blocks in which they can be linked.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.exact_dedup import normal_text
from marketlake.llm.links import components
from marketlake.llm.spread import LARGE_GROUPS, join_groups
from marketlake.sources.storage import stage

WORDS, LEAST = 5, 0.8
#: Sketches per text, and k-mers in a sketch. If 15% of all words change, two texts have about 0.28 of
#: their k-mers in common, share a given sketch with a chance of 0.28 ** 2, and none of 32 with one
#: of 0.07. At 10% that is 0.004.
SKETCHES, IN_SKETCH = 32, 2
#: One edit breaks WORDS k-mers, which can be all that a short text has. Texts of up to FEW words also
#: get sketches of single words: two thirds of these are shared at a similarity of LEAST.
FEW, MORE_SKETCHES, IN_MORE = 80, 16, 3
#: The most texts, and words (on average), on each side of a block.
BLOCK_TEXTS, BLOCK_WORDS = 2048, 1_000_000
#: What names a block: its bucket, and the two parts of it that are compared.
BLOCK = ("sketch", "low", "high")
#: Columns of a signature: 64 bins of words, 4 bits for each, in four integers.
SIGNATURE = ("s0", "s1", "s2", "s3")

_ORDERS = np.random.default_rng(11).integers(
    1, 1 << 63, SKETCHES + MORE_SKETCHES, "u8")[:, None] * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_POWERS = [np.ones(1, "u8"), np.ones(1, "u8")]  # of _BASE, and of its inverse, modulo 2 ** 64
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def _mixed(h: np.ndarray) -> np.ndarray:
    h = h ^ h >> np.uint64(32)
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ h >> np.uint64(32)


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash of each word, the same in every process."""
    raw = np.frombuffer(text.encode(errors="replace"), "u1")
    if len(raw) >= len(_POWERS[0]):
        for n, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(2 * len(raw) + 2, base, "u8")
            steps[0] = 1
            _POWERS[n] = np.cumprod(steps, dtype="u8")
    edges = np.diff(np.concatenate([[True], _SPACE[raw], [True]]).astype("i1"))
    starts, ends = np.flatnonzero(edges == -1), np.flatnonzero(edges == 1)
    sums = np.concatenate([np.zeros(1, "u8"), np.cumsum(
        (raw.astype("u8") + np.uint64(1)) * _POWERS[0][:len(raw)], dtype="u8")])
    return _mixed((sums[ends] - sums[starts]) * _POWERS[1][starts])


def kmers(words: np.ndarray, size: int = WORDS) -> np.ndarray:
    """Distinct hashes of the runs of `size` words, in the text's order; fewer words are one run."""
    runs = max(len(words) - size + 1, min(len(words), 1))
    h = np.zeros(runs, "u8")
    for n in range(min(size, len(words))):
        h = _mixed(h + words[n:n + runs] * np.uint64(2 * n + 3))
    order = np.argsort(h, kind="stable")
    again = np.concatenate([[False], h[order][1:] == h[order][:-1]])[:runs]
    if again.any():  # the n-th time a k-mer comes up, n goes into its hash
        at = np.arange(runs)
        since = (at - np.maximum.accumulate(np.where(again, 0, at)))[again].astype("u8")
        h[order[again]] = _mixed(h[order[again]] + since * np.uint64(0xA0761D6478BD642F))
    return h


def signature(h: np.ndarray) -> np.ndarray:
    """Four integers that hold, for each of 64 bins, 4 bits of its smallest hash; 0 if empty."""
    h = np.sort(h)
    bins = (h >> np.uint64(58)).astype(np.intp)
    first = np.flatnonzero(np.diff(bins, prepend=-1))
    bits = np.zeros(64, "u8")
    bits[bins[first]] = _mixed(h[first]) % np.uint64(15) + np.uint64(1)
    return np.bitwise_or.reduce(bits.reshape(4, 16) << np.arange(0, 64, 4, dtype="u8"), axis=1)


def sketches(words: np.ndarray) -> np.ndarray:
    """SKETCHES hashes of a text's k-mers, and MORE_SKETCHES of few words; none without words."""
    if not len(words):
        return words

    def named(h: np.ndarray, orders: slice, size: int) -> np.ndarray:
        ranked = _mixed(h * _ORDERS[orders])
        if len(h) > size:
            first = np.sort(np.argpartition(ranked, size - 1, axis=1)[:, :size], axis=1)
            ranked = np.take_along_axis(ranked, first, axis=1)
        out = np.arange(len(_ORDERS), dtype="u8")[orders]
        for column in ranked.T:
            out = _mixed(out * np.uint64(31) + column)
        return out

    own = named(kmers(words), slice(SKETCHES), IN_SKETCH)
    return own if len(words) > FEW else np.concatenate(
        [own, named(kmers(words, 1), slice(SKETCHES, None), IN_MORE)])


def edits_within(a: Sequence[int], b: Sequence[int], most: int) -> int | None:
    """Edit distance of two sequences, or None if it is over `most`.

    Goes through the shorter one, and keeps for each place in it how the distance changes along the
    longer one, as bits of two integers that span only the 2 * most + 1 diagonals in reach.
    """
    if len(a) < len(b):
        a, b = b, a
    edits = len(a) - len(b)
    if edits > most:
        return None
    band, end = (1 << 2 * most + 1) - 1, 1 << edits + most
    places: dict[int, int] = {}
    for at, word in enumerate(a, most + 1):
        places[word] = places.get(word, 0) | 1 << at
    up, down = band >> most << most, 0  # where the distance rises and falls by one
    for at, word in enumerate(b, 1):
        equal = places.get(word, 0) >> at & band
        free = ((equal & up) + up ^ up | equal | down) & band  # a step along the diagonal costs nothing
        if not free & end:
            edits += 1
            if edits > most:
                return None
        rises, falls = down | band & ~(free | up), free & up
        free >>= 1
        up, down = falls | band & ~(free | rises), free & rises
    return edits


def aligned(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether an alignment of two texts' words leaves LEAST of the longer one unedited."""
    most = int((1 - LEAST) * max(len(a), len(b)) + 1e-9)
    for _ in "ab":  # what both begin with, then what both end with
        short = min(len(a), len(b))
        differ = a[:short] != b[:short]
        same = int(differ.argmax()) if differ.any() else short
        a, b = a[same:][::-1], b[same:][::-1]
    return edits_within(a.tolist(), b.tolist(), most) is not None


def similar(a: np.ndarray, b: np.ndarray, of_a: np.ndarray, of_b: np.ndarray) -> bool:
    """Whether two texts are near duplicates, given their words in order and as distinct `kmers`
    of one word. Only texts that have enough words in common are aligned."""
    longer = max(len(a), len(b))
    if min(len(a), len(b)) < LEAST * longer:
        return False
    both = np.concatenate([of_a, of_b])
    both.sort()
    return int((both[1:] == both[:-1]).sum()) >= LEAST * longer and aligned(a, b)


def _sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        of_texts = [word_hashes(t or "") for t in batch["text"].to_pylist()]
        lengths = pa.array([len(w) for w in of_texts], pa.int64())
        signatures = np.array([signature(kmers(w, 1)) for w in of_texts], "u8").reshape(-1, 4).view("i8")
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["same"], lengths, *map(pa.array, signatures.T.copy()),
             pa.array([sketches(w).view("i8") for w in of_texts], pa.list_(pa.int64()))],
            names=["doc_id", "same", "n_words", *SIGNATURE, "sketches"])


def _verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs come sorted by a, so each a is taken apart once."""
    last, of_a = None, ()
    for batch in batches:
        found = []
        for text_a, text_b in zip(batch["text_a"].to_pylist(), batch["text_b"].to_pylist()):
            if text_a != last:
                words = word_hashes(text_a)
                last, of_a = text_a, (words, kmers(words, 1))
            words = word_hashes(text_b)
            found.append(similar(of_a[0], words, of_a[1], kmers(words, 1)))
        yield pa.RecordBatch.from_arrays(
            [batch["a"], batch["b"], pa.array(found, pa.bool_())], names=["a", "b", "linked"])


def _bins(a: str, b: str) -> tuple[Column, Column]:
    """In how many bins the signatures in the structs `a` and `b` differ, and how many are in use."""
    def bins(bits: Column) -> Column:
        for step in (1, 2):
            bits = bits.bitwiseOR(F.shiftrightunsigned(bits, step))
        return F.bit_count(bits.bitwiseAND(F.lit(0x1111111111111111)))

    pairs = [(F.col(f"{a}.{s}"), F.col(f"{b}.{s}")) for s in SIGNATURE]
    return (sum((bins(x.bitwiseXOR(y)) for x, y in pairs), F.lit(0)),
            sum((bins(x.bitwiseOR(y)) for x, y in pairs), F.lit(0)))


def _alike(a: str, b: str) -> Column:
    """Whether two texts can be linked: their lengths are close enough, and their signatures differ in
    no more bins than the edits between them can change.

    An edit changes two words, and so two bins, at most. In texts of over FEW words that excludes
    nothing. Two thirds of all words are in both if LEAST of the longer text is unedited, so about 43
    of 64 bins are equal, with a deviation of 4; pairs with under half are left out."""
    differ, used = _bins(a, b)
    n, m = F.col(f"{a}.n_words"), F.col(f"{b}.n_words")
    longer = F.greatest(n, m)
    return (F.least(n, m) >= LEAST * longer) & (
        differ <= F.when(longer <= FEW, 2 * (1 - LEAST) * longer + 1e-9).otherwise(used / 2))


def _leaders(members: DataFrame) -> DataFrame:
    """Pairs (a, b), a < b: for each member b, the most alike of the texts that lead its buckets."""
    first = members.groupBy("sketch").agg(F.min("text").alias("first"))
    differ, used = _bins("first", "text")
    return (members.join(first, "sketch").where(F.col("first.id") < F.col("text.id"))
            .where(_alike("first", "text")).groupBy(F.col("text.id").alias("b"))
            .agg(F.min(F.struct((differ / used).alias("apart"), "first.id")).alias("best"))
            .select(F.col("best.id").alias("a"), "b"))


def _with_texts(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """`pairs` (a, b) with their texts. A text that leads many pairs goes to several tasks: each gets
    one in LARGE_GROUPS of all pairs at most, so there are no more such texts than that."""
    total = pairs.count()
    share = F.least("n", F.ceil(F.col("n") * LARGE_GROUPS / max(total, 1)))
    lanes = F.broadcast(pairs.groupBy("a").agg(F.count("*").alias("n")).where(
        F.col("n") * LARGE_GROUPS > total).select("a", share.alias("lanes")))
    n = F.coalesce("lanes", F.lit(1).cast("long"))
    leading = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")).join(
        lanes, "a", "left").select("a", "text_a", F.explode(F.sequence(F.lit(1).cast("long"), n)).alias("lane"))
    return (pairs.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
            .join(lanes, "a", "left").withColumn("lane", 1 + F.pmod(F.xxhash64("b"), n)).drop("lanes")
            .join(leading, ["a", "lane"]).select("a", "b", "text_a", "text_b"))


def _whole_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rows come in the order of their blocks: tables of whole blocks, and where each ends."""
    def joined() -> tuple[pa.Table, np.ndarray]:
        rows = pa.Table.from_batches(waiting)
        keys = np.stack([rows[c].to_numpy() for c in BLOCK])
        return rows, np.append(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1, len(rows))

    waiting: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not len(batch):
            continue
        keys = np.stack([batch[c].to_numpy() for c in BLOCK])
        others = np.flatnonzero((keys != keys[:, -1:]).any(axis=0))
        cut = others[-1] + 1 if len(others) else 0
        if cut:
            waiting.append(batch.slice(0, cut))
        if waiting and (cut or (last != keys[:, -1]).any()):
            yield joined()
            waiting = []
        waiting.append(batch.slice(cut))
        last = keys[:, -1]
    if waiting:
        yield joined()


def _fits(rows: dict[str, np.ndarray], x: np.ndarray | int, y: np.ndarray) -> np.ndarray:
    """Whether the texts at x and y are in different groups, this block is where they are compared,
    and `_alike` holds for them."""
    def bins(bits: np.ndarray) -> np.ndarray:
        for step in (1, 2):
            bits = bits | bits >> np.uint64(step)
        return np.bitwise_count(bits & np.uint64(0x1111111111111111)).sum(axis=-1, dtype="i8")

    n, bits, part = rows["n_words"], rows["bits"], rows["part"]
    longer = np.maximum(n[x], n[y])
    return ((rows["group"][x] != rows["group"][y])
            & ((part[x] != part[y]) | (rows["low"][x] == rows["high"][x]))
            & (np.minimum(n[x], n[y]) >= LEAST * longer)
            & (bins(bits[x] ^ bits[y]) <= np.where(
                longer <= FEW, 2 * (1 - LEAST) * longer + 1e-9, bins(bits[x] | bits[y]) / 2)))


def _columns(rows: pa.Table) -> dict[str, np.ndarray]:
    columns = {c: rows[c].to_numpy() for c in ("id", "group", "n_words", "part", *BLOCK)}
    return columns | {"bits": np.stack([rows[s].to_numpy() for s in SIGNATURE], axis=1).view("u8")}


def _promising(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows that can be linked with another row of their block."""
    for rows, ends in _whole_blocks(batches):
        columns = _columns(rows)
        end = np.repeat(ends, np.diff(ends, prepend=0))
        found = np.zeros(len(rows), bool)
        at, step = np.arange(len(rows)), 1
        while len(at := at[at + step < end[at]]):
            near = at[_fits(columns, at, at + step)]
            found[near] = found[near + step] = True
            step += 1
        yield from rows.filter(pa.array(found)).to_batches()


def _joining(rows: dict[str, np.ndarray], texts: list[str]) -> list[tuple[int, int]]:
    """Links between groups within one block: enough of them to join all groups that any link joins."""
    words = [word_hashes(t) for t in texts]
    of_texts = [kmers(w, 1) for w in words]
    codes = np.split(np.unique(np.concatenate(of_texts), return_inverse=True)[1],
                     np.cumsum([len(h) for h in of_texts])[:-1])
    own = [sketches(w) for w in words]
    buckets = np.zeros((len(own), max(map(len, own))), "u8")
    for row, names in zip(buckets, own):
        row[:len(names)] = names
    here = rows["sketch"].view("u8")[0]
    said = np.zeros(sum(map(len, codes)), bool)
    group, n, found = rows["group"], rows["n_words"], []
    for i in range(len(texts) - 1):
        others = np.arange(i + 1, len(texts))
        others = others[_fits(rows, i, others)]
        # A pair is compared in the first bucket that it shares.
        shared = (buckets[others] == buckets[i]) & (buckets[i] != 0)
        others = others[buckets[i][shared.argmax(axis=1)] == here]
        if not len(others):
            continue
        said[codes[i]] = True
        both = np.array([np.count_nonzero(said[codes[j]]) for j in others])
        said[codes[i]] = False
        near = both >= LEAST * np.maximum(n[i], n[others])
        for j in others[near][np.argsort(-both[near], kind="stable")]:
            if group[i] != group[j] and aligned(words[i], words[j]):
                found.append((rows["id"][i], rows["id"][j]))
                group[group == group[j]] = group[i]
    return found


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, ends in _whole_blocks(batches):
        columns, found = _columns(rows), []
        columns["group"] = columns["group"].copy()
        for start, end in zip(np.append(0, ends), ends):
            found += _joining({name: c[start:end] for name, c in columns.items()},
                              rows["text"].slice(start, end - start).to_pylist())
        a, b = np.array(found, "i8").reshape(-1, 2).T
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])


def _links_between(classes: DataFrame, groups: DataFrame, texts: DataFrame) -> DataFrame:
    """Links (a, b) that join all groups which any pair of texts in the same bucket links."""
    grouped = classes.join(groups, "id", "left").select(
        "id", F.coalesce("component_id", "id").alias("group"), "n_words", *SIGNATURE,
        F.explode("sketches").alias("sketch"))
    parts = F.ceil(F.greatest(F.count("*") / BLOCK_TEXTS, F.sum("n_words") / BLOCK_WORDS)).cast("long")
    mixed = grouped.groupBy("sketch").agg(
        parts.alias("parts"), F.min("group").alias("least"), F.max("group").alias("most")).where(
        "least < most").select("sketch", F.least("parts", F.lit(1 << 20)).alias("parts"))
    blocks = (grouped.join(mixed, "sketch").withColumn("part", F.pmod(F.xxhash64("id"), "parts"))
              .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
              .select("id", "group", "n_words", *SIGNATURE, "part", "sketch",
                      F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high")))
    promising = stage(blocks.repartition(*BLOCK).sortWithinPartitions(*BLOCK)
                      .mapInArrow(_promising, blocks.schema), "near-blocks")
    return (promising.join(texts.withColumnRenamed("doc_id", "id"), "id")
            .repartition(*BLOCK).sortWithinPartitions(*BLOCK).mapInArrow(_compared, "a long, b long"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """For `docs` (doc_id, text): doc_id, group_id, kept; one row per row.

    `group_id` is the smallest doc_id that links lead to, and that document is kept. White space
    only parts words. Null counts as empty, and texts without words are copies of each other.
    Rows with the same doc_id count as one document. A null doc_id is kept, in no group.
    Tables that several steps read are persisted on the executors' disks, and made again if an
    executor is lost; `spark.catalog.clearCache()` frees them once the result is written.
    """
    rows = docs.select("doc_id", "text", F.unhex(F.sha2(F.trim(normal_text(F.col("text"))), 256))
                       .alias("same"))
    made = rows.where("doc_id is not null").mapInArrow(
        _sketched, "doc_id long, same binary, n_words long, s0 long, s1 long, s2 long, s3 long,"
        " sketches array<long>").persist(StorageLevel.DISK_ONLY)
    classes = made.groupBy("same").agg(
        F.min("doc_id").alias("id"), F.count("*").alias("copies"), *[F.any_value(s).alias(s) for s in ("n_words", *SIGNATURE, "sketches")]
    ).persist(StorageLevel.DISK_ONLY)
    sketched = classes.select("id", F.explode("sketches").alias("sketch"))
    shared = sketched.groupBy("sketch").count().where("count > 1").select("sketch")
    members = sketched.join(shared, "sketch").join(classes, "id").select(
        F.struct("id", "n_words", *SIGNATURE).alias("text"), "sketch").persist(StorageLevel.DISK_ONLY)

    # A merge join at any size: the ids can be a large part of all documents.
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).hint("merge").join(
        members.select(F.col("text.id").alias("doc_id")).distinct(), "doc_id").persist(StorageLevel.DISK_ONLY)

    links = stage(
        _with_texts(stage(_leaders(members), "near-leaders"), texts).sortWithinPartitions("a")
        .mapInArrow(_verified, "a long, b long, linked boolean").where("linked").select("a", "b"), "near-links")
    between = stage(_links_between(classes, components(links), texts), "near-links")
    groups = components(links.unionByName(between))

    grouped = classes.join(groups, "id", "left").select(
        "same", F.coalesce("component_id", "id").alias("group_id"), "copies")
    known = join_groups(made.select("doc_id", "same"), grouped, "same", "copies", made.count()).select(
        "doc_id", "group_id")
    lost = rows.where("doc_id is null").select("doc_id", F.col("doc_id").alias("group_id"))
    return known.unionByName(lost).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("group_id"), F.lit(True)))
