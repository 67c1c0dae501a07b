"""Sharding by balanced label propagation: linked documents together, and shards of equal size.

Documents that share a link (here: their whole text) should lie in one shard. They start in
random shards. In each round, joins tell every document which shard holds most of its
neighbours, and it asks to move there. Quotas decide how many may: what two shards exchange
leaves their sizes as they are, and beyond that a shard takes only what it has room for.

Documents without links can lie anywhere, so they come last and fill what room is left. They are
laid end to end along the rooms of all shards, the long ones first, and each goes where its middle
falls. That makes sizes equal to within about one document of average size.

All tables but the first are narrow: texts are read once and never moved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.spread import join_groups, running_totals
from marketlake.sources.storage import stage

#: Rounds at most; they end when no document wants to move.
ROUNDS = 16
#: How far linked documents alone may exceed an even share of themselves while they move.
SLACK = 1.05


def quotas(wanted: dict[tuple[int, int], int], sizes: list[int], capacity: float) -> list[tuple[int, int, float]]:
    """For bytes that want to move from one shard to another: (from, to, share that may)."""
    swaps = {pair: min(size, wanted.get(pair[::-1], 0)) for pair, size in wanted.items()}
    coming = [0] * len(sizes)
    for pair, size in wanted.items():
        coming[pair[1]] += size - swaps[pair]
    return [(*pair, (swaps[pair] + (size - swaps[pair]) * min(
        1.0, max(0.0, capacity - sizes[pair[1]]) / max(1, coming[pair[1]]))) / size)
        for pair, size in wanted.items()]


def _sizes(placed: DataFrame, shards: int) -> list[int]:
    """Bytes in each shard."""
    found = {r.shard: r.size for r in placed.groupBy("shard").agg(F.sum("size").alias("size")).collect()}
    return [found.get(shard, 0) for shard in range(shards)]


def _chance(*of: Column | str) -> Column:
    """A number from 0 to 1 that a rerun finds again."""
    return F.pmod(F.xxhash64(*of), F.lit(1 << 30)) / float(1 << 30)


def propagate(spark: SparkSession, linked: DataFrame, shards: int, capacity: float, rounds: int = ROUNDS) -> DataFrame:
    """Place `linked` (row, size, links: array of what it shares with others): adds shard."""
    placed = stage(linked.withColumn("shard", F.floor(_chance("row") * shards).cast("int")), "placed")
    n_links = placed.agg(F.sum(F.size("links"))).first()[0] or 0
    for turn in range(rounds):
        sizes = _sizes(placed, shards)
        with_room = [shard for shard, size in enumerate(sizes) if size < 0.98 * capacity]
        edges = placed.select("*", F.explode("links").alias("link"))
        votes = stage(edges.groupBy("link", "shard").agg(F.count("*").alias("n")).groupBy("link").agg(
            F.collect_list(F.struct(F.col("shard").alias("to"), "n")).alias("votes"),
            F.sum("n").alias("members")), "votes")
        row = ["row", "size", "links", "shard"]
        # Of equal votes, all documents choose the same shard in a round, so that they meet there.
        wish = F.max(F.struct("n", _chance("to", F.lit(turn)).alias("tie"), "to"))["to"]
        wishes = stage(
            join_groups(edges, votes, "link", "members", n_links)
            .select(*row, F.explode("votes").alias("vote")).select(*row, "vote.to", "vote.n")
            .where((F.col("to") == F.col("shard")) | F.col("to").isin(with_room))
            .repartition("row").groupBy(*row, "to").agg(F.sum("n").alias("n"))
            .groupBy(*row).agg(wish.alias("wish")), "wishes")
        wanted = {(r.shard, r.wish): r.size for r in wishes.where("shard != wish").groupBy(
            "shard", "wish").agg(F.sum("size").alias("size")).collect()}  # one row per pair of shards
        allowed = [q for q in quotas(wanted, sizes, capacity) if q[2] > 0]
        if not allowed:
            break
        share = F.broadcast(spark.createDataFrame(allowed, "shard int, wish int, share double"))
        moves = _chance("row", F.lit(turn)) < F.coalesce("share", F.lit(0.0))
        placed = wishes.join(share, ["shard", "wish"], "left").select(
            "row", "size", "links", F.when(moves, F.col("wish")).otherwise(F.col("shard")).alias("shard"))
    return placed


def _fill(loose: DataFrame, sizes: list[int], even: float) -> DataFrame:
    """Lay `loose` (row, size, at) along the shards' rooms in the order of `at`: adds shard."""
    ends, end = [], 0.0
    for size in sizes:
        end += max(0.0, even - size)
        ends.append(end)
    # Rooms and documents may differ in sum, as long documents are laid before the others.
    along = running_totals(loose, [F.col("at"), F.col("row")], "size")
    middle = F.col("before") + F.col("size") / 2
    shard = F.size(F.filter(F.array(*map(F.lit, ends[:-1])), lambda e: e <= middle)) if ends[:-1] else F.lit(0)
    return along.withColumn("shard", shard.cast("int")).drop("before")


def shard_documents(docs: DataFrame, shards: int = 16, rounds: int = ROUNDS) -> DataFrame:
    """Deal `docs` (doc_id, text; other columns are not read) into shards 0 to `shards` - 1.

    Returns doc_id, size (UTF-8 bytes and one more), text_crc32, shard, slot: the place in the shard,
    from 0 without gaps in the order of doc_id (null first; repeated ids one after the other). Null
    and empty texts are linked with each other like all equal texts. An empty table gives an empty
    result.
    """
    spark = docs.sparkSession
    raw = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    nodes = stage(docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id",
        (F.octet_length(raw) + 1).cast("long").alias("size"), F.crc32(raw).alias("text_crc32"),
        F.unhex(F.sha2(raw, 256)).alias("link")), "nodes")
    total = nodes.agg(F.count("*").alias("rows"), F.sum("size").alias("size")).first()
    even = (total["size"] or 0) / shards

    shared = stage(nodes.groupBy("link").agg(F.count("*").alias("members")).where("members > 1"), "links")
    linked = join_groups(nodes.select("row", "size", "link"), shared, "link", "members", total["rows"])
    linked = linked.select("row", "size", F.array("link").alias("links"))
    linked_size = linked.agg(F.sum("size")).first()[0] or 0
    placed = propagate(spark, linked, shards, max(even, SLACK * linked_size / shards), rounds)

    # What exceeds an even share is laid along the rooms with the rest; copies stay side by side.
    side_by_side = [F.col("shard"), F.col("links"), F.col("row")]
    along = running_totals(placed, side_by_side, "size")
    starts = along.groupBy("shard").agg(F.min("before").alias("start"))
    kept = stage(along.join(F.broadcast(starts), "shard").withColumn(
        "fits", F.col("before") - F.col("start") + F.col("size") <= even), "kept")
    parts = [kept.where("fits").select("row", "size", "shard")]
    free = nodes.join(placed.select("row"), "row", "left_anti").select("row", "size", _chance("row").alias("at"))
    loose = stage(free.unionByName(kept.where("not fits").select(
        "row", "size", _chance("links").alias("at"))), "loose")
    mean = (total["size"] or 0) / max(1, total["rows"])
    sizes = _sizes(parts[0], shards)
    for chosen in (F.col("size") > mean, F.col("size") <= mean):
        laid = loose.where(chosen)
        laid_size = laid.agg(F.sum("size")).first()[0] or 0
        level = _level(sizes, laid_size)
        parts.append(_fill(laid, sizes, level))
        sizes = [a + b for a, b in zip(sizes, _sizes(parts[-1], shards))]
    shard_of = parts[0].unionByName(parts[1].select("row", "size", "shard")).unionByName(
        parts[2].select("row", "size", "shard")).select("row", "shard")

    rows = nodes.join(shard_of, "row").select("row", "doc_id", "size", "text_crc32", "shard", F.lit(1).cast(
        "long").alias("one"))
    counted = running_totals(rows, [F.col("shard"), F.col("doc_id"), F.col("row")], "one")
    first = counted.groupBy("shard").agg(F.min("before").alias("first"))
    return counted.join(F.broadcast(first), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("before") - F.col("first")).alias("slot"))


def _level(sizes: list[int], more: int) -> float:
    """Up to which size all shards below it can be filled with `more` bytes."""
    filled = 0.0
    for n, size in enumerate(sorted(sizes), 1):
        filled += size
        level = (filled + more) / n
        if n == len(sizes) or level <= sorted(sizes)[n]:
            return level
    return 0.0
