"""Shards of near-equal size by best-fit-decreasing bin packing: equal texts stay together, and each
group enters the shard with the least room that still holds it."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.llm.storage import stored

ROW_BYTES = 16  # what a row takes beside its text
LARGE = 64  # a group above 1/LARGE of a shard's share is packed by itself
LEVELS, LEVEL_PARCELS = 12, 16  # halving levels of small groups, and parcels of each per shard
SLOT_ROWS = 1 << 20  # stored rows numbered in one task


@dataclass(slots=True)
class Node:
    """A node of a treap: ordered by ``key`` from left to right, by ``priority`` from the root down."""

    key: tuple[int, int]
    priority: int
    left: Node | None = None
    right: Node | None = None


def split(node: Node | None, key: tuple[int, int]) -> tuple[Node | None, Node | None]:
    """The nodes below ``key``, and the rest."""
    if node is None:
        return None, None
    if node.key < key:
        node.right, rest = split(node.right, key)
        return node, rest
    below, node.left = split(node.left, key)
    return below, node


def merge(low: Node | None, high: Node | None) -> Node | None:
    """One tree of two whose keys do not overlap."""
    if low is None or high is None:
        return low or high
    if low.priority > high.priority:
        low.right = merge(low.right, high)
        return low
    high.left = merge(low, high.left)
    return high


def best_fit_decreasing(sizes: list[int], capacity: int) -> tuple[list[int], int]:
    """Bin of each size, and the number of bins of ``capacity`` opened for them.

    ``sizes`` fall and none exceeds ``capacity``.  Bins hang in a balanced tree by the room they
    have left; each size goes to the first one that holds it, or opens a bin.
    """
    bins, opened, tree = [], 0, None
    for size in sizes:
        tight, fitting = split(tree, (size, -1))
        if fitting is None:
            room, number = capacity, opened
            opened += 1
        else:
            first = fitting
            while first.left:
                first = first.left
            room, number = first.key
            _, fitting = split(fitting, (room, number + 1))
        bins.append(number)
        below, above = split(merge(tight, fitting), (room - size, number))
        node = Node((room - size, number), hash((number, size, len(bins))))
        tree = merge(merge(below, node), above)
    return bins, opened


def balanced_bins(sizes: list[int], count: int) -> list[int]:
    """Bin of each size (falling), in ``count`` bins of near-equal total.

    A size above the mean of what is left gets a bin of its own; the others are packed at the
    smallest capacity for which best fit needs no more than the remaining bins.
    """
    alone, left = 0, sum(sizes)
    while alone < min(len(sizes), count - 1) and sizes[alone] * (count - alone) >= left:
        left -= sizes[alone]
        alone += 1
    rest, free = sizes[alone:], count - alone
    if not rest:
        return list(range(alone))
    low = max(rest[0], -(-left // free))
    high = low + rest[0]  # always enough: a bin is left with less room than the largest size only when full
    best, _ = best_fit_decreasing(rest, high)
    while low < high:
        middle = (low + high) // 2
        bins, opened = best_fit_decreasing(rest, middle)
        if opened <= free:
            best, high = bins, middle
        else:
            low = middle + 1
    return [*range(alone), *[alone + k for k in best]]


def _parcel(key: Column, shards: int) -> Column:
    """Parcel of a small group: half of all groups fall into the parcels of the first level, a quarter
    into as many of the second, and so on, so that ever smaller parcels fill the last gaps."""
    uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(1)), 11) + 0.5) / float(1 << 53)
    level = F.least(F.floor(-F.log2(uniform)), F.lit(LEVELS - 1))
    each = shards * LEVEL_PARCELS
    return level * each + F.pmod(F.xxhash64(key, F.lit(2)), F.lit(each))


def with_shard(docs: DataFrame, shards: int) -> DataFrame:
    """``docs`` with ``shard``, from 0 to ``shards - 1``; a column of that name is replaced.

    Sizes are UTF-8 bytes of ``text`` plus 16 a row.  Rows with equal texts form one group, which
    is never divided (null counts as empty); all other columns are left alone.  A group larger
    than a shard's share fills a shard by itself.

    Only sums per group are shuffled.  Groups above 1/64 of a share are packed one by one, the
    others in parcels drawn by hash, so at most ``shards * 256`` sizes reach the driver whatever
    the number of documents; texts never move.
    """
    key = F.xxhash64(F.coalesce("text", F.lit("")))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint") + ROW_BYTES
    groups = stored(docs.groupBy(key.alias("key")).agg(F.sum(size).alias("size")), "shard-groups")
    total = groups.agg(F.sum("size")).first()[0] or 0
    large = F.when(F.col("size") * (LARGE * shards) > total, F.col("key"))
    parcels = groups.select("size", large.alias("large"), F.when(large.isNull(), _parcel(F.col("key"), shards)).alias("parcel"))
    items = parcels.groupBy("large", "parcel").agg(F.sum("size").alias("size")).collect()
    items.sort(key=lambda row: (-row["size"], row["large"] or 0, row["parcel"] or 0))
    bins = balanced_bins([row["size"] for row in items], shards)
    spark = docs.sparkSession
    found = {name: spark.createDataFrame(
        [(row[name], shard) for row, shard in zip(items, bins) if row[name] is not None], f"_{name} bigint, _by_{name} int")
        for name in ("large", "parcel")}
    return docs.withColumn("_key", key).join(
        F.broadcast(found["large"]), F.col("_key") == F.col("_large"), "left").join(
        F.broadcast(found["parcel"]), _parcel(F.col("_key"), shards) == F.col("_parcel"), "left").select(
        *[docs[name] for name in docs.columns if name != "shard"], F.coalesce("_by_large", "_by_parcel").alias("shard"))


def shard_slots(docs: DataFrame, shards: int) -> DataFrame:
    """The place of every row of ``docs`` (``doc_id``, ``text``) in ``shards`` shards of near-equal bytes.

    Returns one row per row: ``doc_id``, ``size``, ``text_crc32`` (0 for null and empty texts),
    ``law`` ('bytes': sizes are balanced), ``shard``, ``slot``, which counts from 0 without gaps in
    each shard, and ``grown_shard``, null because this law keeps no row in place when shards are
    added.  Repeated rows get slots of their own; an empty table gives an empty result.

    Slots follow the order of the stored assignment, about a million rows at a time, so no shard
    and no group of copies is ever sorted in one task.
    """
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    placed = stored(with_shard(docs.select("doc_id", "text"), shards).select(
        "doc_id", (F.octet_length(text).cast("bigint") + ROW_BYTES).alias("size"), F.crc32(text).alias("text_crc32"), "shard"),
        "shard-rows")
    rows = placed.select("*", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")).withColumn(
        "part", F.floor(F.col("row") / SLOT_ROWS))
    part = ["shard", "file", "part"]
    before = Window.partitionBy("shard").orderBy("file", "part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy(*part).agg(F.count("*").alias("n")).select(
        *part, F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    return rows.withColumn("nth", F.row_number().over(Window.partitionBy(*part).orderBy("row"))).join(offsets, part).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        (F.col("offset") + F.col("nth") - 1).alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def write_shards(docs: DataFrame, shards: int, path: str) -> None:
    """Write ``docs`` to a new folder with one sub-folder per shard; a large shard gets several files."""
    with_shard(docs, shards).hint("rebalance", F.col("shard")).write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All stored documents in 40 shards of near-equal bytes."""
    return shard_slots(spark.read.parquet(f"{root}/documents.parquet"), shards=40)
