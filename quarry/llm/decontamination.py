"""Benchmark decontamination: training documents that hold n-grams of test items."""

from __future__ import annotations

from math import ceil
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.storage import stored

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]"
BLOCK_WORDS = 256
BROADCAST_BYTES = 64 << 20


def lowered(text: str) -> Column:
    """A string column with A-Z in lower case, other letters unchanged; null is empty."""
    column = F.coalesce(F.col(text), F.lit(""))
    ascii_only = F.octet_length(column) == F.length(column)
    return F.when(ascii_only, F.lower(column)).otherwise(F.translate(column, ascii_uppercase, ascii_lowercase))


def words_of(text: Column) -> Column:
    """Words of a lowered text: letters, digits and all non-ASCII characters."""
    return F.regexp_extract_all(text, F.lit(WORD), F.lit(0))


def word_blocks(docs: DataFrame, width: int, size: int = BLOCK_WORDS) -> DataFrame:
    """The texts of ``docs`` in blocks of ``size`` words, so that no later row grows with its text.

    Returns ``row`` (a number per document row), ``doc_id``, ``before`` (words ahead of the block),
    ``own`` (its number of words) and ``words``: its own and up to ``width - 1`` that follow, for
    windows that run on into the next block.  A text without words has one empty block."""
    size = max(size, width)
    some = f"(?:{WORD}+{GAP}*+)"
    blocks = docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id",
        F.regexp_extract_all(lowered("text"), F.lit(f"{some}{{1,{size}}}+"), F.lit(0)).alias("blocks"))
    paired = F.transform("blocks", lambda block, k: F.struct(
        (k * size).alias("before"), block.alias("block"),
        F.regexp_extract(F.coalesce(F.get("blocks", k + 1), F.lit("")), f"^{some}{{0,{width - 1}}}+", 0).alias("ahead")))
    split = blocks.select("row", "doc_id", paired.alias("paired")).select("row", "doc_id", F.explode_outer("paired").alias("b")).select(
        "row", "doc_id", "b.before", words_of(F.coalesce("b.block", F.lit(""))).alias("here"),
        words_of(F.coalesce("b.ahead", F.lit(""))).alias("ahead"))
    return split.select("row", "doc_id", F.coalesce("before", F.lit(0)).alias("before"), F.size("here").alias("own"),
                        F.concat("here", "ahead").alias("words"))


def item_windows(benchmark: DataFrame, width: int) -> DataFrame:
    """Distinct windows of ``width`` words (a shorter item is one window) with the items that hold them."""
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), words_of(lowered("text")).alias("words"))
    last = F.greatest(F.size("words") - width + 1, F.lit(1))
    windows = items.where(F.size("words") > 0).select("item", F.explode(F.transform(
        F.sequence(F.lit(1), last), lambda at: F.slice("words", at, width))).alias("window"))
    return windows.groupBy("window").agg(F.collect_set("item").alias("items")).select(
        F.xxhash64("window").alias("hash"), "window", "items")


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, width: int = 10, broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """What each row of ``docs`` (``doc_id``, ``text``) shares with ``benchmark`` (``item_id``, ``text``).

    Returns one row per document row: ``doc_id``, ``n_words``, ``n_hit`` (words inside any
    occurrence of an item's window) and ``items`` (sorted ids, as strings, of items with a window
    in the text).  Null and empty texts have no words, an item without words has no window and a
    null item_id is the empty string.  Repeated rows and null ids keep their rows; other columns
    are ignored.

    Texts are read in blocks of words, so time grows with the length of a text and not faster.
    Window hashes are broadcast and each hit is compared word by word.  A benchmark too large to
    broadcast at once is split by hash and the stored blocks are scanned once for each part.
    """
    windows = stored(item_windows(benchmark, width), "benchmark-windows")
    octets = [F.aggregate(c, F.lit(64).cast("bigint"), lambda total, text: total + F.octet_length(text) + 16) for c in ("window", "items")]
    bound, sizes = windows.agg(F.sum(octets[0] + octets[1]), F.array_sort(F.collect_set(F.size("window")))).first()
    parts = max(1, ceil((bound or 0) / broadcast_bytes))

    blocks = word_blocks(docs, width)
    if parts > 1:
        blocks = stored(blocks, "document-blocks")  # every scan sees the same row numbers
    shape = "array<struct<size:int,at:int,hash:bigint>>"
    itself = F.array(F.struct(F.lit(0), F.lit(0), F.lit(None))).cast(shape)  # keeps documents without hits

    def hashed(size: int) -> Column:
        last = F.least(F.col("own"), F.size("words") - size + 1)  # later starts belong to the next block
        found = F.transform(F.sequence(F.lit(1), last), lambda at: F.struct(F.lit(size), at, F.xxhash64(F.slice("words", at, size))))
        return F.when(last >= 1, found).otherwise(F.array()).cast(shape)

    # An inner explode would first filter on the size of the array, and split the words anew for every window.
    scanned = blocks.withColumn("all", F.concat(itself, *map(hashed, sizes or []))).select(*blocks.columns, F.explode_outer("all").alias("w"))
    hits = None
    for part in range(parts):
        known = windows if parts == 1 else windows.where(F.pmod("hash", F.lit(parts)) == part)
        same = F.slice("words", F.greatest("w.at", F.lit(1)), F.col("w.size")) == F.col("window")
        counted = F.when((F.col("w.size") == 0) & F.lit(part == 0), F.col("own")).otherwise(0)
        found = scanned.join(F.broadcast(known), F.col("w.hash") == F.col("hash"), "left").where((F.col("w.size") == 0) | same).select(
            "row", "doc_id", counted.alias("own"), (F.col("before") + F.col("w.at")).alias("at"), "w.size", "items")
        hits = found if hits is None else hits.unionByName(found)
    spans = F.collect_set(F.when(F.col("size") > 0, F.struct("at", "size")))
    merged = F.aggregate(
        F.sort_array("spans"), F.struct(F.lit(0).alias("until"), F.lit(0).alias("n")),
        lambda seen, s: F.struct(
            F.greatest(seen.until, s.at + s.size).alias("until"),
            (seen.n + F.greatest(F.lit(0), s.at + s.size - F.greatest(seen.until, s.at))).alias("n")), lambda seen: seen.n)
    return hits.groupBy("row").agg(
        F.first("doc_id").alias("doc_id"), F.sum("own").alias("n_words"), spans.alias("spans"),
        F.collect_set("items").alias("items")).select(
        "doc_id", "n_words", merged.cast("bigint").alias("n_hit"), F.array_sort(F.array_distinct(F.flatten("items"))).alias("items"))


def without_overlap(docs: DataFrame, benchmark: DataFrame, width: int = 10) -> DataFrame:
    """``docs`` without the documents that hold a benchmark window; rows that share a doc_id go together."""
    dirty = benchmark_overlap(docs, benchmark, width).where("n_hit > 0").select(F.col("doc_id").alias("_dirty")).distinct()
    return docs.join(stored(dirty, "contaminated-ids"), F.col("doc_id").eqNullSafe(F.col("_dirty")), "left_anti")


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Overlap of all stored documents with the benchmark, at windows of ten words."""
    overlap = benchmark_overlap(
        spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"), width=10)
    return overlap.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
