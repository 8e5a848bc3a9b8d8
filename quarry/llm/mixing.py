"""Mixing sources to target weights by weighted sampling without replacement (Efraimidis and
Spirakis, 2006): whole epochs first, then the documents with the smallest exponential keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
KEY_RANGES = 4096
ADDED = ("size", "source_size", "target", "taken")


def prose_quality(size: Column, chars: Column) -> Column:
    """Sampling weight of a text: 1 where words have 3 to 10 characters on average, as prose does, else 0.5."""
    return F.when((chars + 1).between(4 * size, 11 * size), 1.0).otherwise(0.5)


def _drawn(docs: DataFrame, seed: int) -> DataFrame:
    """Each row with its size, its place in the draw (0 to 1; the larger the weight, the earlier)
    and a tie-break.  Both depend on the row's id and text alone, so reruns agree."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint")
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11) + 0.5) / float(1 << 53)
    rows = docs.withColumns({"size": size, "_uniform": uniform, "_tie": F.xxhash64("text", "doc_id")})
    exponential = -F.log("_uniform") / prose_quality(F.col("size"), F.coalesce(F.length("text"), F.lit(0)))
    return rows.withColumn("_place", 1 - F.exp(-exponential)).drop("_uniform")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], max_epochs: int) -> DataFrame:
    """Words to take per source.  ``sizes`` has one row per source: ``source``, ``source_size``.

    Sources in code-point order, null last, take the weights in turn.  Targets share the total
    size by weight, but stop at ``max_epochs`` times their source's size; the excess is shared
    anew.  That is the level L at which sum(min(cap, L * weight)) is the total: the largest level
    found when the sources with the smallest cap per weight are capped one after another.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights)) + 1)
    capped = sizes.withColumn("weight", weight).withColumn("cap", F.col("source_size") * float(max_epochs))
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    after = by_cap.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    levels = capped.withColumn("level", left / F.sum("weight").over(after))
    return levels.select("source", "source_size", F.least(
        "cap", F.max("level").over(everything) * F.col("weight")).alias("target"))


def mixed_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_epochs: int = 3, seed: int = 7) -> DataFrame:
    """``docs`` (``doc_id``, ``source``, ``text``) with the number of words the mix takes of each.

    Adds ``size`` (words), ``source_size``, ``target`` (the source's) and ``taken``, a multiple of
    ``size``: every document of a source is taken for each whole epoch its target holds, and for
    the rest once more in draw order, up to the document that comes nearest to the target.  Input
    columns of those names are replaced; null and empty texts have size 0 and take nothing; rows
    that repeat are drawn side by side; null is a source of its own.

    Texts are never shuffled.  Sizes are summed by source and key range first, and only the
    documents of the one range per source where the target falls are put in order.
    """
    docs = docs.drop(*ADDED)
    draws = stored(_drawn(docs, seed).select("source", "size", "_place", "_tie"), "mixing-draws").withColumn(
        "range", F.floor(F.col("_place") * KEY_RANGES))
    ranges = stored(draws.groupBy("source", "range").agg(F.sum("size").alias("words")), "mixing-ranges")
    targets = stored(source_targets(ranges.groupBy("source").agg(F.sum("words").alias("source_size")), weights, max_epochs)
                     .withColumn("epochs", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
                     .withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size")), "mixing-targets")
    so_far = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, 0)
    cut_ranges = ranges.withColumn("until", F.sum("words").over(so_far)).alias("r").join(
        targets.alias("t"), F.col("r.source").eqNullSafe(F.col("t.source"))).where(
        "rest < until and rest >= until - words").select("r.source", "range", "rest", (F.col("until") - F.col("words")).alias("before"))
    cut_ranges = stored(cut_ranges, "mixing-cut-ranges")
    ordered = Window.partitionBy("c.source").orderBy("_place", "_tie").rowsBetween(Window.unboundedPreceding, 0)
    cut = draws.alias("d").join(
        cut_ranges.alias("c"), F.col("d.source").eqNullSafe(F.col("c.source")) & (F.col("d.range") == F.col("c.range"))
    ).select("c.source", "rest", "size", "_place", "_tie", (F.sum("size").over(ordered) + F.col("before")).alias("until"))
    last = cut.where("2 * until - size <= 2 * rest").groupBy("source").agg(
        F.max(F.struct("_place", "_tie")).alias("last"))
    cuts = cut_ranges.alias("c").join(last.alias("l"), F.col("c.source").eqNullSafe(F.col("l.source")), "left").select(
        "c.source", F.coalesce("last", F.struct(
            (F.col("range") / KEY_RANGES).alias("_place"), F.lit(-(1 << 63)).alias("_tie"))).alias("last"))
    plan = stored(targets.alias("t").join(cuts.alias("c"), F.col("t.source").eqNullSafe(F.col("c.source")), "left").select(
        F.col("t.source").alias("_source"), "source_size", "target", "epochs", "last"), "mixing-plan")
    again = F.coalesce(F.struct("_place", "_tie") <= F.col("last"), F.lit(False)).cast("bigint")
    return _drawn(docs, seed).join(plan, F.col("source").eqNullSafe(F.col("_source"))).select(
        *docs.columns, "size", "source_size", "target", (F.col("size") * (F.col("epochs") + again)).alias("taken"))


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """The mix of all stored documents at source weights 5, 2, 1 and at most three epochs."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "source", "text")
    return mixed_sources(docs, weights=(5, 2, 1), max_epochs=3).drop("text")
