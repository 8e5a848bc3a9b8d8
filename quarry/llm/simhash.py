"""SimHash near-duplicates: 64-bit fingerprints linked at a few differing bits, with candidates
found by pigeonring chains (Qin and Xiao, 2018)."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.llm.storage import stored
from quarry.llm.texts import pieces

SEED = 42


def _word_runs(text: bytes, width: int) -> Iterator[list[bytes]]:
    """Words of a text piece by piece; each piece but the first starts with the last ``width - 1``
    words of the one before, so every shingle lies in exactly one piece."""
    carried: list[bytes] = []
    for piece in pieces(text):
        words = carried + piece.lower().split()
        yield words
        carried = words[-(width - 1):] if width > 1 else []


def fingerprint(text: bytes | None, width: int) -> int:
    """Signed 64-bit SimHash of a text: a bit is set if over half of the shingle hashes set it."""
    ones, total, seen = np.zeros(64, dtype=np.int64), 0, []
    for words in _word_runs(text or b"", width):
        seen = words if not total else seen
        shingles = map(b" ".join, zip(*(islice(words, k, None) for k in range(width))))
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), dtype=np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        total += len(hashes)
    if not total and seen:  # fewer words than a shingle has
        return int(np.array([xxhash.xxh64_intdigest(b" ".join(seen), SEED)], dtype=np.uint64).view(np.int64)[0])
    bits = np.packbits(2 * ones > total, bitorder="little")
    return int(bits.view(np.int64)[0])


def fingerprint_column(text: str, width: int) -> Column:
    """Fingerprint of a string column as a bigint: A-Z lower-cased, words split at ASCII white
    space, hashes of ``width``-word shingles (repeats included).  A text with fewer words is one
    shingle; null and blank texts give 0."""
    @F.pandas_udf("bigint")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: fingerprint(t, width)).astype("int64")

    return fingerprints(F.coalesce(F.col(text).cast("binary"), F.lit(b"")))


def close_fingerprints(prints: DataFrame, max_bits: int, segments: int) -> DataFrame:
    """Pairs ``a``, ``b`` of distinct ``fingerprint`` values that differ in 1 to ``max_bits`` bits.

    The 64 bits form a ring of segments.  Where at most ``max_bits`` bits differ overall, some
    start exists from which every chain of l segments differs in at most l * max_bits / segments
    bits.  The first segments of that chain have a budget below one, hence are equal: they are
    the join key.  The longer chains are checked before the full distance.  A pair may appear
    once per start.  At most sum(C(64, k), k <= max_bits) partners exist per value.
    """
    if 64 % segments or segments <= max_bits:
        raise ValueError("segments must divide 64 and exceed max_bits")
    size = 64 // segments
    budget = [length * max_bits // segments for length in range(segments + 1)]
    equal = sum(b == 0 for b in budget) - 1

    def turned(value: Column, start: int) -> Column:
        by = start * size
        return value if not by else F.shiftleft(value, by).bitwiseOR(F.shiftrightunsigned(value, 64 - by))

    starts = F.array(*[
        F.struct(F.lit(k).alias("start"), turned(F.col("fingerprint"), k).alias("turned")) for k in range(segments)])
    chains = prints.select(F.explode(starts).alias("c")).select(
        "c.start", F.shiftrightunsigned("c.turned", 64 - equal * size).alias("key"), "c.turned")
    left, right = chains.alias("l"), chains.alias("r")
    differing = F.col("l.turned").bitwiseXOR(F.col("r.turned"))
    within = F.bit_count(differing) <= max_bits
    for length in range(equal + 1, segments):
        if budget[length] < max_bits and budget[length + 1] > budget[length]:  # the longest chain of each budget
            within &= F.bit_count(F.shiftrightunsigned(differing, 64 - length * size)) <= budget[length]
    pairs = left.join(right, (F.col("l.start") == F.col("r.start")) & (F.col("l.key") == F.col("r.key"))
                      & (F.col("l.turned") < F.col("r.turned")) & within)
    back = F.expr(f"{size} * l.start").cast("int")

    def unturned(side: str) -> Column:
        value = F.col(f"{side}.turned")
        shifts = F.expr(f"shiftrightunsigned({side}.turned, {size} * l.start) | shiftleft({side}.turned, 64 - {size} * l.start)")
        return F.when(back == 0, value).otherwise(shifts)

    return pairs.select(unturned("l").alias("a"), unturned("r").alias("b"))


def simhash_groups(docs: DataFrame, width: int = 3, max_bits: int = 2, segments: int = 16) -> DataFrame:
    """Near-duplicate groups of ``docs`` (columns ``doc_id`` and ``text``; others are ignored).

    Returns one row per document: ``doc_id``, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest doc_id reachable over links of at most ``max_bits`` differing
    bits.  Copies share one fingerprint and are compared once, however many they are.  Blank and
    null texts have fingerprint 0, linked like any other.  Rows without a doc_id keep their row
    and take the component's smallest doc_id, null if it has none.  An empty table gives an
    empty result.
    """
    prints = stored(docs.select("doc_id", fingerprint_column("text", width).alias("fingerprint")), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    linked = connected_components(close_fingerprints(distinct, max_bits, segments))
    classes = distinct.join(linked, distinct.fingerprint == linked.node, "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    classes = stored(classes, "fingerprint-classes")
    first = classes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = stored(classes.join(first, "component").select("fingerprint", "component_id"), "fingerprint-groups")
    return prints.join(groups, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def one_of_each_group(docs: DataFrame, width: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with the smallest doc_id of each near-duplicate group; columns stay as they are.
    Rows that repeat both the id and the text count as one, other rows of a kept id stay."""
    kept = simhash_groups(docs, width, max_bits).where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    kept = stored(kept.select(F.col("doc_id").alias("_kept")).distinct(), "kept-ids").hint("merge")  # as many as documents
    return docs.join(kept, F.col("doc_id").eqNullSafe(F.col("_kept")), "left_semi").dropDuplicates(["doc_id", "text"])


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all stored documents at 3-word shingles and 2 bits."""
    return simhash_groups(spark.read.parquet(f"{root}/documents.parquet"), width=3, max_bits=2)
