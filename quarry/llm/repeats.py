"""Shared parts of the exact searches for repeated passages: hashes of any span of a text, and
places keyed by document that find their equals with one shuffle."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

PLACES = "key bigint, doc bigint, at bigint, copies int"
TAG_SHIFT = 40  # a place is the tag of its text above this bit and the position below
BATCH = 1 << 20  # places held at a time
POSITION = (1 << TAG_SHIFT) - 1
FIRST_ID = -(1 << 63)

_random = np.random.default_rng(20)
_BYTE_VALUES = _random.integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def _powers(base: np.uint64, count: int) -> np.ndarray:
    values = np.full(count, base, dtype=np.uint64)
    values[0] = 1
    return np.multiply.accumulate(values)


class SpanHashes:
    """64-bit hashes of spans of a byte string, from one polynomial sum modulo 2**64.  Equal spans
    have equal hashes wherever they stand; different ones collide with odds of about 2**-64."""

    powers = inverses = np.ones(1, dtype=np.uint64)

    def __init__(self, data: np.ndarray):
        if len(SpanHashes.powers) <= len(data):
            size = max(1 << 21, len(data) + 1)
            SpanHashes.powers, SpanHashes.inverses = _powers(_BASE, size), _powers(_INVERSE, size)
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[data] * self.powers[:len(data)], out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        value = (self.sums[ends] - self.sums[starts]) * self.inverses[starts]
        value ^= value >> np.uint64(32)
        value *= np.uint64(0xD6E8FEB86659FD93)
        return value ^ (value >> np.uint64(29))


def tagged(docs: DataFrame) -> DataFrame:
    """``docs`` with ``doc``, the id with null as the smallest, ``tag``, which tells texts of one id
    apart, and the text as ``bytes``.  Rows that repeat id and text are one and the same document."""
    return docs.select(
        "doc_id", F.coalesce("doc_id", F.lit(FIRST_ID)).alias("doc"),
        F.hash("text").bitwiseAND((1 << 23) - 1).cast("bigint").alias("tag"),
        F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("bytes"))


def _spread(doc: np.ndarray, at: np.ndarray) -> np.ndarray:
    return ((doc.view(np.uint64) * _BASE + at.view(np.uint64)) * _INVERSE).view(np.int64)


def counted_places(key: np.ndarray, doc: np.ndarray, at: np.ndarray) -> pd.DataFrame:
    """Rows for the places of a batch, the first of each key with the number of its copies here.

    Its other places are known to be repeated.  They get 0 copies and a key of their own, so that
    a passage in a third of all documents sends one row per batch to its key, not all of them.
    """
    order = np.lexsort((at, doc, key))
    key, doc, at = key[order], doc[order], at[order]
    fresh = np.ones(len(key), dtype=bool)
    fresh[1:] = (key[1:] != key[:-1]) | (doc[1:] != doc[:-1]) | (at[1:] != at[:-1])
    key, doc, at = key[fresh], doc[fresh], at[fresh]
    first = np.ones(len(key), dtype=bool)
    first[1:] = key[1:] != key[:-1]
    starts = np.flatnonzero(first)
    copies = np.zeros(len(key), dtype=np.int32)
    copies[starts] = np.diff(np.append(starts, len(key)))
    back = np.lexsort((at, doc))  # neighbours of one document compress well in the shuffle
    key = np.where(first, key, _spread(doc, at))
    return pd.DataFrame({"key": key[back], "doc": doc[back], "at": at[back], "copies": copies[back]})


def known_places(doc: np.ndarray, at: np.ndarray) -> pd.DataFrame:
    """Rows for places that are repeated for certain."""
    return pd.DataFrame({"key": _spread(doc, at), "doc": doc, "at": at, "copies": np.zeros(len(at), dtype=np.int32)})


def batched_places(parts: Iterable[tuple[np.ndarray | None, int, np.ndarray]]) -> Iterator[pd.DataFrame]:
    """Places in frames of about BATCH rows, from (keys, document, places); no keys: certainly repeated."""
    def frames(held: list) -> Iterator[pd.DataFrame]:
        for certain in (True, False):
            chosen = [part for part in held if (part[0] is None) == certain and len(part[2])]
            if chosen:
                doc = np.repeat(np.array([d for _, d, _ in chosen], dtype=np.int64), [len(at) for _, _, at in chosen])
                at = np.concatenate([at for _, _, at in chosen])
                yield known_places(doc, at) if certain else counted_places(
                    np.concatenate([key for key, _, _ in chosen]).view(np.int64), doc, at)

    held, count = [], 0
    for part in parts:
        held.append(part)
        count += len(part[2])
        if count >= BATCH:
            yield from frames(held)
            held, count = [], 0
    yield from frames(held)


def repeated(found: DataFrame) -> DataFrame:
    """Places whose key stands at more than one place, with ``total``, the number of those (0 where
    only their being repeated is known), and ``first``, true for the smallest place of a key."""
    key, place = Window.partitionBy("key"), F.struct("doc", "at")
    real = F.when(F.col("copies") > 0, place)
    counted = found.withColumns({
        "total": F.sum("copies").over(key), "smallest": F.min(real).over(key), "largest": F.max(real).over(key)})
    return counted.where("copies = 0 or copies > 1 or smallest < largest").select(
        "doc", "at", F.when(F.col("copies") > 0, F.col("total")).otherwise(0).alias("total"),
        ((F.col("copies") > 0) & (F.col("smallest") == place)).alias("first"))


def repeated_later(found: DataFrame) -> DataFrame:
    """Places whose key also stands at an earlier place: a smaller document, or earlier in the same."""
    place = F.struct("doc", "at")
    first = F.min(F.when(F.col("copies") > 0, place)).over(Window.partitionBy("key"))
    return found.withColumn("first", first).where((F.col("copies") == 0) | (place > F.col("first"))).select("doc", "at")


def position() -> Column:
    return F.col("at").bitwiseAND(POSITION)


def by_document(found: DataFrame, name: str, value: Column | None = None) -> DataFrame:
    """Positions, or another value of each place, per document as one array."""
    return found.groupBy("doc", F.shiftrightunsigned("at", TAG_SHIFT).alias("tag")).agg(
        F.collect_list(position() if value is None else value).alias(name))
