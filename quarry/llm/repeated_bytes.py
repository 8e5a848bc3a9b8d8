"""Repeated passages of bytes: every string of a given length that stands anywhere else is removed.

Texts are parsed into phrases as in prefix-free parsing: a phrase starts where a rolling hash is
the smallest within reach of a passage, which depends on the passage alone.  Equal passages hence
hold the same trigger at the same distance, and only the surroundings of triggers are compared,
about one place in a hundred bytes.  Single positions are hashed only near the ends of matches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.repeats import PLACES, TAG_SHIFT, SpanHashes, batched_places, by_document, position, repeated, tagged
from quarry.llm.storage import stored

TRIGGER = 12  # bytes under the rolling hash
BLOCK = 1 << 20  # passage starts handled at a time
WHOLE, BEFORE, AFTER = 0, 1, 2  # what is compared at a trigger: all passages over it, or one half of each
RUN_BITS = 9
TOTAL_BITS = 20
MOST = (1 << TOTAL_BITS) - 1


def _sliding_minimum(values: np.ndarray, length: int) -> np.ndarray:
    """Smallest of each ``length`` consecutive values."""
    padded = np.full(-(-len(values) // length) * length, np.iinfo(values.dtype).max, dtype=values.dtype)
    padded[:len(values)] = values
    rows = padded.reshape(-1, length)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:len(values) - length + 1], ahead[length - 1:len(values)])


class _Parsed:
    """One block of passage starts: the trigger of each passage, and runs of passages that share
    it and lie on the same side of it.  Positions count from the start of the text."""

    def __init__(self, text: np.ndarray, first: int, width: int):
        self.reach = width - TRIGGER
        self.half = self.reach // 2
        end = min(first + BLOCK, len(text) - width + 1)
        before = max(first - 1, 0)
        self.offset = max(0, before - self.reach)
        self.text_end = len(text)
        self.hashes = SpanHashes(text[self.offset:end + self.reach + width])
        at = np.arange(before, end + self.reach)
        low = np.uint64((1 << 24) - 1)  # ties go to the leftmost position
        value = self.spans(at, at + TRIGGER) & ~low | (at - before).astype(np.uint64)
        trigger = (_sliding_minimum(value, self.reach + 1) & low).astype(np.int64) + before
        starts = np.arange(before, end)
        self.side = np.where(trigger - starts <= self.half, AFTER, BEFORE)
        code = trigger * 4 + self.side
        changes = np.flatnonzero(code[1:] != code[:-1]) + 1
        own = first - before  # the passage before the block only shows whether its run goes on
        self.run_starts = np.unique(np.concatenate(([own], changes)))
        self.run_ends = np.append(self.run_starts[1:], len(code)) - 1
        self.new_run = np.isin(self.run_starts, changes) | (first == 0)
        self.trigger, self.side = trigger[self.run_starts], self.side[self.run_starts]
        last = np.append(-1 if first == 0 else trigger[0], self.trigger[:-1])
        self.new_trigger = self.trigger != last
        self.run_starts, self.run_ends = self.run_starts + before, self.run_ends + before

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return self.hashes(starts - self.offset, ends - self.offset)


def _blocks(text: bytes, width: int) -> Iterator[_Parsed]:
    data = np.frombuffer(text, dtype=np.uint8)
    for first in range(0, len(data) - width + 1, BLOCK):
        yield _Parsed(data, first, width)


def _looked_up(shared: np.ndarray, code: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Whether each code is shared, at how many places (0: unknown), and whether it is the first of them."""
    at = np.minimum(np.searchsorted(shared, code << (TOTAL_BITS + 1)), len(shared) - 1)
    found = shared[at] >> (TOTAL_BITS + 1) == code
    return found, np.where(found, shared[at] & MOST, 0), found & (shared[at] >> TOTAL_BITS & 1 == 1)


def repeated_runs(docs: DataFrame, width: int) -> DataFrame:
    """Passages of ``width`` bytes that stand elsewhere too: ``doc``, ``tag``, ``runs``, each run of
    consecutive starts coded as first start and number of further ones.

    Where all passages over a trigger lie in a longer repeated string, they are settled at once.
    The first such string also stands for its copies where others share only a half of it.
    """
    if not 4 * TRIGGER <= width < 1 << RUN_BITS:
        raise ValueError(f"passages must have {4 * TRIGGER} to {(1 << RUN_BITS) - 1} bytes")

    def surroundings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def found():
            for batch in batches:
                for doc, tag, text in zip(batch["doc"], batch["tag"], batch["bytes"]):
                    for p in _blocks(text, width):
                        after = p.trigger[p.new_run & (p.side == AFTER)]
                        before = p.trigger[p.new_run & (p.side == BEFORE)]
                        whole = p.trigger[p.new_trigger]
                        key = np.concatenate((
                            p.spans(after, after + width - p.half), p.spans(before - p.half - 1, before + TRIGGER),
                            p.spans(np.maximum(whole - p.reach, 0), np.minimum(whole + width, p.text_end))))
                        code = np.concatenate((after * 4 + AFTER, before * 4 + BEFORE, whole * 4 + WHOLE))
                        yield key, doc, (tag << TAG_SHIFT) + code
        return batched_places(found())

    def ends_of_matches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def found():
            for batch in batches:
                for doc, tag, text, shared in zip(batch["doc"], batch["tag"], batch["bytes"], batch["shared"].map(np.sort)):
                    for p in _blocks(text, width):
                        whole, copies, first = _looked_up(shared, p.trigger * 4 + WHOLE)
                        runs = (p.run_starts << RUN_BITS) + p.run_ends - p.run_starts
                        yield None, doc, (tag << TAG_SHIFT) + runs[whole]
                        half, likes, _ = _looked_up(shared, p.trigger * 4 + p.side)
                        others = first & ((likes == 0) | (likes > copies) | (likes == MOST))
                        open_runs = half & (~whole | others)
                        length = (p.run_ends - p.run_starts + 1)[open_runs]
                        skip = np.repeat(np.cumsum(length) - length, length)
                        at = np.repeat(p.run_starts[open_runs], length) + np.arange(length.sum()) - skip
                        yield p.spans(at, at + width), doc, (tag << TAG_SHIFT) + (at << RUN_BITS)
        return batched_places(found())

    texts = tagged(docs).select("doc", "tag", "bytes")
    place = F.shiftleft(position(), TOTAL_BITS + 1) + F.shiftleft(F.col("first").cast("bigint"), TOTAL_BITS) + F.least("total", F.lit(MOST))
    shared = stored(by_document(repeated(texts.mapInPandas(surroundings, PLACES)), "shared", place), "shared-phrases")
    passages = texts.join(shared, ["doc", "tag"]).mapInPandas(ends_of_matches, PLACES)
    return stored(by_document(repeated(passages), "runs"), "repeated-passages")


def without_repeated_bytes(docs: DataFrame, width: int = 400) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) without strings of ``width`` UTF-8 bytes that stand elsewhere.

    A byte goes if any such string over it also starts at another place, in the same document or
    any other; overlaps count, no string crosses documents, and strings are judged on the input.
    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs) and ``kept``,
    the other bytes.  Null and empty texts have no bytes; rows that repeat id and text are one
    document, so they do not repeat each other; other columns are ignored.
    """
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, runs in zip(batch["bytes"], batch["runs"]):
                if runs is None:
                    rows.append((len(text), 0, 0, text))
                    continue
                edges = np.zeros(len(text) + 1, dtype=np.int64)
                start = runs >> RUN_BITS
                np.add.at(edges, start, 1)
                np.add.at(edges, start + (runs & ((1 << RUN_BITS) - 1)) + width, -1)
                gone = np.cumsum(edges[:-1]) > 0
                spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
                rows.append((len(text), int(gone.sum()), spans, np.frombuffer(text, dtype=np.uint8)[~gone].tobytes()))
            yield pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"]).assign(doc_id=batch["doc_id"].array)

    found = repeated_runs(docs, width)
    return tagged(docs).join(found, ["doc", "tag"], "left").select("doc_id", "bytes", "runs").mapInPandas(
        cut, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")


def document_repeated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """What stays of every stored document without repeated strings of 400 bytes."""
    return without_repeated_bytes(spark.read.parquet(f"{root}/documents.parquet"), width=400).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
