"""Repeated passages of words: every run of a given length that was seen earlier is removed.

Windows are hashed only at positions of a difference cover.  For any two positions there is a
shift below the period that takes both into the cover, so two equal passages share an anchor at
the same distance from their starts, although only 4 of 13 positions are hashed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.repeats import PLACES, TAG_SHIFT, SpanHashes, batched_places, by_document, repeated, repeated_later, tagged
from quarry.llm.storage import stored
from quarry.llm.texts import pieces

PERIOD = 13
COVER = (0, 1, 3, 9)  # every difference modulo 13 is one of two members


def _word_windows(text: bytes, width: int) -> Iterator[tuple[int, SpanHashes, np.ndarray, np.ndarray]]:
    """Piece by piece: number of the first word, hashes of the words joined by spaces, and start
    and end of each window of ``width`` words.  Every window lies in one piece."""
    carried: list[bytes] = []
    first = 0
    for piece in pieces(text):
        words = carried + piece.split()
        if len(words) >= width:
            ends = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1) - 1
            starts = np.concatenate(([0], ends[:-1] + 1))
            yield first, SpanHashes(np.frombuffer(b" ".join(words), dtype=np.uint8)), starts[:len(words) - width + 1], ends[width - 1:]
            first += len(words) - width + 1
            words = words[len(words) - width + 1:]
        carried = words


def repeated_positions(docs: DataFrame, width: int) -> DataFrame:
    """Starts of windows of ``width`` words that also stand earlier: ``doc``, ``tag``, ``starts``."""
    if width < PERIOD + 1:
        raise ValueError(f"passages need at least {PERIOD + 1} words")
    short = width - PERIOD + 1

    def anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def found():
            for batch in batches:
                for doc, tag, text in zip(batch["doc"], batch["tag"], batch["bytes"]):
                    for first, hashes, starts, ends in _word_windows(text, short):
                        at = np.flatnonzero(np.isin((first + np.arange(PERIOD)) % PERIOD, COVER))
                        at = (np.arange(0, len(starts), PERIOD)[:, None] + at).ravel()
                        at = at[at < len(starts)]
                        yield hashes(starts[at], ends[at]), doc, (tag << TAG_SHIFT) + first + at
        return batched_places(found())

    def extended(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def found():
            for batch in batches:
                for doc, tag, text, anchor in zip(batch["doc"], batch["tag"], batch["bytes"], batch["anchors"]):
                    anchor = np.sort(anchor)
                    for first, hashes, starts, ends in _word_windows(text, width):
                        own = first + np.arange(len(starts))
                        near = np.searchsorted(anchor, own)
                        at = np.flatnonzero((near < len(anchor)) & (anchor[np.minimum(near, len(anchor) - 1)] < own + PERIOD))
                        yield hashes(starts[at], ends[at]), doc, (tag << TAG_SHIFT) + own[at]
        return batched_places(found())

    texts = tagged(docs).select("doc", "tag", "bytes")
    shared = stored(by_document(repeated(texts.mapInPandas(anchors, PLACES)), "anchors"), "shared-anchors")
    windows = texts.join(shared, ["doc", "tag"]).mapInPandas(extended, PLACES)
    return stored(by_document(repeated_later(windows), "starts"), "repeated-windows")


def without_repeated_words(docs: DataFrame, width: int = 20) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) without passages of ``width`` words that stand earlier.

    Words are separated by ASCII white space.  A word goes if any window over it equals one that
    starts earlier: in a smaller doc_id, or before it in the same document; null is the smallest
    id.  Windows are judged on the input.  Returns ``doc_id``, ``n_words``, ``n_removed`` and
    ``kept``, the other words joined by single spaces.  Null and blank texts have no words; rows
    that repeat id and text are one document, so they do not repeat each other; other columns are
    ignored.
    """
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, starts in zip(batch["bytes"], batch["starts"]):
                words = text.split()
                edges = np.zeros(len(words) + 1, dtype=np.int64)
                if starts is not None:
                    np.add.at(edges, starts, 1)
                    np.add.at(edges, starts + width, -1)
                kept = np.flatnonzero(np.cumsum(edges[:-1]) == 0)
                left = words if len(kept) == len(words) else [words[k] for k in kept]
                rows.append((len(words), len(words) - len(kept), b" ".join(left).decode()))
            yield pd.DataFrame(rows, columns=["n_words", "n_removed", "kept"]).assign(doc_id=batch["doc_id"].array)

    found = repeated_positions(docs, width)
    return tagged(docs).join(found, ["doc", "tag"], "left").select("doc_id", "bytes", "starts").mapInPandas(
        cut, "doc_id bigint, n_words bigint, n_removed bigint, kept string")


def document_repeated_words(spark: SparkSession, root: str) -> DataFrame:
    """What stays of every stored document without repeated passages of twenty words."""
    return without_repeated_words(spark.read.parquet(f"{root}/documents.parquet"), width=20).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
