"""Whole texts in pieces of bounded size, and the hold-out fold of labelled documents."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column
from pyspark.sql import functions as F

PIECE = 1 << 20


def pieces(text: str | bytes, size: int = PIECE) -> Iterator[str | bytes]:
    """Consecutive parts of a text, each cut at the first white space after ``size``."""
    start = 0
    while start < len(text):
        end = start + size
        while end < len(text) and not text[end:end + 1].isspace():
            end += 1
        yield text[start:end]
        start = end


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of all ids that classifiers never learn from; a null id is never held out."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))
