"""Alignment of two tokenizers by diagonal run skipping: which tokens of a byte-level vocabulary and
of a piece vocabulary cover the same bytes, and in how many documents each pair of ids meets."""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from quarry.llm.storage import stored

BYTE_FILE, PIECE_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
# A single space between two other characters starts a new token in both vocabularies.
CUT = re.compile(r"(?<=\S) (?=\S)")
PIECE = 1 << 18  # characters aligned at a time
KEPT_UNITS, KEPT_LENGTH = 1 << 18, 64  # most units that a worker remembers, and their longest
# How the byte-level vocabulary splits a text before it merges bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
BLOCK = 1 << 20  # id pairs in one block of documents
ID_BITS = 32

ALIGNED = ("doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, "
           "block bigint, pairs array<bigint>, links array<int>")
COUNTED = ("doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, "
           "count_sum bigint, groups_sha256 string")
KINDS = [pa.int64()] * 4 + [pa.string(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32())]


def _names(schema: str) -> list[str]:
    return [field.split()[0] for field in schema.split(", ")]


def run_length(ends_a: list[int], ends_b: list[int], i: int, j: int) -> int:
    """Number of equal ends from ``i`` and ``j`` on: slices of doubling length, then of halving length."""
    length, width = 0, 1
    while (part := ends_a[i + length:i + length + width]) and part == ends_b[j + length:j + length + width]:
        length, width = length + len(part), 2 * width
    while width > 1:
        width //= 2
        part = ends_a[i + length:i + length + width]
        if part == ends_b[j + length:j + length + width]:
            length += len(part)
    return length


def align(ends_a: list[int], ends_b: list[int], names_a: list[str], names_b: list[str]) -> tuple[list, list, list[str]]:
    """Align two rising lists of token ends whose last ends are equal.

    One-to-one stretches are jumped at the current shift between both positions; the group at the
    next difference is resolved end by end, which gives the new shift.  Returns the positions of
    each linked pair of tokens in both lists, and the groups as ``a1,a2|b1`` from the tokens' names.
    """
    left: list[int] = []
    right: list[int] = []
    groups: list[str] = []
    i = j = 0
    while i < len(ends_a):
        start_a, start_b = i, j
        end_a, end_b = ends_a[i], ends_b[j]
        if end_a == end_b:
            length = run_length(ends_a, ends_b, i, j)
            i, j = i + length, j + length
            left += range(start_a, i)
            right += range(start_b, j)
            groups += map("|".join, zip(names_a[start_a:i], names_b[start_b:j]))
            continue
        while end_a != end_b:
            left.append(i)
            right.append(j)
            if end_a < end_b:
                i += 1
                end_a = ends_a[i]
            else:
                j += 1
                end_b = ends_b[j]
        left.append(i)
        right.append(j)
        i, j = i + 1, j + 1
        groups.append(",".join(names_a[start_a:i]) + "|" + ",".join(names_b[start_b:j]))
    return left, right, groups


class TokenPair:
    """Both tokenizers, with the bytes, their number and the decimal name of every id."""

    def __init__(self, byte_model: bytes, piece_model: bytes):
        # Byte-level vocabularies write printable bytes as themselves and the others from U+0100 on.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [value for value in range(256) if value not in printable]
        byte_of = {chr(value): value for value in printable} | {chr(256 + k): value for k, value in enumerate(others)}
        entries = json.loads(byte_model)["model"]["vocab"]
        special = {token["content"] for token in json.loads(byte_model)["added_tokens"]}
        # Merges are numbered in the order in which they apply.
        ranks = {bytes(byte_of[c] for c in entry): number for entry, number in entries.items() if entry not in special}
        self.a = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.b = SentencePieceProcessor(model_proto=piece_model)
        self.bytes_b = [piece_bytes(self.b.id_to_piece(k)) for k in range(self.b.get_piece_size())]
        self.sizes_a = np.zeros(max(ranks.values()) + 1, np.int64)
        self.sizes_a[list(ranks.values())] = [len(token) for token in ranks]
        self.sizes_b = np.array([len(token) for token in self.bytes_b])
        self.names = [str(k) for k in range(max(len(self.sizes_a), len(self.sizes_b)))]

    def encode(self, text: str) -> tuple[list[int], list[int]] | None:
        """Ids of a text with a space before it, or None if its pieces do not give its bytes back."""
        b = self.b.encode(text, num_threads=1)
        if b"".join([self.bytes_b[k] for k in b]) != (" " + text).encode():
            return None
        return self.a.encode_ordinary(" " + text), b


def piece_bytes(piece: str) -> bytes:
    byte = re.fullmatch("<0x([0-9A-F]{2})>", piece)
    return bytes.fromhex(byte[1]) if byte else piece.replace("▁", " ").encode()


def parts(text: str) -> Iterator[list[str]]:
    """The units of a text, those of about ``PIECE`` characters at a time."""
    start = 0
    while start < len(text):
        cut = CUT.search(text, start + PIECE)
        end = cut.start() if cut else len(text)
        yield CUT.split(text[start:end])
        start = end + 1


class Unit(NamedTuple):
    """A text between two cuts, aligned: numbers of tokens and groups, the groups, and each link's id pair."""

    n_a: int
    n_b: int
    n_groups: int
    groups: str
    pairs: tuple[int, ...]


class AlignedUnits(dict):
    """The aligned units that a worker remembers; None for a unit that its pieces do not give back.

    Units start with the space before them, which no token crosses, so that a text's tokens are
    those of its units in turn.  All units that a text brings along for the first time are
    encoded and aligned together, as one text.
    """

    def __init__(self, tokens: TokenPair):
        super().__init__()
        self.tokens = tokens

    def of(self, units: list[str]) -> list[Unit | None]:
        if len(self) > KEPT_UNITS:
            self.clear()
        fresh = {unit for unit in units if unit not in self}
        together = [unit for unit in fresh if unit == unit.strip() != ""]  # other white space may join a token
        if together:
            self.update(zip(together, self._aligned(together)))
        self.update((unit, self._aligned([unit])[0]) for unit in fresh.difference(together))
        result = list(map(self.__getitem__, units))
        for unit in fresh:
            if len(unit) > KEPT_LENGTH:
                del self[unit]
        return result

    def _aligned(self, units: list[str]) -> list[Unit | None]:
        encoded = self.tokens.encode(" ".join(units))
        if encoded is None:
            return [None] if len(units) == 1 else [self._aligned([unit])[0] for unit in units]
        a, b = (np.array(ids) for ids in encoded)
        ends_a, ends_b = self.tokens.sizes_a[a].cumsum(), self.tokens.sizes_b[b].cumsum()
        names = self.tokens.names
        left, right, groups = align(
            ends_a.tolist(), ends_b.tolist(), [names[k] for k in encoded[0]], [names[k] for k in encoded[1]])
        pairs = ((a[left] << ID_BITS) | b[right]).tolist()
        # Tokens, links and groups up to the end of each unit.
        ends = np.cumsum([len(unit.encode()) + 1 for unit in units])
        cuts = [np.searchsorted(of, ends, "right").tolist() for of in (
            ends_a, ends_b, np.minimum(ends_a[left], ends_b[right]), np.intersect1d(ends_a, ends_b, assume_unique=True))]
        result, from_a, from_b, from_link, from_group = [], 0, 0, 0, 0
        for to_a, to_b, to_link, to_group in zip(*cuts):
            result.append(Unit(to_a - from_a, to_b - from_b, to_group - from_group,
                               ";".join(groups[from_group:to_group]), tuple(pairs[from_link:to_link])))
            from_a, from_b, from_link, from_group = to_a, to_b, to_link, to_group
        return result


@lru_cache(maxsize=1)
def aligned_units(byte_model: bytes, piece_model: bytes) -> AlignedUnits:
    """The tokenizers, read once per worker."""
    return AlignedUnits(TokenPair(byte_model, piece_model))


def aligned_text(known: AlignedUnits, text: str) -> tuple[list, np.ndarray, np.ndarray]:
    """Figures of one text (tokens of either kind, groups, links, digest of the groups), its distinct
    id pairs and the number of links of each.  All are zero or empty where the text has no tokens."""
    digest, figures, pairs = hashlib.sha256(), [0, 0, 0, 0], []
    for units in parts(text):
        found = known.of(units)
        if None in found:
            figures, pairs = [0, 0, 0, 0], []
            break
        *counts, groups, linked = zip(*found)
        digest.update(((";" if pairs else "") + ";".join(groups)).encode())
        linked = np.fromiter(chain.from_iterable(linked), np.int64)
        figures = [x + int(y) for x, y in zip(figures, (*map(sum, counts), len(linked)))]
        pairs.append(np.unique(linked, return_counts=True))
    if not pairs:
        return [*figures, ""], np.empty(0, np.int64), np.empty(0, np.int64)
    if len(pairs) > 1:
        merged, where = np.unique(np.concatenate([found for found, _ in pairs]), return_inverse=True)
        links = np.bincount(where, np.concatenate([count for _, count in pairs])).astype(np.int64)
    else:
        merged, links = pairs[0]
    return [*figures, digest.hexdigest()], merged, links


def _aligned_rows(byte_model: bytes, piece_model: bytes):
    """Rows of ``ALIGNED`` for batches of documents; a new block starts every ``BLOCK`` id pairs."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = aligned_units(byte_model, piece_model)
        block, held = TaskContext.get().partitionId() << ID_BITS, 0
        for batch in batches:
            found = []
            for text in batch["text"]:
                figures, pairs, links = aligned_text(known, text.as_py() or "")
                found.append((*figures, block, pairs, links))
                held += len(pairs)
                if held >= BLOCK:
                    block, held = block + 1, 0
            columns = [pa.array(column, kind) for column, kind in zip(zip(*found), KINDS)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], names=_names(ALIGNED))
    return rows


def _with_counts(aligned: pa.Table, known: pa.Table) -> pa.Table:
    """The documents of one block with the corpus-wide counts of their id pairs summed over links."""
    pairs = aligned["pairs"].combine_chunks()
    links = aligned["links"].combine_chunks().flatten().to_numpy().astype(np.int64)
    document = np.repeat(np.arange(len(aligned)), pairs.value_lengths().to_numpy())
    order = np.argsort(known["pair"].to_numpy())
    at = order[np.searchsorted(known["pair"].to_numpy()[order], pairs.flatten().to_numpy())]
    for name, value in (("n_best", "best"), ("count_sum", "documents")):
        sums = np.zeros(len(aligned), np.int64)
        np.add.at(sums, document, links * known[value].to_numpy().astype(np.int64)[at])
        aligned = aligned.append_column(name, pa.array(sums))
    return aligned.select(_names(COUNTED))


def token_alignment(docs: DataFrame, byte_model: bytes, piece_model: bytes) -> DataFrame:
    """Align both tokenizers over ``docs`` (``doc_id`` and ``text``; other columns are ignored).

    ``byte_model`` is the JSON file of a byte-level vocabulary, ``piece_model`` a sentencepiece
    model.  Returns one row per row of ``docs``: the number of tokens of either kind (``n_a``,
    ``n_b``), of groups cut where both end (``n_groups``), and of overlapping token pairs
    (``n_links``); ``n_best``, the links whose id pair is in more documents than any other pair of
    its byte-level id (ties included); ``count_sum``, the documents of each link's id pair summed
    over links; and ``groups_sha256``, a digest of the groups as ``a1,a2|b1;a3|b2,b3``.

    Null and empty texts, and texts that the pieces cannot give back byte for byte, have no tokens:
    zeros and ''.  Repeated rows count as documents of their own; a null doc_id stays null; an
    empty table gives an empty result.

    Documents are gathered in blocks of about a million id pairs.  Only the distinct pairs of a
    block are shuffled to be counted and looked up, so a pair that is in every document costs one
    row per block, and no table of all pairs is sent to every task.
    """
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    aligned = stored(rows.mapInArrow(_aligned_rows(byte_model, piece_model), ALIGNED), "aligned-tokens")
    held = stored(aligned.select("block", F.explode("pairs").alias("pair")).groupBy("block", "pair").agg(
        F.count("*").alias("n")), "aligned-pairs")
    same_a = Window.partitionBy(F.shiftright("pair", ID_BITS))
    counts = held.groupBy("pair").agg(F.sum("n").alias("documents")).withColumn(
        "best", F.col("documents") == F.max("documents").over(same_a))
    known = held.select("block", "pair").join(counts, "pair")
    return aligned.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(_with_counts, COUNTED)


def document_token_alignment(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Alignment of the byte-level and the piece vocabulary over all stored documents.

    ``tokenizers`` is the folder of their files on the driver, by default that of the environment
    variable TOKENIZER_DIR; executors get the files' content with the job.
    """
    folder = Path(tokenizers or os.environ["TOKENIZER_DIR"])
    return token_alignment(spark.read.parquet(f"{root}/documents.parquet"),
                           (folder / BYTE_FILE).read_bytes(), (folder / PIECE_FILE).read_bytes())
