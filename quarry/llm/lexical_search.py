"""Ranked lexical search of many queries at once: hashed max-sketches bound every document's score,
and only documents whose bound can still reach the results are scored exactly."""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.storage import stored
from quarry.llm.texts import pieces

SKETCH = 2048  # coordinates of a sketch
ROWS = 1024  # documents sketched at a time
CHUNK = 64  # documents scored between two looks at the threshold
QUERY_BYTES = 8 << 20  # texts and overhead of the queries searched in one scan
QUERY_OVERHEAD = 2048
NO_ID = (1 << 63) - 1

# Digits, letters and all bytes of other scripts stay, capitals become small, the rest separates terms.
FOLD = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
COUNTS = "doc_id bigint, n bigint, terms array<int>, counts array<int>"


def term_counts(text: str | None) -> Counter:
    """How often each term occurs in a whole text."""
    found: Counter = Counter()
    for piece in pieces((text or "").encode()):
        found.update(piece.translate(FOLD).split())
    return found


def _count_rows(numbers: dict[bytes, int]):
    """Rows of ``COUNTS`` for batches of documents: length, and the query terms among its terms."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, terms, counts = [], [], []
            for text in batch["text"]:
                found = term_counts(text.as_py())
                known = sorted((numbers[term], found[term]) for term in found.keys() & numbers.keys())
                lengths.append(found.total())
                terms.append([number for number, _ in known])
                counts.append([count for _, count in known])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(lengths, pa.int64()), pa.array(terms, pa.list_(pa.int32())),
                 pa.array(counts, pa.list_(pa.int32()))], names=["doc_id", "n", "terms", "counts"])
    return rows


class BestScores:
    """The highest scores of one query so far, ties by the smaller id."""

    def __init__(self, k: int):
        self.k, self.scores, self.ids = k, np.empty(0, np.int64), np.empty(0, np.int64)

    @property
    def threshold(self) -> int:
        """The least score that can still enter."""
        return max(1, int(self.scores[-1])) if len(self.scores) == self.k else 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.append(self.scores, scores[scores > 0]), np.append(self.ids, ids[scores > 0])
        best = np.lexsort((ids, -scores))[:self.k]
        self.scores, self.ids = scores[best], ids[best]


class Searcher:
    """Searches documents, given as term counts, for all queries of a scan."""

    def __init__(self, queries: list[np.ndarray], coordinates: np.ndarray, weights: np.ndarray, texts: int, words: int, k: int):
        self.queries, self.coordinates, self.weights = queries, coordinates, weights
        self.texts, self.words = texts, words
        self.best = [BestScores(k) for _ in queries]
        self.lookups = np.zeros((SKETCH, len(queries)))
        for q, terms in enumerate(queries):
            np.add.at(self.lookups[:, q], coordinates[terms], 1)

    def search(self, ids: np.ndarray, lengths: np.ndarray, sizes: np.ndarray, terms: np.ndarray, counts: np.ndarray) -> None:
        """``terms`` and ``counts`` hold the query terms of all documents in turn, ``sizes`` their number in each."""
        row = np.repeat(np.arange(len(ids)), sizes)
        length_part = 50 + (50 * lengths * self.texts) // self.words
        impacts = self.weights[terms] * ((1_000_000_000 * counts) // (1000 * counts + 20 * length_part[row]))
        sketch = np.zeros((len(ids), SKETCH))
        np.maximum.at(sketch, (row, self.coordinates[terms]), impacts)
        bounds = sketch @ self.lookups  # whole numbers below 2**53, hence exact
        places = row * len(self.weights) + terms  # rising: terms are sorted within a document
        for q, wanted in enumerate(self.queries):
            best, bound = self.best[q], bounds[:, q]
            open_rows = np.flatnonzero(bound >= best.threshold)
            open_rows = open_rows[np.argsort(-bound[open_rows], kind="stable")]
            for start in range(0, len(open_rows), CHUNK):
                chunk = open_rows[start:start + CHUNK]
                chunk = chunk[bound[chunk] >= best.threshold]
                if not len(chunk):
                    break
                places_wanted = chunk[:, None] * len(self.weights) + wanted
                at = np.minimum(np.searchsorted(places, places_wanted), len(places) - 1)
                best.add(np.where(places[at] == places_wanted, impacts[at], 0).sum(axis=1), ids[chunk])


def _search_rows(*settings):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searcher = Searcher(*settings)
        for batch in batches:
            for start in range(0, len(batch), ROWS):
                part = batch.slice(start, ROWS)
                searcher.search(
                    part["doc_id"].fill_null(NO_ID).to_numpy(), part["n"].to_numpy(),
                    part["terms"].value_lengths().to_numpy(), part["terms"].flatten().to_numpy(),
                    part["counts"].flatten().to_numpy().astype(np.int64))
        sizes = [len(best.ids) for best in searcher.best]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)),
             pa.array(np.concatenate([best.ids for best in searcher.best])),
             pa.array(np.concatenate([best.scores for best in searcher.best]))], names=["query", "doc_id", "score"])
    return rows


def _search(docs: DataFrame, queries: dict, item_type: str, k: int) -> DataFrame:
    """Results of queries (id to terms) that fit in one scan."""
    spark = docs.sparkSession
    vocabulary = sorted(set().union(*queries.values()))
    numbers = {term: number for number, term in enumerate(vocabulary)}
    counted = stored(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        _count_rows(numbers), COUNTS), "term-counts")
    texts, words = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = np.zeros(len(vocabulary))
    for term, documents in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[term] = documents
    weights = np.array([math.floor(1000 * math.log((2 * texts + 2) / (2 * df + 1))) for df in holding], np.int64)
    coordinates = np.array([zlib.crc32(term) % SKETCH for term in vocabulary], np.int64)
    wanted = [np.array(sorted(numbers[term] for term in terms), np.int64) for terms in queries.values()]
    found = counted.where("size(terms) > 0").mapInArrow(
        _search_rows(wanted, coordinates, weights, texts, words, k), "query int, doc_id bigint, score bigint")
    names = spark.createDataFrame(list(enumerate(queries)), f"query int, item_id {item_type}")
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).join(
        F.broadcast(names), "query").select("item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score")


def ranked_search(docs: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` documents that score highest for each item: ``item_id``, ``rank``, ``doc_id``, ``score``.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``; other columns are
    ignored.  A term is a run of ASCII letters, digits and other scripts' characters, A-Z
    lower-cased.  Each distinct term of an item adds its rarity times a saturating share of its
    count in the document, discounted by the document's length; all in whole numbers.  Documents
    that hold none of the terms are not returned.  Equal scores rank by smaller doc_id, a null id
    last; repeated documents rank side by side.  Rows that repeat an item_id (null included) are
    one item with all their terms; null and empty texts have none.

    A document keeps its largest term score per hashed coordinate; the sum over an item's
    coordinates is never below its true score.  Every task scores documents in falling order of
    that bound until it drops below the worst of its k results.  Items are searched in blocks of
    about 8 MB of text, each with one scan, so what tasks receive stays bounded.
    """
    terms = items.select("item_id", F.coalesce("text", F.lit("")).alias("text"))
    size = terms.agg(F.sum(F.octet_length("text") + QUERY_OVERHEAD)).first()[0] or 0
    blocks = math.ceil(size / QUERY_BYTES)
    item_type = terms.schema["item_id"].dataType.simpleString()
    results = docs.sparkSession.createDataFrame([], f"item_id {item_type}, rank int, doc_id bigint, score bigint")
    for block in range(blocks):
        queries: dict = {}
        for item_id, text in terms.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect():
            queries.setdefault(item_id, set()).update(term_counts(text))
        queries = {item_id: found for item_id, found in queries.items() if found}
        if queries:
            results = results.unionByName(_search(docs, queries, item_type, k))
    return results


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The 50 stored documents that match each benchmark item best."""
    return ranked_search(
        spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"), k=50)
