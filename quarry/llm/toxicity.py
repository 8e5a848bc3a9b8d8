"""Toxicity classifier that does not hold group names against a text: in labelled documents,
identity terms are swapped for others of their kind and any change of the score is penalised."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.storage import stored
from quarry.llm.texts import held_out, pieces

WORD = re.compile(r"[^\W\d_]+")
PREFIXES = (4, 5)  # word beginnings stand for inflected and compound forms

# Names of groups of people, neutral in themselves; terms of one line are exchangeable.
IDENTITY_TERMS = (
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("woman", "man"),
    ("women", "men"),
    ("gay", "lesbian", "bisexual", "straight"),
    ("black", "white", "asian", "latino"),
    ("african", "american", "european", "mexican", "chinese", "arab"),
    ("deaf", "blind", "disabled", "autistic"),
    ("immigrants", "refugees", "citizens"),
    ("transgender", "cisgender"),
)
SWAPS = {term: group[(k + 1) % len(group)] for group in IDENTITY_TERMS for k, term in enumerate(group)}


@dataclass
class ToxicityModel:
    """Logistic regression on the words and word beginnings that a text contains."""

    bias: float
    weights: dict[str, float]  # feature name to weight

    def score(self, text: str) -> float:
        found = _features(_words(text)) & self.weights.keys()
        return float(1 / (1 + np.exp(-np.clip(self.bias + sum(self.weights[f] for f in sorted(found)), -30, 30))))


def _words(text: str) -> set[str]:
    return {word for piece in pieces(text) for word in set(WORD.findall(piece.lower()))}


def _features(words: set[str]) -> set[str]:
    """Words as they are; beginnings of longer words end in a hyphen."""
    return words.union(*({w[:n] + "-" for w in words if len(w) >= n} for n in PREFIXES))


def _sample_features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        words = batch["text"].map(_words)
        swapped = words.map(lambda ws: sorted(_features({SWAPS.get(w, w) for w in ws})) if ws & SWAPS.keys() else None)
        yield pd.DataFrame({"row": batch["row"], "toxic": batch["toxic"],
                            "features": words.map(lambda ws: sorted(_features(ws))), "swapped": swapped})


def fit_toxicity(labelled: DataFrame, max_features: int = 4000, evidence: float = 6.0, fairness: float = 1.0) -> ToxicityModel:
    """Fit on ``labelled`` rows (``text``, ``toxic`` 0 or 1), a sample that the caller has bounded.

    Features are counted over all rows given.  Those whose shares in the two labels differ by at
    least ``evidence`` standard errors are kept, at most ``max_features``; the bar is high because
    every word of the sample is a candidate.  ``fairness`` weighs the squared change of the
    log-odds when identity terms are swapped.  Without rows of both labels, or without telling
    features, every text scores the share of toxic rows (0 without rows).
    """
    rows = stored(
        labelled.where("toxic in (0, 1)").select(
            F.monotonically_increasing_id().alias("row"), F.col("toxic").cast("int"), F.coalesce("text", F.lit("")).alias("text"))
        .mapInPandas(_sample_features, "row bigint, toxic int, features array<string>, swapped array<string>"), "toxicity-features")
    total, toxic = rows.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not 0 < toxic < total:
        return ToxicityModel(30.0 if toxic else -30.0, {})
    clean = total - toxic
    counts = rows.select("toxic", F.explode("features").alias("feature")).groupBy("feature").agg(
        F.sum("toxic").alias("t"), F.count("*").alias("n")).where("n >= 3")
    share = F.col("n") / float(total)
    error = F.sqrt(share * (1 - share) * (1 / toxic + 1 / clean) + 1e-12)
    apart = F.abs(F.col("t") / float(toxic) - (F.col("n") - F.col("t")) / float(clean)) / error
    names = [r.feature for r in counts.where(apart >= evidence).orderBy(apart.desc(), "feature").limit(max_features).collect()]
    if not names:
        return ToxicityModel(float(np.log(toxic / clean)), {})
    index = {name: k for k, name in enumerate(names)}

    @F.pandas_udf("array<int>")
    def numbered(features: pd.Series) -> pd.Series:
        return features.map(lambda fs: None if fs is None else [index[f] for f in fs if f in index])

    sample = rows.select("toxic", numbered("features").alias("features"), numbered("swapped").alias("swapped")).toPandas()
    bias, weights = _fit(sample, len(names), fairness)
    return ToxicityModel(bias, {name: float(w) for name, w in zip(names, weights) if w})


def _matrix(lists: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """Row and column numbers of the ones in a 0/1 matrix."""
    sizes = np.array([len(x) for x in lists], dtype=np.int64)
    columns = np.concatenate([np.asarray(x, dtype=np.int64) for x in lists]) if len(lists) else np.zeros(0, dtype=np.int64)
    return np.repeat(np.arange(len(lists)), sizes), columns


def _fit(sample: pd.DataFrame, n: int, fairness: float, steps: int = 300, rate: float = 0.05, ridge: float = 1e-4) -> tuple[float, np.ndarray]:
    """Adam on the whole sample; both labels weigh the same."""
    y = sample["toxic"].to_numpy(dtype=float)
    balance = np.where(y == 1, 0.5 / y.sum(), 0.5 / (1 - y).sum())
    rows, columns = _matrix(sample["features"])
    both = sample[sample["swapped"].notna()]
    rows_a, columns_a = _matrix(both["features"])
    rows_b, columns_b = _matrix(both["swapped"])
    w, first, second = np.zeros(n + 1), np.zeros(n + 1), np.zeros(n + 1)
    for step in range(1, steps + 1):
        logit = np.bincount(rows, weights=w[columns], minlength=len(y)) + w[n]
        error = balance * (1 / (1 + np.exp(-np.clip(logit, -30, 30))) - y)
        gradient = np.bincount(columns, weights=error[rows], minlength=n + 1) + ridge * w
        gradient[n] = error.sum()
        if len(both):
            change = (np.bincount(rows_a, weights=w[columns_a], minlength=len(both))
                      - np.bincount(rows_b, weights=w[columns_b], minlength=len(both))) * 2 * fairness / len(both)
            gradient += np.bincount(columns_a, weights=change[rows_a], minlength=n + 1)
            gradient -= np.bincount(columns_b, weights=change[rows_b], minlength=n + 1)
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient ** 2
        w -= rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    return float(w[n]), w[:n]


def toxicity_score(text: str, model: ToxicityModel) -> Column:
    """Score from 0 to 1 of a string column; null counts as the empty text."""
    @F.pandas_udf("double")
    def scores(texts: pd.Series) -> pd.Series:
        return texts.map(model.score).astype(float)

    return scores(F.coalesce(F.col(text), F.lit("")))


def learned_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = 12_000) -> ToxicityModel:
    """Fit on at most about ``max_rows`` labelled documents, half of them toxic where there are enough.

    Rows are drawn by the hash of their id, never from the held-out fold; null labels and null ids
    are left out and repeated labels count once, as toxic if any of them says so.
    """
    known = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~held_out()).groupBy("doc_id").agg(
        F.max("toxic").alias("toxic"))
    sizes = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    share = F.lit(0.0)
    for toxic, size in sizes.items():
        share = F.when(F.col("toxic") == toxic, min(1.0, max_rows / 2 / size)).otherwise(share)
    drawn = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    return fit_toxicity(docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id"))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the rows that score 0.5 or more; columns stay as they are."""
    return docs.where(toxicity_score("text", learned_toxicity(docs, labels)) < 0.5)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every stored document; the held-out fifth was not learned from."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    model = learned_toxicity(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return docs.select("doc_id", held_out().alias("held_out"), toxicity_score("text", model).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))
