"""Language identification by a byte convolutional network, trained in NumPy on labelled text."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.texts import held_out

WINDOW = 256  # bytes; the last window of a text is filled up with zeros
WIDTHS = (2, 3, 4)
FILTERS = 16
UNKNOWN = "und"


@dataclass
class LanguageModel:
    """Filters over one-hot bytes, the largest response of each in a window, then a softmax."""

    languages: list[str]
    filters: list[np.ndarray]  # per width: (width, 256, FILTERS)
    bias: np.ndarray
    output: np.ndarray  # (all filters, languages)
    offset: np.ndarray

    def responses(self, windows: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Pooled responses, and the position each came from."""
        pooled, places = [], []
        for table in self.filters:
            span = windows.shape[1] - len(table) + 1
            total = table[0][windows[:, :span]]
            for k in range(1, len(table)):
                total += table[k][windows[:, k:k + span]]
            places.append(total.argmax(axis=1))
            pooled.append(np.take_along_axis(total, places[-1][:, None, :], axis=1)[:, 0])
        return np.maximum(np.concatenate(pooled, axis=1) + self.bias, 0), places

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        parts = [_softmax(self.responses(windows[k:k + 256])[0] @ self.output + self.offset) for k in range(0, len(windows), 256)]
        return np.concatenate(parts) if parts else np.zeros((0, len(self.languages)), dtype=np.float32)


def _softmax(logits: np.ndarray) -> np.ndarray:
    powers = np.exp(logits - logits.max(axis=1, keepdims=True))
    return powers / powers.sum(axis=1, keepdims=True)


def windows_of(text: bytes) -> np.ndarray:
    """All consecutive windows of a text, one row each."""
    count = max(1, -(-len(text) // WINDOW))
    return np.frombuffer(text.ljust(count * WINDOW, b"\0"), dtype=np.uint8).reshape(count, WINDOW)


def fit_language(windows: np.ndarray, labels: np.ndarray, languages: list[str], epochs: int = 8, seed: int = 1) -> LanguageModel:
    """Train on byte windows with Adam; ``labels`` are positions in ``languages``."""
    rng = np.random.default_rng(seed)
    model = LanguageModel(
        languages, [rng.normal(0, 0.1, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS],
        np.zeros(FILTERS * len(WIDTHS), np.float32),
        rng.normal(0, 0.1, (FILTERS * len(WIDTHS), len(languages))).astype(np.float32), np.zeros(len(languages), np.float32))
    values = [*model.filters, model.bias, model.output, model.offset]
    moments = [(np.zeros_like(v), np.zeros_like(v)) for v in values]
    step, column = 0, np.arange(FILTERS)
    for _ in range(epochs):
        order = rng.permutation(len(windows))
        for at in range(0, len(order), 64):
            batch, truth = windows[order[at:at + 64]], labels[order[at:at + 64]]
            pooled, places = model.responses(batch)
            error = _softmax(pooled @ model.output + model.offset)
            error[np.arange(len(batch)), truth] -= 1
            error /= len(batch)
            back = (error @ model.output.T) * (pooled > 0)
            gradients = []
            for k, (table, place) in enumerate(zip(model.filters, places)):
                gradient = np.zeros_like(table)
                for shift in range(len(table)):
                    seen = np.take_along_axis(batch, place + shift, axis=1)
                    np.add.at(gradient[shift], (seen, column), back[:, k * FILTERS:(k + 1) * FILTERS])
                gradients.append(gradient)
            gradients += [back.sum(axis=0), pooled.T @ error, error.sum(axis=0)]
            step += 1
            for value, gradient, (first, second) in zip(values, gradients, moments):
                first += 0.1 * (gradient - first)
                second += 0.001 * (gradient ** 2 - second)
                value -= 0.005 * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    return model


def learned_language(docs: DataFrame, max_rows: int = 4_000, windows_each: int = 4) -> LanguageModel | None:
    """Fit on about ``max_rows`` documents with a ``lang``, as many of each language where there
    are enough, and at most ``windows_each`` evenly spaced windows of each.

    Rows are drawn by the hash of their id, never from the held-out fold.  None without such rows.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~held_out())
    sizes = {r.lang: r["count"] for r in known.groupBy("lang").count().collect()}
    if not sizes:
        return None
    share = F.lit(0.0)
    for language, size in sizes.items():
        share = F.when(F.col("lang") == language, min(1.0, max_rows / len(sizes) / size)).otherwise(share)

    @F.pandas_udf("binary")
    def spaced(texts: pd.Series) -> pd.Series:
        def some(text: bytes) -> bytes:
            whole = windows_of(text)
            return whole[np.unique(np.linspace(0, len(whole) - 1, windows_each).astype(int))].tobytes()
        return texts.map(some)

    sample = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000).select(
        "lang", spaced(F.col("text").cast("binary")).alias("windows")).toPandas().sort_values(["lang", "windows"])
    languages = sorted(sizes)
    windows = np.frombuffer(b"".join(sample["windows"]), dtype=np.uint8).reshape(-1, WINDOW)
    labels = np.repeat(sample["lang"].map(languages.index).to_numpy(dtype=np.int64), sample["windows"].map(len) // WINDOW)
    return fit_language(windows, labels, languages)


def predicted_language(text: str, model: LanguageModel | None) -> Column:
    """Struct of ``lang_pred`` and ``score``, the mean probability over all windows of the text.
    A text that is null or has no letter is ``und`` with score 0, as is every text without a model."""
    @F.pandas_udf("lang_pred string, score double")
    def predictions(texts: pd.Series) -> pd.DataFrame:
        result = pd.DataFrame({"lang_pred": UNKNOWN, "score": 0.0}, index=texts.index)
        lettered = texts[texts.map(lambda t: any(map(str.isalpha, t or "")))] if model else texts[:0]
        for start in range(0, len(lettered), 256):
            part = lettered.iloc[start:start + 256]
            each = [model.probabilities(windows_of(t.encode())).mean(axis=0) for t in part]
            best = [int(p.argmax()) for p in each]
            result.loc[part.index, "lang_pred"] = [model.languages[b] for b in best]
            result.loc[part.index, "score"] = [min(1.0, float(p[b])) for p, b in zip(each, best)]
        return result

    return predictions(F.col(text))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every stored document; the held-out fifth was not learned from."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return docs.select("doc_id", held_out().alias("held_out"), predicted_language("text", learned_language(docs)).alias("p")).select(
        "doc_id", "held_out", "p.lang_pred", "p.score")
