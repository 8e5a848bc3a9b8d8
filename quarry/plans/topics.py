"""Topic classification of encoded news wires: vocabulary capping, multi-hot features,
label profile, a seeded split, the network and its test metrics."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.network import save_network, score_network, train_network
from quarry.operators.splits import exact_hash_draw
from quarry.session import materialize, work_dir
from quarry.sources import read_table, write_table
from quarry.sources.sinks import publish

NUM_WORDS = 1000
OOV_ID = 2
SPLIT_SEED = 1337
TEST_FRACTION = 0.2


START_ID = 1
RANK_OFFSET = 3


def top_words(docs: DataFrame, tokens_col: str, num_words: int) -> DataFrame:
    """The vocabulary: the most frequent words (ties by the word) with count and id.  Ranks start
    at 1, so ids run from 4; only those below ``num_words`` are listed."""
    counts = docs.select(F.explode(tokens_col).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    falling = [F.col("n").desc(), F.col("word")]
    top = counts.orderBy(*falling).limit(max(num_words - RANK_OFFSET - 1, 0))
    return top.withColumn("id", F.row_number().over(Window.orderBy(*falling)) + RANK_OFFSET)


def encode_top_words(docs: DataFrame, tokens_col: str = "tokens", num_words: int = NUM_WORDS,
                     id_col: str = "doc_id") -> DataFrame:
    """Raw token lists to word ids: words ranked by corpus frequency (ties by the word) get
    ``rank + 3``; ids at or above ``num_words`` become the out-of-vocabulary id 2; every
    sequence starts with 1.  Returns (``id_col``, word_ids).

    Word counts are partial aggregates, the top ``num_words - 4`` words come from a
    distributed top-k, and only that bounded vocabulary is broadcast back to the tokens."""
    tokens = docs.select(id_col, F.posexplode(tokens_col).alias("pos", "word"))
    vocab = top_words(docs, tokens_col, num_words)
    ids = tokens.join(F.broadcast(vocab.select("word", "id")), "word", "left").select(
        id_col, "pos", F.coalesce("id", F.lit(OOV_ID)).alias("wid"))
    seqs = ids.groupBy(id_col).agg(F.array_sort(F.collect_list(F.struct("pos", "wid"))).alias("s"))
    encoded = seqs.select(id_col, F.concat(F.array(F.lit(START_ID)),
                                           F.transform("s", lambda x: x["wid"])).alias("word_ids"))
    empty = docs.join(encoded, id_col, "left_anti").select(id_col, F.array(F.lit(START_ID)).alias("word_ids"))
    return encoded.unionByName(empty)


def topic_vocabulary_encode(spark: SparkSession, root: str, num_words: int = NUM_WORDS) -> DataFrame:
    d = read_table(spark, root, "topic_docs")
    capped = F.transform("word_ids", lambda w: F.when(w >= num_words, F.lit(OOV_ID)).otherwise(w))
    n_oov = F.size(F.filter("word_ids", lambda w: w >= num_words))
    return d.select("doc_id", capped.alias("word_ids"), n_oov.cast("int").alias("n_oov"), "label")


def topic_multi_hot(spark: SparkSession, root: str, num_words: int = NUM_WORDS) -> DataFrame:
    enc = topic_vocabulary_encode(spark, root, num_words)
    present = F.array_sort(F.array_distinct("word_ids"))
    return enc.select("doc_id", present.alias("present"), F.size(present).cast("int").alias("n_present"), "label")


def topic_label_counts(spark: SparkSession, root: str) -> DataFrame:
    d = read_table(spark, root, "topic_docs")
    counts = d.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    everything = Window.partitionBy()
    return counts.select("label", "n", (F.col("n") / F.sum("n").over(everything)).alias("share"),
                         (F.max("label").over(everything) + 1).cast("int").alias("width"))


def topic_keywords(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` words that best set each topic apart, to tell what the numbered topics are about.

    ``score`` is the chi-squared statistic of documents with or without the topic and with or without
    the word; only words more frequent inside the topic than outside qualify.  Scores are compared at
    6 decimals, ties go to the smaller word_id.  Documents without a label count as outside."""
    docs = read_table(spark, root, "topic_docs").select("label", "word_ids")
    words = docs.select("label", F.explode(F.array_distinct("word_ids")).alias("word_id")).where(F.col("word_id") > RANK_OFFSET)
    counts = materialize(words.groupBy("label", "word_id").agg(F.count(F.lit(1)).alias("n_docs")))
    sizes = docs.groupBy("label").agg(F.count(F.lit(1)).alias("inside"))
    everything = docs.count()
    table = counts.join(F.broadcast(sizes), "label").join(
        counts.groupBy("word_id").agg(F.sum("n_docs").alias("holding")), "word_id")
    n, inside, holding = F.col("n_docs"), F.col("inside"), F.col("holding")
    outside = F.lit(everything) - inside
    apart = (n * outside - (holding - n) * inside).cast("double")
    margins = inside.cast("double") * outside * holding * (F.lit(everything) - holding)
    scored = table.where((outside > 0) & (apart > 0)).withColumn("score", apart * apart * everything / margins)
    best = Window.partitionBy("label").orderBy(F.round("score", 6).desc(), "word_id")
    return scored.withColumn("position", F.row_number().over(best)).where(F.col("position") <= k).select(
        "label", "position", "word_id", "n_docs", "score")


def topic_one_hot(spark: SparkSession, root: str) -> DataFrame:
    """Label of each document as a vector with a 1 at its position, as wide as the largest label."""
    d = read_table(spark, root, "topic_docs").select("doc_id", "label")
    width = (d.agg(F.max("label")).first()[0] or 0) + 1
    one_hot = F.transform(F.sequence(F.lit(0), F.lit(width - 1)), lambda k: (k == F.col("label")).cast("int"))
    return d.withColumn("one_hot", one_hot)


def document_word_ids(spark: SparkSession, root: str, num_words: int = NUM_WORDS, out: str | None = None) -> DataFrame:
    """Raw document text as frequency-ranked word ids.  Words are runs of letters, combining marks
    and decimal digits, lower-cased.  The vocabulary (word, n, id) is written under ``out``."""
    words = F.regexp_extract_all(F.lower(F.coalesce("text", F.lit(""))), F.lit(r"[\p{L}\p{M}\p{Nd}]+"), F.lit(0))
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", words.alias("tokens"))
    vocabulary = publish(top_words(docs, "tokens", num_words), f"{out or work_dir(spark, 'word-ids')}/vocabulary")
    ids = {r["word"]: r["id"] for r in vocabulary.collect()}  # fewer than num_words rows
    known = spark.sparkContext.broadcast(ids)

    @F.pandas_udf("array<int>")
    def encoded(tokens: pd.Series) -> pd.Series:
        return tokens.map(lambda ws: [START_ID, *(known.value.get(w, OOV_ID) for w in ws)])

    coded = docs.select("doc_id", encoded("tokens").alias("word_ids"))
    return coded.withColumn("n_oov", F.size(F.filter("word_ids", lambda w: w == OOV_ID)))


def topic_split(spark: SparkSession, root: str) -> DataFrame:
    d = read_table(spark, root, "topic_docs").select("doc_id", "label")
    drawn = exact_hash_draw(d, TEST_FRACTION, ["doc_id"], SPLIT_SEED, out_col="in_test")
    return drawn.select("doc_id", "label", "in_test")


def _features(spark: SparkSession, root: str) -> DataFrame:
    feats = topic_multi_hot(spark, root)
    split = topic_split(spark, root).select("doc_id", "in_test")
    return materialize(feats.join(split, "doc_id"))


def topic_classification(spark: SparkSession, root: str, out: str | None = None,
                         epochs: int = 5, hidden: int = 512) -> DataFrame:
    """Train on the training split, save the model and test metrics under ``out`` (default:
    a fresh folder under the session's checkpoint folder), return test predictions."""
    data = _features(spark, root)
    width = int(read_table(spark, root, "topic_docs").agg(F.max("label")).first()[0]) + 1
    net = train_network(data.filter(~F.col("in_test")), NUM_WORDS, width, hidden=hidden, epochs=epochs)
    out = out or work_dir(spark, "topic_model")
    save_network(spark, net, f"{out}/model")
    pred = materialize(score_network(net, data.filter(F.col("in_test")), NUM_WORDS))
    write_table(metrics_of(pred), f"{out}/metrics")
    return pred


def metrics_of(pred: DataFrame) -> DataFrame:
    """One row: n, mean cross-entropy (probabilities floored at 1e-7) and accuracy."""
    return pred.agg(F.count(F.lit(1)).alias("n"),
                    F.avg(-F.log(F.greatest(F.col("p_label"), F.lit(1e-7)))).alias("loss"),
                    F.avg((F.col("predicted") == F.col("label")).cast("double")).alias("accuracy"))


def topic_metrics(spark: SparkSession, root: str) -> DataFrame:
    return metrics_of(topic_classification(spark, root))


# ---------------------------------------------------------------- reference SQL (DuckDB)

TOPIC_VOCABULARY_ENCODE_SQL = """
SELECT doc_id, list_transform(word_ids, lambda w: CASE WHEN w >= 1000 THEN 2 ELSE w END) AS word_ids,
       CAST(len(list_filter(word_ids, lambda w: w >= 1000)) AS INTEGER) AS n_oov, label
FROM topic_docs
"""

TOPIC_MULTI_HOT_SQL = f"""
SELECT doc_id, list_sort(list_distinct(word_ids)) AS present, CAST(len(list_distinct(word_ids)) AS INTEGER) AS n_present,
       label
FROM ({TOPIC_VOCABULARY_ENCODE_SQL})
"""

TOPIC_LABEL_COUNTS_SQL = """
SELECT label, count(*) AS n, count(*) / sum(count(*)) OVER () AS share, CAST(max(label) OVER () + 1 AS INTEGER) AS width
FROM topic_docs GROUP BY label
"""

TOPIC_ONE_HOT_SQL = """
SELECT doc_id, label, list_transform(range(0, (SELECT max(label) + 1 FROM topic_docs)), lambda k: CAST(k = label AS INTEGER)) AS one_hot
FROM topic_docs
"""

TOPIC_KEYWORDS_SQL = """
WITH w AS (SELECT label, unnest(list_distinct(word_ids)) AS word_id FROM topic_docs),
c AS (SELECT label, word_id, count(*) AS a FROM w WHERE word_id >= 4 GROUP BY ALL),
t AS (SELECT c.label, word_id, a, (SELECT count(*) FROM topic_docs d WHERE d.label = c.label) - a AS b,
             sum(a) OVER (PARTITION BY word_id) - a AS c, (SELECT count(*) FROM topic_docs) AS n FROM c),
f AS (SELECT *, n - a - b - c AS d FROM t WHERE label IS NOT NULL),
s AS (SELECT label, word_id, a AS n_docs, CAST(n AS DOUBLE) * pow(CAST(a * d - b * c AS DOUBLE), 2)
             / (CAST(a + b AS DOUBLE) * (c + d) * (a + c) * (b + d)) AS score
      FROM f WHERE c + d > 0 AND a / (a + b) > c / (c + d))
SELECT label, CAST(row_number() OVER (PARTITION BY label ORDER BY round(score, 6) DESC, word_id) AS INTEGER) AS position,
       word_id, n_docs, score
FROM s QUALIFY position <= 20
"""
