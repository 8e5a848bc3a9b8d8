"""Secret scan: credentials with a recognisable form, and weak candidates that count only where
their complementary parts stand close together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.llm.storage import stored

# Certain kinds, in report order: pattern, the group that holds the value, its least length.
CERTAIN = {
    "assign": (r"(?i)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
# Parts that prove nothing alone: account names, long mixed strings and service addresses.
WEAK = {
    "identifier": (r"(?i)(?:client|account|access|user)_?(?:id|name|key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9@._-]+)", 1, 4),
    "key": (r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[a-z0-9+/_=-]*[A-Z])[A-Za-z0-9+/_=-]{32,}", 0, 32),
    "endpoint": (r"[a-z][a-z0-9+.-]{1,15}://[^\s\"'<>]+", 0, 8),
}
IDENTIFIERS = ("access", "identifier")
ORDER = [*CERTAIN, *WEAK]


def _matches(kind: str, pattern: str, group: int) -> Column:
    """Leftmost non-overlapping matches: kind, characters since the last one, length, value length."""
    text = F.col("text")
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    lengths = F.zip_with(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), values,
                         lambda m, v: F.struct(F.length(m).alias("chars"), F.length(v).alias("value_chars")))
    gaps = F.zip_with(F.split(text, pattern, -1), lengths, lambda gap, m: F.struct(
        F.lit(ORDER.index(kind)).alias("kind"), F.length(gap).alias("gap"), m.chars.alias("chars"), m.value_chars.alias("value_chars")))
    return F.when(text.rlike(pattern), F.filter(gaps, lambda g: g.chars.isNotNull()))


def secret_spans(docs: DataFrame, scope: int = 400) -> DataFrame:
    """Secrets in ``docs`` (``doc_id``, ``text``; other columns are ignored), whole texts.

    Returns one row per input row: ``doc_id`` and ``spans``, an array of (start, kind, end) in
    code points, sorted by start and then kind.  Certain kinds (assignments, access keys, long hex
    runs) always count.  A long mixed string counts as a ``key`` only with an access key or account
    name within ``scope`` characters; that name, and an endpoint as near to the name, then count
    too.  Null, empty and clean texts have no spans; repeated rows and null ids keep their rows.
    """
    certain = [F.coalesce(_matches(kind, pattern, group), F.array()) for kind, (pattern, group, _) in CERTAIN.items()]
    named = F.col("text").rlike(CERTAIN["access"][0]) | F.col("text").rlike(WEAK["identifier"][0])
    weak = [F.when(named, F.coalesce(_matches(kind, pattern, group), F.array())).otherwise(F.array())
            for kind, (pattern, group, _) in WEAK.items()]
    found = stored(docs.select("doc_id", F.monotonically_increasing_id().alias("row"), F.concat(*certain, *weak).alias("matches")),
                   "secret-matches")

    so_far = Window.partitionBy("row", "kind").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    least = F.element_at(F.array(*[F.lit(size) for _, _, size in (*CERTAIN.values(), *WEAK.values())]), F.col("kind") + 1)
    spans = stored(
        found.select("row", F.posexplode("matches").alias("pos", "m")).select("row", "pos", "m.*")
        .withColumn("end", F.sum(F.col("gap") + F.col("chars")).over(so_far))
        .where(F.col("value_chars") >= least)
        .select("row", "kind", (F.col("end") - F.col("chars")).alias("start"), "end"), "secret-spans")
    counted = spans.where(F.col("kind") < len(CERTAIN)).unionByName(_linked(spans, scope)).distinct()
    names = F.array(*map(F.lit, ORDER))
    per_row = counted.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "kind", "end"))).alias("spans"))
    none = F.array().cast("array<struct<start:bigint,kind:string,end:bigint>>")
    return found.select("doc_id", "row").join(per_row, "row", "left").select("doc_id", F.coalesce(
        F.transform("spans", lambda s: F.struct(
            s.start.alias("start"), F.element_at(names, s.kind + 1).alias("kind"), s.end.alias("end"))), none).alias("spans"))


def _linked(spans: DataFrame, scope: int) -> DataFrame:
    """Weak spans with their complement in reach.  Both sides are joined on cells as wide as the
    scope, each of which can hold only a few spans, so dense documents give no pair explosion."""
    wide = [ORDER.index(k) for k in IDENTIFIERS]
    cell = F.floor(F.col("start") / scope)
    names = spans.where(F.col("kind").isin(wide)).select(
        "row", F.struct("kind", "start", "end").alias("name"), F.explode(F.array(cell - 1, cell, cell + 1)).alias("cell"))
    near = F.abs(F.col("start") - F.col("name.start")) <= scope

    def beside(names: DataFrame, kind: str) -> DataFrame:
        parts = spans.where(F.col("kind") == ORDER.index(kind)).withColumn("cell", cell)
        apart = (F.col("end") <= F.col("name.start")) | (F.col("start") >= F.col("name.end"))
        return parts.join(names, ["row", "cell"]).where(near & apart)

    pairs = beside(names, "key")
    used = pairs.select("row", "name").distinct()
    endpoints = beside(names.join(used, ["row", "name"], "left_semi"), "endpoint")
    return (pairs.select("row", "kind", "start", "end").unionByName(used.select("row", "name.*"))
            .unionByName(endpoints.select("row", "kind", "start", "end")))


def without_secrets(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret of their texts replaced by ``mark``; overlapping secrets share one.
    Columns and rows stay as they are; rows that share a doc_id must share their text's secrets,
    so each text is matched by its hash as well."""
    found = secret_spans(docs.select(F.struct("doc_id", F.xxhash64("text")).alias("doc_id"), "text")).where(F.size("spans") > 0)
    found = stored(found.select(F.col("doc_id").alias("_key"), F.col("spans").alias("_spans")).dropDuplicates(["_key"]), "texts-with-secrets")
    same = F.struct("doc_id", F.xxhash64("text")).eqNullSafe(F.col("_key"))
    start = F.struct(F.lit("").alias("text"), F.lit(0).cast("bigint").alias("until"))
    masked = F.aggregate("_spans", start, lambda done, s: F.when(s.end <= done.until, done).otherwise(F.struct(
        F.concat(done.text, F.when(s.start < done.until, F.lit("")).otherwise(F.concat(
            F.substring(F.col("text"), (done.until + 1).cast("int"), (s.start - done.until).cast("int")), F.lit(mark)))).alias("text"),
        s.end.alias("until"))), lambda done: F.concat(done.text, F.substring(F.col("text"), (done.until + 1).cast("int"), F.length("text"))))
    return docs.join(found, same, "left").withColumn(
        "text", F.when(F.col("_spans").isNull(), F.col("text")).otherwise(masked)).select(*docs.columns)


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Counts and positions of secrets per stored document."""
    found = secret_spans(spark.read.parquet(f"{root}/documents.parquet"))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("bigint").alias(f"n_{kind}")

    certain = F.filter("spans", lambda s: s.kind.isin(*CERTAIN))
    return found.select(
        "doc_id", *[count(kind) for kind in CERTAIN],
        F.sha2(joined(certain), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))
