"""Per-film rating count, mean and latest time, kept current while ratings arrive.

Structured Streaming job: ratings files are read as a stream and validated like the batch
clean table.  Valid rows are de-duplicated across the whole stream: an exact repeat counts once
however far apart the copies arrive.  Each micro-batch stores the rows it counted, in order of
time, and a later one only reads those of its own time span again.  It appends the new totals of
the films it changed to an upsert log.  Both have one folder per batch, built from the batches
before it, so a replayed batch rewrites only its own folders.  The results table is the newest
row of every film in that log.  Invalid rows, de-duplicated the same way in the session's state
store, go to a quarantine table through Spark's exactly-once file sink.  Checkpoints make both queries resumable, so a
restart neither loses nor double counts rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.joins import sized_broadcast
from quarry.plans.ratings import CLEAN_RATINGS_SQL, STAR_VALUES
from quarry.session import work_dir
from quarry.sources import read_table
from quarry.sources.schemas import RATINGS
from quarry.sources.tables import table_path


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isFile()


SEEN_SCHEMA = "user_id bigint, film_id bigint, rating double, rated_at bigint, batch bigint"
UPDATES_SCHEMA = "film_id bigint, n bigint, rating_sum double, last_rated_at timestamp, batch bigint"


def write_updates(totals: DataFrame, batch_id: int, state: str) -> None:
    """Append one micro-batch's new per-film totals to the upsert log.  A batch replayed
    after a restart recomputes the same rows from the batches before it and replaces only its own
    folder, so the log never double counts."""
    (totals.select("film_id", "n", "rating_sum", "last_rated_at")
     .write.mode("overwrite").parquet(f"{state}/updates/batch={batch_id}"))


def count_batch(batch: DataFrame, batch_id: int, state: str) -> None:
    """Count the valid rows of a micro-batch that no earlier batch has counted."""
    spark, seen = batch.sparkSession, f"{state}/seen"
    new = batch.repartitionByRange("rated_at", "user_id", "film_id", "rating").distinct()
    earlier = _before(spark, seen, SEEN_SCHEMA, batch_id)
    if earlier is not None:
        first, last = batch.agg(F.min("rated_at"), F.max("rated_at")).first()
        counted = earlier.filter(F.col("rated_at").between(first, last)).select(*[F.col(c).alias(f"__{c}") for c in batch.columns])
        new = new.join(counted, [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in batch.columns], "left_anti")
    new.write.mode("overwrite").parquet(f"{seen}/batch={batch_id}")
    totals = spark.read.schema(batch.schema).parquet(f"{seen}/batch={batch_id}").groupBy("film_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("rating_sum"), F.max(F.timestamp_seconds("rated_at")).alias("last_rated_at"))
    known = _current_rows(spark, state, batch_id)
    if known is not None:
        totals = totals.unionByName(known.drop("batch").join(totals.select("film_id"), "film_id", "left_semi")).groupBy("film_id").agg(
            F.sum("n").alias("n"), F.sum("rating_sum").alias("rating_sum"), F.max("last_rated_at").alias("last_rated_at"))
    write_updates(totals, batch_id, state)


def _before(spark: SparkSession, folder: str, schema: str, batch_id: int | None) -> DataFrame | None:
    """Rows of the batches before ``batch_id`` (None: of all) in a folder with one sub-folder per batch."""
    if not _exists(spark, folder):
        return None
    rows = spark.read.schema(schema).parquet(folder)
    return rows if batch_id is None else rows.filter(F.col("batch") < batch_id)


def start_film_rating_stream(spark: SparkSession, source: str, films: DataFrame, state: str,
                             available_now: bool = True, max_files_per_trigger: int | None = None):
    """Start the two streaming queries (quarantine, per-film upserts) over Parquet ratings
    files under ``source``; returns both."""
    reader = spark.readStream.schema(RATINGS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = reader.parquet(source)
    known = films.select("film_id", F.lit(True).alias("__known"))
    checked = raw.join(sized_broadcast(known), "film_id", "left")
    reason = (F.when(F.col("rating").isNull(), "null rating")
              .when(~F.col("rating").isin(*STAR_VALUES), "rating off the half-star scale")
              .when(F.col("rated_at").isNull(), "null rated_at")
              .when(F.col("__known").isNull(), "unknown film_id"))
    checked = checked.withColumn("reason", reason).drop("__known")
    keys = ["user_id", "film_id", "rating", "rated_at"]
    trigger = {"availableNow": True} if available_now else {"processingTime": "10 seconds"}

    bad = checked.filter(F.col("reason").isNotNull()).dropDuplicates(keys)
    quarantine = (bad.writeStream.format("parquet").outputMode("append")
                  .option("path", f"{state}/quarantine")
                  .option("checkpointLocation", f"{state}/checkpoint/quarantine")
                  .trigger(**trigger).start())

    good = checked.filter(F.col("reason").isNull()).select(*keys)
    upserts = (good.writeStream
               .foreachBatch(lambda batch, batch_id: count_batch(batch, batch_id, state))
               .option("checkpointLocation", f"{state}/checkpoint/totals")
               .trigger(**trigger).start())
    return [quarantine, upserts]


def _latest_snapshot(spark: SparkSession, state: str, before: int | None = None) -> int | None:
    """Batch id of the newest finished snapshot (of those ``before`` a batch), if any."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(f"{state}/snapshots")
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(folder):
        return None
    done = [int(st.getPath().getName()[len("upto="):]) for st in fs.listStatus(folder)
            if st.getPath().getName().startswith("upto=")
            and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS"))]
    return max((upto for upto in done if before is None or upto < before), default=None)


def _current_rows(spark: SparkSession, state: str, before: int | None = None) -> DataFrame | None:
    """Newest (n, rating_sum, last_rated_at) per film, as of the batch ``before`` if given: the newest
    snapshot plus the upsert log's later batches, whose older folders are pruned by the batch filter."""
    upto = _latest_snapshot(spark, state, before)
    parts = []
    if upto is not None:
        parts.append(spark.read.schema(UPDATES_SCHEMA).parquet(f"{state}/snapshots/upto={upto}")
                     .withColumn("batch", F.lit(upto).cast("bigint")))
    log = _before(spark, f"{state}/updates", UPDATES_SCHEMA, before)
    if log is not None:
        parts.append(log if upto is None else log.filter(F.col("batch") > upto))
    if not parts:
        return None
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    latest = rows.groupBy("film_id").agg(
        F.max_by(F.struct("n", "rating_sum", "last_rated_at", "batch"), F.col("batch")).alias("r"))
    return latest.select("film_id", "r.n", "r.rating_sum", "r.last_rated_at", "r.batch")


def film_rating_results(spark: SparkSession, state: str) -> DataFrame:
    """The results table: the newest upserted row of every film."""
    rows = _current_rows(spark, state)
    if rows is None:
        return spark.createDataFrame([], "film_id bigint, n bigint, mean_rating double, last_rated_at timestamp")
    return rows.select("film_id", "n", (F.col("rating_sum") / F.col("n")).alias("mean_rating"), "last_rated_at")


def snapshot_film_results(spark: SparkSession, state: str) -> int | None:
    """Write the current per-film rows as a snapshot labelled with the newest batch id they
    include, so later reads skip the log folders up to it.  Nothing is deleted.  Returns
    the label, or None when there is nothing to snapshot."""
    rows = _current_rows(spark, state)
    if rows is None:
        return None
    rows = rows.persist()
    upto = rows.agg(F.max("batch")).first()[0]
    if upto is not None and upto != _latest_snapshot(spark, state):
        rows.drop("batch").write.parquet(f"{state}/snapshots/upto={upto}")
    rows.unpersist()
    return upto


def film_rating_stream(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Run the stream over every ratings file under ``root`` to completion and return the
    per-film table.  ``state`` holds checkpoint, results and quarantine (default: a fresh
    folder under the session's checkpoint folder)."""
    state = state or work_dir(spark, "film_rating_stream")
    films = read_table(spark, root, "films")
    # The stream source lists a folder or a glob: a table stored as one file is matched by
    # a glob of its own name, a table stored as a folder is listed as it is.
    source = table_path(root, "ratings")
    if _is_file(spark, source):
        source = source[:-1] + "[" + source[-1] + "]"
    for query in start_film_rating_stream(spark, source, films, state):
        query.awaitTermination()
        if query.exception():
            raise RuntimeError(str(query.exception()))
    return film_rating_results(spark, state)


# Reference SQL (DuckDB): the final table equals this batch aggregate of the clean ratings.
FILM_RATING_STREAM_SQL = f"""
SELECT film_id, count(*) AS n, avg(rating) AS mean_rating, max(rated_at) AS last_rated_at
FROM ({CLEAN_RATINGS_SQL}) GROUP BY film_id
"""
