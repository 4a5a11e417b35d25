"""Streaming upkeep of the rating tables.

Ratings land as Parquet files in a folder, in any order, and are read with ``readStream``.
Exact repeats are found among the stored rows and not by a watermark, so a rating counts
however late it comes and whichever micro-batch takes its file. Every query keeps its
progress in its checkpoint folder, so a stopped query resumes where it left off, and each
sink is idempotent per micro-batch, so a retried batch writes nothing twice.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    DateType, DoubleType, LongType, StringType, StructField, StructType, TimestampType,
)

from reelwise.functions.ratings import half_star, utc_day
from reelwise.operators.cleaning import RATING_COLUMNS, with_reason
from reelwise.sources.keyed import create_keyed_table, replace_rows, store_batch, table_rows, touched_rows
from reelwise.sources.sinks import stored_buckets

RATINGS_SCHEMA = StructType([
    StructField("user_id", LongType()),
    StructField("item_id", LongType()),
    StructField("rating", DoubleType()),
    StructField("rated_at", TimestampType()),
    StructField("received_at", TimestampType()),
])

# Files that one micro-batch may take.
FILES_PER_BATCH = 1000
# Hash buckets of a summary table. A micro-batch rewrites the buckets its changed
# keys fall in, so size buckets to a few hundred MB on a large table.
KEY_BUCKETS = 16
VALID = "valid"
INGESTED_SCHEMA = StructType(list(RATINGS_SCHEMA.fields) + [
    StructField("batch_id", LongType()), StructField("status", StringType())])

ITEM_STATS_SCHEMA = StructType([
    StructField("item_id", LongType()), StructField("n_ratings", LongType()),
    StructField("mean_rating", DoubleType()),
])
ITEM_TOTALS_SCHEMA = StructType([
    *ITEM_STATS_SCHEMA, StructField("total", DoubleType()), StructField("batch_id", LongType()),
    StructField("n_ratings_before", LongType()), StructField("total_before", DoubleType()),
])
DAILY_SCHEMA = StructType([
    StructField("day", DateType()), StructField("n_ratings", LongType()),
    StructField("n_users", LongType()), StructField("mean_rating", DoubleType()),
])
USER_ACTIVITY_SCHEMA = StructType([
    StructField("user_id", LongType()), StructField("n_ratings", LongType()),
    StructField("n_items", LongType()), StructField("first_rated_at", TimestampType()),
    StructField("last_rated_at", TimestampType()),
])


def arriving_ratings(spark: SparkSession, source_dir: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Parquet files matching ``source_dir`` (a folder, or a glob such as
    ``landing/*`` over arrival folders) as a stream, oldest files first and a
    bounded number of files per micro-batch."""
    return (spark.readStream.schema(RATINGS_SCHEMA)
            .option("maxFilesPerTrigger", files_per_batch).parquet(source_dir))


def valid_arrivals(stream: DataFrame, movies: DataFrame) -> DataFrame:
    """Half-star ratings of catalogue movies (a stream-static semi join), repeats included."""
    return (stream.filter(half_star("rating")).join(movies.select("item_id"), "item_id", "left_semi")
            .select(*RATING_COLUMNS))


def _run(query_df: DataFrame, sink, checkpoint_dir: str) -> StreamingQuery:
    """Process everything that has arrived, then stop; progress stays in
    ``checkpoint_dir`` for the next run."""
    return (query_df.writeStream.foreachBatch(sink)
            .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())


def ingest_ratings(spark: SparkSession, source_dir: str, movies: DataFrame, out_dir: str,
                   checkpoint_dir: str, files_per_batch: int = FILES_PER_BATCH) -> StreamingQuery:
    """Append distinct rows, each under its outcome: ``status`` 'valid' for the clean
    history, or the quarantine reason. Each micro-batch writes one folder,
    ``batch_id=<n>``, in overwrite mode, so a replayed batch replaces its earlier
    output and nothing is written twice."""
    classified = with_reason(arriving_ratings(spark, source_dir, files_per_batch), movies)
    status = F.coalesce(F.col("reason"), F.lit(VALID)).alias("status")

    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*RATING_COLUMNS, status).dropDuplicates(RATING_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            new = _not_stored(rows, _ingested(spark, out_dir).filter(F.col("batch_id") < batch_id)) if batch_id else rows
            new.write.mode("overwrite").partitionBy("status").parquet(f"{out_dir}/ratings_by_status/batch_id={batch_id}")
        finally:
            rows.unpersist()

    return _run(classified, sink, checkpoint_dir)


def _not_stored(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """The ``rows`` without a repeat among ``stored``. Repeats share ``received_at``, so only
    stored rows from the time range of ``rows`` are read."""
    ends = rows.agg(F.unix_micros(F.min("received_at")), F.unix_micros(F.max("received_at"))).first()
    first, last = (F.timestamp_micros(F.lit(end).cast("long")) for end in ends)
    near = stored.filter(F.col("received_at").between(first, last) | F.col("received_at").isNull())
    near = near.select(*[F.col(c).alias(f"stored_{c}") for c in RATING_COLUMNS])
    return rows.join(near, [F.col(c).eqNullSafe(F.col(f"stored_{c}")) for c in RATING_COLUMNS], "left_anti")


def _store_new_rows(batch: DataFrame, batch_id: int, path: str) -> DataFrame:
    """Keep the rows of a micro-batch that no earlier one brought, and return them.

    A replayed batch finds the same rows and replaces its earlier copy.
    """
    spark, rows = batch.sparkSession, batch.select(*RATING_COLUMNS).dropDuplicates().persist(StorageLevel.MEMORY_AND_DISK)
    kept = StructType([*RATINGS_SCHEMA, StructField("batch_id", LongType())])
    try:
        if batch_id:
            earlier = spark.read.schema(kept).option("basePath", path).parquet(f"{path}/batch_id=*").filter(F.col("batch_id") < batch_id)
            _not_stored(rows, earlier).write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
        else:
            rows.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
    finally:
        rows.unpersist()
    return spark.read.schema(RATINGS_SCHEMA).parquet(f"{path}/batch_id={batch_id}")


def _ingested(spark: SparkSession, out_dir: str) -> DataFrame:
    return (spark.read.schema(INGESTED_SCHEMA).option("basePath", f"{out_dir}/ratings_by_status")
            .parquet(f"{out_dir}/ratings_by_status/batch_id=*"))


def clean_history(spark: SparkSession, out_dir: str) -> DataFrame:
    """The clean history appended by ``ingest_ratings``."""
    return _ingested(spark, out_dir).filter(F.col("status") == VALID).select(*RATING_COLUMNS)


def quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    return (_ingested(spark, out_dir).filter(F.col("status") != VALID)
            .select(*RATING_COLUMNS, F.col("status").alias("reason")))


def _summary_stream(changed: DataFrame, table: str, key: str, schema: StructType, summarise, checkpoint_dir: str,
                    buckets: int) -> StreamingQuery:
    """Keep every valid row beside ``table`` and recompute the summary of the keys that a
    micro-batch touches. Streaming state holds no users or items, and late rows count."""
    spark = changed.sparkSession
    create_keyed_table(spark, table, schema, buckets)

    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = store_batch(batch, batch_id, f"{table}-rows", [key], stored_buckets(spark, table)).dropDuplicates()
        replace_rows(spark, table, summarise(rows).select(*schema.fieldNames()), [key])

    return _run(changed, sink, checkpoint_dir)


def item_stats_stream(spark: SparkSession, source_dir: str, movies: DataFrame, table: str,
                      checkpoint_dir: str, files_per_batch: int = FILES_PER_BATCH,
                      buckets: int = KEY_BUCKETS) -> StreamingQuery:
    """Per item: distinct valid rows and mean rating, as running totals.

    A micro-batch stores its new rows and adds their counts and sums to those in ``table``;
    stored ratings are read only to find repeats. Each total also keeps its value from before the
    last micro-batch that changed it, from which a replay of that batch starts again.
    """
    valid = valid_arrivals(arriving_ratings(spark, source_dir, files_per_batch), movies)
    create_keyed_table(spark, table, ITEM_TOTALS_SCHEMA, buckets)

    def sink(batch: DataFrame, batch_id: int) -> None:
        added = (_store_new_rows(batch, batch_id, f"{table}-rows").groupBy("item_id")
                 .agg(F.count("*").alias("n_new"), F.sum("rating").alias("total_new")))
        replayed = F.col("batch_id") == batch_id
        before = {name: F.coalesce(F.when(replayed, F.col(f"{name}_before")).otherwise(F.col(name)), F.lit(0)) for name in ("n_ratings", "total")}
        n_ratings, total = before["n_ratings"] + F.col("n_new"), before["total"] + F.col("total_new")
        stored = touched_rows(spark, table, ITEM_TOTALS_SCHEMA, added, ["item_id"])
        replace_rows(spark, table, added.join(stored, "item_id", "left").select(
            "item_id", n_ratings.alias("n_ratings"), (total / n_ratings).alias("mean_rating"), total.alias("total"),
            F.lit(batch_id).cast("bigint").alias("batch_id"), before["n_ratings"].alias("n_ratings_before"),
            before["total"].alias("total_before")), ["item_id"])

    return _run(valid, sink, checkpoint_dir)


def daily_counts_stream(spark: SparkSession, source_dir: str, movies: DataFrame, table: str,
                        checkpoint_dir: str, files_per_batch: int = FILES_PER_BATCH,
                        buckets: int = KEY_BUCKETS) -> StreamingQuery:
    """Per UTC day of rating: distinct valid rows, distinct users, mean rating."""
    valid = valid_arrivals(arriving_ratings(spark, source_dir, files_per_batch), movies)

    def summarise(rows: DataFrame) -> DataFrame:
        return rows.groupBy("day").agg(F.count("*").alias("n_ratings"), F.countDistinct("user_id").alias("n_users"),
                                       F.avg("rating").alias("mean_rating"))

    return _summary_stream(valid.withColumn("day", utc_day("rated_at")), table, "day",
                           DAILY_SCHEMA, summarise, checkpoint_dir, buckets)


def user_activity_stream(spark: SparkSession, source_dir: str, movies: DataFrame, table: str,
                         checkpoint_dir: str, files_per_batch: int = FILES_PER_BATCH,
                         buckets: int = KEY_BUCKETS) -> StreamingQuery:
    """Per user: distinct valid rows, distinct items, first and last rating time."""
    valid = valid_arrivals(arriving_ratings(spark, source_dir, files_per_batch), movies)

    def summarise(rows: DataFrame) -> DataFrame:
        return rows.groupBy("user_id").agg(
            F.count("*").alias("n_ratings"), F.countDistinct("item_id").alias("n_items"),
            F.min("rated_at").alias("first_rated_at"), F.max("rated_at").alias("last_rated_at"))

    return _summary_stream(valid, table, "user_id",
                           USER_ACTIVITY_SCHEMA, summarise, checkpoint_dir, buckets)


def read_table_rows(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    return table_rows(spark, table, schema)


__all__ = [
    "arriving_ratings", "clean_history", "daily_counts_stream", "ingest_ratings", "quarantine",
    "item_stats_stream", "read_table_rows", "user_activity_stream",
]
