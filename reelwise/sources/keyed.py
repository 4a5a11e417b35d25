"""Keyed tables updated in place: rows are laid out in hash buckets of their key,
and an update rewrites only the buckets it touches."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from reelwise.session import ensure_checkpoint_dir
from reelwise.sources.sinks import key_bucket, overwrite_partitions, save_buckets, stored_buckets

BUCKET = "bucket"


def bucketed_schema(schema: StructType) -> StructType:
    return StructType(list(schema.fields) + [StructField(BUCKET, IntegerType())])


def create_keyed_table(spark: SparkSession, path: str, schema: StructType, buckets: int) -> None:
    """Create an empty keyed table with ``buckets`` buckets unless one exists at ``path``."""
    try:
        stored_buckets(spark, path)
    except AnalysisException:
        save_buckets(spark, path, buckets)


def read_keyed_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(bucketed_schema(schema)).parquet(path)


def replace_rows(spark: SparkSession, path: str, rows: DataFrame, keys: list[str]) -> None:
    """Upsert: every row of ``rows`` replaces the stored row with the same key.

    Replaying the same rows leaves the table unchanged, so a retried micro-batch is
    harmless. The merged buckets are checkpointed before the overwrite, because
    Spark will not overwrite a path that the same plan reads.
    """
    ensure_checkpoint_dir(spark)
    incoming = rows.withColumn(BUCKET, key_bucket(keys, stored_buckets(spark, path))).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        kept = (read_keyed_table(spark, path, rows.schema)
                .join(incoming.select(BUCKET).distinct(), BUCKET, "left_semi")
                .join(incoming.select(*keys), keys, "left_anti"))
        merged = kept.unionByName(incoming).checkpoint(eager=True)
    finally:
        incoming.unpersist()
    overwrite_partitions(merged.hint("rebalance", BUCKET), path, [BUCKET])


def table_rows(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return read_keyed_table(spark, path, schema).drop(BUCKET)


def touched_rows(spark: SparkSession, path: str, schema: StructType, changed: DataFrame, keys: list[str]) -> DataFrame:
    """The stored rows from the buckets in which the keys of ``changed`` fall; no other bucket is read."""
    buckets = changed.select(key_bucket(keys, stored_buckets(spark, path)).alias(BUCKET)).distinct().collect()
    return read_keyed_table(spark, path, schema).filter(F.col(BUCKET).isin([row[BUCKET] for row in buckets])).drop(BUCKET)


def store_batch(batch: DataFrame, batch_id: int, path: str, keys: list[str], buckets: int) -> DataFrame:
    """Keep a micro-batch's rows under ``path`` and return all rows kept so far of its keys.

    Rows lie in hash buckets of their keys, so only the buckets that the batch touches are
    read back. A replayed batch replaces its earlier copy.
    """
    spark, schema = batch.sparkSession, batch.schema
    batch.withColumn(BUCKET, key_bucket(keys, buckets)).hint("rebalance", BUCKET).write.mode("overwrite").partitionBy(BUCKET).parquet(f"{path}/batch_id={batch_id}")
    # From here on the written copy is read, so the batch itself is computed once.
    fresh = spark.read.schema(bucketed_schema(schema)).parquet(f"{path}/batch_id={batch_id}")
    touched = [row[BUCKET] for row in fresh.select(BUCKET).distinct().collect()]
    kept = StructType([*schema.fields, StructField("batch_id", LongType()), StructField(BUCKET, IntegerType())])
    return (spark.read.schema(kept).option("basePath", path).parquet(f"{path}/batch_id=*")
            .filter(F.col(BUCKET).isin(touched)).select(*schema.fieldNames())
            .join(fresh.select(*keys).distinct(), keys, "left_semi"))
