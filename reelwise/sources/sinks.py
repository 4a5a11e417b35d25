"""Table sinks: whole-table writes and partition-scoped replacement.

Updates never rewrite a table wholesale. Rows are laid out in partitions (a month,
or a hash bucket of the key) and a change replaces only the partitions it touches,
with Spark's dynamic partition overwrite.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Spark passes over names that start with an underscore when it reads the table around it.
LAYOUT = "_layout"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "errorifexists") -> str:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> str:
    """Replace only the partitions present in ``df``; all others stay as they are."""
    (df.write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_by)
       .parquet(path))
    return path


def save_buckets(spark: SparkSession, path: str, buckets: int) -> None:
    """Store the bucket count of a new table with it; fails if the table has one already."""
    spark.createDataFrame([(buckets,)], "buckets int").coalesce(1).write.parquet(f"{path}/{LAYOUT}")


def stored_buckets(spark: SparkSession, path: str) -> int:
    return spark.read.parquet(f"{path}/{LAYOUT}").first()["buckets"]


def key_bucket(keys: list[str], buckets: int):
    """A stable hash bucket of the key columns, used to lay out keyed tables."""
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")

