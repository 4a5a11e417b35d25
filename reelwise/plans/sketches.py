"""Approximate per-item figures from mergeable sketches: HyperLogLog distinct
counts and Greenwald-Khanna quantiles. Each is a partial aggregate that combines
map-side, so the hot item costs no more than any other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.functions.ratings import in_range
from reelwise.operators.cleaning import history
from reelwise.sources.tables import read_table


def approx_distinct_raters(ratings: DataFrame, log_size: int = 14) -> DataFrame:
    """Estimated distinct raters per item (a sketch of up to 2^``log_size`` registers,
    which starts small, so rarely rated items cost little).

    Exact repeats and re-ratings cannot add a distinct user, so the sketch reads the
    valid rows directly and skips the de-duplication shuffle.
    """
    return (ratings.filter(in_range("rating")).groupBy("item_id")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", log_size)).alias("n_raters_estimate")))


def approx_item_rating_quantiles(hist: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Exact row count, and median and 90th percentile rating per item with rank
    error at most 1/accuracy of the item's rows."""
    q = F.percentile_approx("rating", [0.5, 0.9], accuracy)
    return (hist.groupBy("item_id").agg(F.count("*").alias("n_ratings"), q.alias("q"))
            .select("item_id", "n_ratings", F.col("q")[0].alias("median_rating"),
                    F.col("q")[1].alias("p90_rating")))


def approx_top_items(hist: DataFrame, share: float = 0.01) -> DataFrame:
    """Items holding at least ``share`` of all history rows, with their row count.

    One scan feeds a map-side combined count per item; the total is the sum of
    those counts, taken as a scalar subquery over the same aggregate.
    """
    counts = hist.groupBy("item_id").agg(F.count("*").alias("n_estimate"))
    total = counts.select(F.sum("n_estimate")).scalar()
    return counts.filter(F.col("n_estimate") >= total * F.lit(share))


def approx_distinct_raters_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_distinct_raters(read_table(spark, folder, "ratings"))


def approx_item_rating_quantiles_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_item_rating_quantiles(history(read_table(spark, folder, "ratings")))


def approx_top_items_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_top_items(history(read_table(spark, folder, "ratings")))
