"""Data-quality profiles and reports over the raw source tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.functions.ratings import half_star
from reelwise.plans.ratings import LATE_AFTER_HOURS, MICROS_PER_HOUR
from reelwise.sources.tables import SOURCE_TABLES, read_table


def ratings_profile(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """One row over the stored history: volume, distinct keys, defects, time range.

    Single-pass figures come from one aggregate; distinct rows and re-rated pairs,
    which need their own grouping, enter as scalar subqueries.
    """
    known = movies.select("item_id", F.lit(True).alias("_known"))
    flagged = ratings.join(known, "item_id", "left")
    delay = (F.unix_micros("received_at") - F.unix_micros("rated_at")) / F.lit(MICROS_PER_HOUR)
    distinct_rows = ratings.dropDuplicates()
    n_distinct = distinct_rows.select(F.count("*")).scalar()
    n_repeated_pairs = (distinct_rows.groupBy("user_id", "item_id").count()
                        .filter(F.col("count") >= 2).select(F.count("*")).scalar())
    summary = flagged.agg(
        F.count("*").alias("n_rows"),
        F.countDistinct("user_id").alias("n_users"),
        F.countDistinct("item_id").alias("n_items"),
        F.count(F.when(F.col("rating").isNull(), 1)).alias("n_null_rating"),
        F.count(F.when(F.col("rating").isNotNull() & ~half_star("rating"), 1)).alias("n_off_scale"),
        F.count(F.when(F.col("_known").isNull(), 1)).alias("n_unknown_item"),
        F.count(F.when(delay > LATE_AFTER_HOURS, 1)).alias("n_late"),
        F.min("rated_at").alias("first_rated_at"),
        F.max("rated_at").alias("last_rated_at"),
    )
    return summary.select(
        "n_rows", n_distinct.alias("n_distinct_rows"), "n_users", "n_items", "n_null_rating",
        "n_off_scale", "n_unknown_item", n_repeated_pairs.alias("n_repeated_pairs"), "n_late",
        "first_rated_at", "last_rated_at")


def duplicate_rows(name: str, df: DataFrame) -> DataFrame:
    """Rows, distinct rows (NULL equal to NULL) and repeats of one table."""
    n_distinct = df.dropDuplicates().select(F.count("*")).scalar()
    return df.agg(F.count("*").alias("n_rows")).select(
        F.lit(name).alias("table_name"), "n_rows", n_distinct.alias("n_distinct_rows"),
        (F.col("n_rows") - n_distinct).alias("n_repeats"))


def duplicate_rows_report(tables: dict[str, DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, [duplicate_rows(n, df) for n, df in tables.items()])


def orphan_references(ratings: DataFrame, movies: DataFrame, new_ratings: DataFrame,
                      title_ratings: DataFrame, basics: DataFrame) -> DataFrame:
    """Keys pointing at nothing, with the number of stored rows carrying each."""
    item_ids = movies.select("item_id")

    def missing_items(name: str, df: DataFrame) -> DataFrame:
        counts = df.groupBy("item_id").agg(F.count("*").alias("n_rows"))
        return counts.join(item_ids, "item_id", "left_anti").select(
            F.lit(name).alias("source_table"), F.col("item_id").cast("string").alias("key"), "n_rows")

    titles = (title_ratings.groupBy("title_id").agg(F.count("*").alias("n_rows"))
              .join(basics.select("title_id"), "title_id", "left_anti")
              .select(F.lit("title_ratings").alias("source_table"), F.col("title_id").alias("key"),
                      "n_rows"))
    return (missing_items("ratings", ratings).unionByName(missing_items("new_user_ratings", new_ratings))
            .unionByName(titles))


def ratings_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    return ratings_profile(read_table(spark, folder, "ratings"), read_table(spark, folder, "movies"))


def duplicate_rows_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return duplicate_rows_report({n: read_table(spark, folder, n) for n in SOURCE_TABLES})


def orphan_references_job(spark: SparkSession, folder: str) -> DataFrame:
    return orphan_references(read_table(spark, folder, "ratings"), read_table(spark, folder, "movies"),
                             read_table(spark, folder, "new_user_ratings"),
                             read_table(spark, folder, "title_ratings"),
                             read_table(spark, folder, "title_basics"))


# Reference SQL (DuckDB dialect) over the source tables registered as views.

RATINGS_PROFILE_SQL = """
SELECT count(*) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM ratings)) AS n_distinct_rows,
       count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items,
       count(*) FILTER (WHERE rating IS NULL) AS n_null_rating,
       count(*) FILTER (WHERE rating IS NOT NULL
                        AND NOT (rating BETWEEN 0.5 AND 5.0 AND rating * 2 = floor(rating * 2))) AS n_off_scale,
       count(*) FILTER (WHERE item_id NOT IN (SELECT item_id FROM movies)) AS n_unknown_item,
       (SELECT count(*) FROM (SELECT user_id, item_id FROM (SELECT DISTINCT * FROM ratings)
                              GROUP BY 1, 2 HAVING count(*) >= 2)) AS n_repeated_pairs,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(rated_at) > 86400000000) AS n_late,
       min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at
FROM ratings
"""

DUPLICATE_ROWS_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS table_name, count(*) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) AS n_distinct_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) AS n_repeats
FROM {name}""" for name in SOURCE_TABLES)

ORPHAN_REFERENCES_SQL = """
SELECT 'ratings' AS source_table, CAST(item_id AS VARCHAR) AS key, count(*) AS n_rows
FROM ratings WHERE item_id NOT IN (SELECT item_id FROM movies) GROUP BY item_id
UNION ALL
SELECT 'new_user_ratings', CAST(item_id AS VARCHAR), count(*)
FROM new_user_ratings WHERE item_id NOT IN (SELECT item_id FROM movies) GROUP BY item_id
UNION ALL
SELECT 'title_ratings', title_id, count(*)
FROM title_ratings WHERE title_id NOT IN (SELECT title_id FROM title_basics) GROUP BY title_id
"""
