"""The catalogue's source tables, stored as one Parquet dataset per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The six tables the jobs read, with the columns each job may rely on.
SOURCE_TABLES = {
    "ratings": ["user_id", "item_id", "rating", "rated_at", "received_at"],
    "movies": ["item_id", "title", "genres"],
    "new_user_ratings": ["user_id", "item_id", "rating", "rated_at"],
    "title_basics": [
        "title_id", "title_type", "primary_title", "original_title", "is_adult",
        "start_year", "end_year", "runtime_minutes", "genres",
    ],
    "title_ratings": ["title_id", "avg_rating", "num_votes"],
    "song_lines": ["line_no", "value"],
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``; Catalyst prunes columns and pushes filters."""
    return spark.read.parquet(table_path(folder, name))
