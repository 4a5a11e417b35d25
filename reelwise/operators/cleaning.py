"""Cleaning of the rating history and the other source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.functions.ratings import half_star, in_range

RATING_COLUMNS = ["user_id", "item_id", "rating", "rated_at", "received_at"]

# Quarantine reasons of a rating row, checked in this order.
NULL_RATING = "null_rating"
OFF_SCALE = "off_scale"
UNKNOWN_ITEM = "unknown_item"


def history(ratings: DataFrame) -> DataFrame:
    """The rating history: rows with a rating on the 0.5..5.0 scale, exact repeats once.

    Re-ratings of a pair at another time are different rows and stay. The filter runs
    before the de-duplication so it reaches the Parquet scan; the de-duplication is a
    hash aggregate with a map-side partial step, so the hot item is spread over
    every task by the other columns of the row.
    """
    return ratings.filter(in_range("rating")).dropDuplicates()


def catalogue_ids(movies: DataFrame) -> DataFrame:
    """Item ids of the movie catalogue (unique there), flagged for a left join."""
    return movies.select("item_id", F.lit(True).alias("_in_catalogue"))


def classify_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Every distinct stored rating row with ``reason``: NULL when valid, else the
    first failed check among null rating, off scale and unknown item.

    The catalogue join is left outer; Catalyst broadcasts the catalogue when its
    estimated size is under the broadcast threshold and otherwise falls back to a
    sort-merge join, whose hot-item partition adaptive execution splits.
    """
    return with_reason(ratings.select(*RATING_COLUMNS).dropDuplicates(), movies)


def with_reason(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Rating rows with ``reason`` (NULL when valid); works on streams as well."""
    flagged = ratings.join(catalogue_ids(movies), "item_id", "left")
    reason = (F.when(F.col("rating").isNull(), F.lit(NULL_RATING))
               .when(~half_star("rating"), F.lit(OFF_SCALE))
               .when(F.col("_in_catalogue").isNull(), F.lit(UNKNOWN_ITEM)))
    return flagged.select(*RATING_COLUMNS, reason.alias("reason"))


def valid_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Distinct rows with a half-star rating on the scale and an item in the catalogue."""
    return (ratings.filter(half_star("rating")).select(*RATING_COLUMNS).dropDuplicates()
            .join(movies.select("item_id"), "item_id", "left_semi")
            .select(*RATING_COLUMNS))
