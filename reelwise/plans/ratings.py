"""Rating history analytics over ``ratings`` and the ``movies`` catalogue.

Per-item figures are aggregated before any catalogue join, so the join sees one
row per item instead of the whole history, and the hot item is reduced map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.functions.ratings import half_star, utc_month
from reelwise.functions.text import list_entries, release_year
from reelwise.operators.cleaning import history
from reelwise.operators.ranking import top_k, top_k_per_group
from reelwise.sources.tables import read_table

NO_GENRES = "(no genres listed)"


def movie_genres(movies: DataFrame) -> DataFrame:
    """(item_id, genre) for every '|'-separated entry; none for '(no genres listed)'."""
    entries = F.array_distinct(list_entries("genres", "|", empty_marker=NO_GENRES))
    return movies.select("item_id", F.explode(entries).alias("genre"))


def item_totals(hist: DataFrame) -> DataFrame:
    """Row count and rating sum per item (mergeable partial figures)."""
    return hist.groupBy("item_id").agg(F.count("*").alias("n_ratings"),
                                       F.sum("rating").alias("rating_sum"))


def item_stats(hist: DataFrame) -> DataFrame:
    """Rating count (rows, not distinct users) and mean per item of the history."""
    return hist.groupBy("item_id").agg(F.count("*").alias("n_ratings"),
                                       F.avg("rating").alias("mean_rating"))


def item_rating_lists(hist: DataFrame) -> DataFrame:
    """Every rating of each item as one ascending list, equal values kept.

    The list is built from per-(item, value) counts, so the shuffle carries one row
    per distinct value of an item rather than every rating of the hot item.
    """
    per_value = hist.groupBy("item_id", "rating").agg(F.count("*").alias("n"))
    runs = per_value.groupBy("item_id").agg(
        F.sort_array(F.collect_list(F.struct("rating", "n"))).alias("runs"))
    expanded = F.flatten(F.transform("runs", lambda r: F.array_repeat(r["rating"], r["n"].cast("int"))))
    return runs.select("item_id", expanded.alias("ratings"))


def item_rating_runs(hist: DataFrame) -> DataFrame:
    """How often each item received each rating: its sorted rating list, run by run.

    Unlike the list itself, an item's runs are bounded by the rating scale.
    """
    return hist.groupBy("item_id", "rating").agg(F.count("*").alias("n"))


def global_mean_rating(hist: DataFrame) -> DataFrame:
    return hist.agg(F.count("*").alias("n_ratings"), F.avg("rating").alias("mean_rating"))


def user_activity(hist: DataFrame) -> DataFrame:
    return hist.groupBy("user_id").agg(
        F.count("*").alias("n_ratings"),
        F.countDistinct("item_id").alias("n_items"),
        F.avg("rating").alias("mean_rating"),
        F.min("rated_at").alias("first_rated_at"),
        F.max("rated_at").alias("last_rated_at"),
    )


def monthly_rating_counts(hist: DataFrame) -> DataFrame:
    return hist.groupBy(utc_month("rated_at").alias("month")).agg(
        F.count("*").alias("n_ratings"),
        F.countDistinct("user_id").alias("n_users"),
        F.countDistinct("item_id").alias("n_items"),
        F.avg("rating").alias("mean_rating"),
    )


LATE_AFTER_HOURS = 24
MICROS_PER_HOUR = 3_600_000_000


def late_arrivals(ratings: DataFrame, late_after_hours: int = LATE_AFTER_HOURS) -> DataFrame:
    """Per UTC month of rating: rows (exact repeats once), rows received more than
    ``late_after_hours`` after rating, and the largest delay in hours."""
    delay = (F.unix_micros("received_at") - F.unix_micros("rated_at")) / F.lit(MICROS_PER_HOUR)
    rows = ratings.dropDuplicates().select(utc_month("rated_at").alias("month"),
                                           delay.alias("delay_hours"))
    return rows.groupBy("month").agg(
        F.count("*").alias("n_rows"),
        F.count(F.when(F.col("delay_hours") > late_after_hours, 1)).alias("n_late"),
        F.max("delay_hours").cast("double").alias("max_delay_hours"),
    )


def rating_histogram(ratings: DataFrame) -> DataFrame:
    """Rows per stored rating value (one row for NULL) and their share of all rows."""
    total = ratings.select(F.count("*")).scalar()
    return (ratings.groupBy("rating").agg(F.count("*").alias("n_rows"))
            .withColumn("share", F.col("n_rows") / total))


def with_catalogue(per_item: DataFrame, movies: DataFrame, *columns: str) -> DataFrame:
    """Per-item figures for catalogue items only, with catalogue columns added."""
    return per_item.join(movies.select("item_id", *columns), "item_id")


def movie_genre_rating_stats(hist: DataFrame, movies: DataFrame) -> DataFrame:
    """Per genre: rated movies, history rows and mean rating; a row counts once in
    each genre of its movie."""
    per_genre = item_totals(hist).join(movie_genres(movies), "item_id")
    return per_genre.groupBy("genre").agg(
        F.count("*").alias("n_movies"),
        F.sum("n_ratings").cast("bigint").alias("n_ratings"),
        (F.sum("rating_sum") / F.sum("n_ratings")).alias("mean_rating"),
    )


def release_year_rating_stats(hist: DataFrame, movies: DataFrame) -> DataFrame:
    """Per release year read from the title: rated movies, rows and mean rating."""
    years = movies.select("item_id", release_year("title").alias("release_year"))
    per_year = item_totals(hist).join(years.filter(F.col("release_year").isNotNull()), "item_id")
    return per_year.groupBy("release_year").agg(
        F.count("*").alias("n_movies"),
        F.sum("n_ratings").cast("bigint").alias("n_ratings"),
        (F.sum("rating_sum") / F.sum("n_ratings")).alias("mean_rating"),
    )


def most_rated_movies(hist: DataFrame, movies: DataFrame, k: int = 100) -> DataFrame:
    stats = with_catalogue(item_stats(hist), movies, "title")
    ranked = top_k(stats, [F.desc("n_ratings"), F.asc("item_id")], k)
    return ranked.select("position", "item_id", "title", "n_ratings", "mean_rating")


def best_rated_movies(hist: DataFrame, movies: DataFrame, min_ratings: int = 25,
                      k: int = 100) -> DataFrame:
    stats = with_catalogue(item_stats(hist), movies, "title").filter(F.col("n_ratings") >= min_ratings)
    ranked = top_k(stats, [F.desc("mean_rating"), F.desc("n_ratings"), F.asc("item_id")], k)
    return ranked.select("position", "item_id", "title", "n_ratings", "mean_rating")


def user_genre_affinity(hist: DataFrame, movies: DataFrame) -> DataFrame:
    """Each user's rating count and mean per genre of the movies they rated."""
    genre_lists = movies.select(
        "item_id", F.array_distinct(list_entries("genres", "|", empty_marker=NO_GENRES)).alias("gl"))
    rated = hist.select("user_id", "item_id", "rating").join(genre_lists, "item_id")
    return (rated.select("user_id", "rating", F.explode("gl").alias("genre"))
            .groupBy("user_id", "genre")
            .agg(F.count("*").alias("n_ratings"), F.avg("rating").alias("mean_rating")))


def monthly_top_items(hist: DataFrame, movies: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most-rated catalogue movies of every UTC month, ties by id."""
    per_month = (hist.groupBy(utc_month("rated_at").alias("month"), "item_id")
                 .agg(F.count("*").alias("n_ratings")))
    known = with_catalogue(per_month, movies, "title")
    ranked = top_k_per_group(known, ["month"], [F.desc("n_ratings"), F.asc("item_id")], k)
    return ranked.select("month", "position", "item_id", "title", "n_ratings")


def new_user_scale_check(new_ratings: DataFrame) -> DataFrame:
    """Per new user: rows, score range and off-scale scores, reported as given."""
    return (new_ratings.dropDuplicates().groupBy("user_id").agg(
        F.count("*").alias("n_rows"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
        F.count(F.when(~half_star("rating"), 1)).alias("n_off_scale"),
    ).withColumn("on_scale", F.col("n_off_scale") == 0))


def eligible_items(hist: DataFrame, movies: DataFrame, min_ratings: int = 25) -> DataFrame:
    """Catalogue movies with at least ``min_ratings`` history rows, with that count."""
    stats = item_stats(hist).filter(F.col("n_ratings") >= min_ratings)
    return stats.join(movies.select("item_id"), "item_id", "left_semi")


def default_new_user(new_ratings: DataFrame):
    """The smallest user id of the new ratings, as a scalar subquery column."""
    return new_ratings.select(F.min("user_id")).scalar()


def candidate_pairs(movies: DataFrame, new_ratings: DataFrame, user_id: int | None = None) -> DataFrame:
    """Every catalogue movie the user has not rated, as (user_id, item_id)."""
    user = F.lit(user_id) if user_id is not None else default_new_user(new_ratings)
    rated = new_ratings.filter(F.col("user_id") == user).select("item_id")
    unseen = movies.select("item_id").join(rated, "item_id", "left_anti")
    return unseen.select(user.cast("bigint").alias("user_id"), "item_id")


def new_user_candidate_counts(hist: DataFrame, movies: DataFrame, new_ratings: DataFrame,
                              min_ratings: int = 25) -> DataFrame:
    """Per new user: distinct items rated and eligible movies not yet rated.

    Unseen = all eligible minus the eligible ones the user rated, so no
    user-by-movie pairs are ever formed.
    """
    eligible = eligible_items(hist, movies, min_ratings).select(
        "item_id", F.lit(1).alias("_eligible"))
    n_eligible = eligible.select(F.count("*")).scalar()
    rated = new_ratings.select("user_id", "item_id").distinct().join(eligible, "item_id", "left")
    return rated.groupBy("user_id").agg(
        F.count("*").alias("n_rated"),
        (n_eligible - F.count("_eligible")).alias("n_eligible_unseen"),
    )


def genre_rating_trend(hist: DataFrame, movies: DataFrame) -> DataFrame:
    """Per movie genre and UTC year of rating: history rows, distinct raters and the
    mean rating, to follow how taste moves over time."""
    genre_lists = movies.select(
        "item_id", F.array_distinct(list_entries("genres", "|", empty_marker=NO_GENRES)).alias("gl"))
    rated = hist.select("user_id", "item_id", "rating", F.year(utc_month("rated_at")).alias("year"))
    return (rated.join(genre_lists, "item_id")
            .select("year", F.explode("gl").alias("genre"), "user_id", "rating")
            .groupBy("genre", "year")
            .agg(F.count("*").alias("n_ratings"), F.countDistinct("user_id").alias("n_users"),
                 F.avg("rating").alias("mean_rating")))


def _hist(spark: SparkSession, folder: str) -> DataFrame:
    return history(read_table(spark, folder, "ratings"))


def item_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    return item_stats(_hist(spark, folder))


def item_rating_runs_job(spark: SparkSession, folder: str) -> DataFrame:
    return item_rating_runs(_hist(spark, folder))


def item_rating_lists_job(spark: SparkSession, folder: str) -> DataFrame:
    return item_rating_lists(_hist(spark, folder))


def global_mean_rating_job(spark: SparkSession, folder: str) -> DataFrame:
    return global_mean_rating(_hist(spark, folder))


def user_activity_job(spark: SparkSession, folder: str) -> DataFrame:
    return user_activity(_hist(spark, folder))


def monthly_rating_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return monthly_rating_counts(_hist(spark, folder))


def late_arrivals_job(spark: SparkSession, folder: str) -> DataFrame:
    return late_arrivals(read_table(spark, folder, "ratings"))


def rating_histogram_job(spark: SparkSession, folder: str) -> DataFrame:
    return rating_histogram(read_table(spark, folder, "ratings"))


def movie_genre_rating_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    return movie_genre_rating_stats(_hist(spark, folder), read_table(spark, folder, "movies"))


def release_year_rating_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    return release_year_rating_stats(_hist(spark, folder), read_table(spark, folder, "movies"))


def most_rated_movies_job(spark: SparkSession, folder: str) -> DataFrame:
    return most_rated_movies(_hist(spark, folder), read_table(spark, folder, "movies"))


def best_rated_movies_job(spark: SparkSession, folder: str) -> DataFrame:
    return best_rated_movies(_hist(spark, folder), read_table(spark, folder, "movies"))


def user_genre_affinity_job(spark: SparkSession, folder: str) -> DataFrame:
    return user_genre_affinity(_hist(spark, folder), read_table(spark, folder, "movies"))


def monthly_top_items_job(spark: SparkSession, folder: str) -> DataFrame:
    return monthly_top_items(_hist(spark, folder), read_table(spark, folder, "movies"))


def new_user_scale_check_job(spark: SparkSession, folder: str) -> DataFrame:
    return new_user_scale_check(read_table(spark, folder, "new_user_ratings"))


def candidate_pairs_job(spark: SparkSession, folder: str) -> DataFrame:
    return candidate_pairs(read_table(spark, folder, "movies"),
                           read_table(spark, folder, "new_user_ratings"))


def genre_rating_trend_job(spark: SparkSession, folder: str) -> DataFrame:
    return genre_rating_trend(_hist(spark, folder), read_table(spark, folder, "movies"))


def new_user_candidate_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return new_user_candidate_counts(_hist(spark, folder), read_table(spark, folder, "movies"),
                                     read_table(spark, folder, "new_user_ratings"))


# Reference SQL (DuckDB dialect) over the source tables registered as views.

HISTORY_CTE = "hist AS (SELECT DISTINCT * FROM ratings WHERE rating BETWEEN 0.5 AND 5.0)"
MONTH_SQL = "CAST(date_trunc('month', rated_at AT TIME ZONE 'UTC') AS DATE)"
GENRES_CTE = r"""genre_of AS (SELECT DISTINCT item_id, genre FROM (
  SELECT item_id, unnest(CASE WHEN genres = '(no genres listed)' THEN []::VARCHAR[]
                              ELSE string_split(genres, '|') END) AS genre FROM movies))"""
HALF_STAR_SQL = "(rating BETWEEN 0.5 AND 5.0 AND rating * 2 = floor(rating * 2))"
RELEASE_YEAR_SQL = r"""CASE WHEN regexp_extract(trim(title), '\(([0-9]{4})\)\s*$', 1) <> ''
  THEN CAST(regexp_extract(trim(title), '\(([0-9]{4})\)\s*$', 1) AS INT) END"""

ITEM_STATS_SQL = f"""
WITH {HISTORY_CTE}
SELECT item_id, count(*) AS n_ratings, avg(rating) AS mean_rating FROM hist GROUP BY item_id
"""

ITEM_RATING_RUNS_SQL = """
SELECT item_id, rating, count(*) AS n FROM (SELECT DISTINCT * FROM ratings WHERE rating BETWEEN 0.5 AND 5.0)
GROUP BY item_id, rating
"""

ITEM_RATING_LISTS_SQL = f"""
WITH {HISTORY_CTE}
SELECT item_id, list_sort(list(rating)) AS ratings FROM hist GROUP BY item_id
"""

GLOBAL_MEAN_RATING_SQL = f"""
WITH {HISTORY_CTE}
SELECT count(*) AS n_ratings, avg(rating) AS mean_rating FROM hist
"""

USER_ACTIVITY_SQL = f"""
WITH {HISTORY_CTE}
SELECT user_id, count(*) AS n_ratings, count(DISTINCT item_id) AS n_items, avg(rating) AS mean_rating,
       min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at
FROM hist GROUP BY user_id
"""

MONTHLY_RATING_COUNTS_SQL = f"""
WITH {HISTORY_CTE}
SELECT {MONTH_SQL} AS month, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users,
       count(DISTINCT item_id) AS n_items, avg(rating) AS mean_rating
FROM hist GROUP BY 1
"""

LATE_ARRIVALS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM ratings)
SELECT {MONTH_SQL} AS month, count(*) AS n_rows,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(rated_at) > 86400000000) AS n_late,
       max((epoch_us(received_at) - epoch_us(rated_at)) / 3600000000.0) AS max_delay_hours
FROM d GROUP BY 1
"""

RATING_HISTOGRAM_SQL = """
SELECT rating, count(*) AS n_rows, count(*) / (SELECT count(*) FROM ratings) AS share
FROM ratings GROUP BY rating
"""

MOVIE_GENRE_RATING_STATS_SQL = f"""
WITH {HISTORY_CTE}, {GENRES_CTE}
SELECT g.genre, count(DISTINCT h.item_id) AS n_movies, count(*) AS n_ratings, avg(h.rating) AS mean_rating
FROM hist h JOIN genre_of g ON h.item_id = g.item_id GROUP BY g.genre
"""

RELEASE_YEAR_RATING_STATS_SQL = f"""
WITH {HISTORY_CTE}, y AS (SELECT item_id, {RELEASE_YEAR_SQL} AS release_year FROM movies)
SELECT y.release_year, count(DISTINCT h.item_id) AS n_movies, count(*) AS n_ratings,
       avg(h.rating) AS mean_rating
FROM hist h JOIN y ON h.item_id = y.item_id WHERE y.release_year IS NOT NULL GROUP BY 1
"""

MOST_RATED_MOVIES_SQL = f"""
WITH {HISTORY_CTE},
s AS (SELECT item_id, count(*) AS n_ratings, avg(rating) AS mean_rating FROM hist GROUP BY item_id),
r AS (SELECT CAST(row_number() OVER (ORDER BY s.n_ratings DESC, s.item_id) - 1 AS INT) AS position,
             s.item_id, m.title, s.n_ratings, s.mean_rating
      FROM s JOIN movies m ON s.item_id = m.item_id)
SELECT * FROM r WHERE position < 100
"""

BEST_RATED_MOVIES_SQL = f"""
WITH {HISTORY_CTE},
s AS (SELECT item_id, count(*) AS n_ratings, avg(rating) AS mean_rating FROM hist GROUP BY item_id),
r AS (SELECT CAST(row_number() OVER (ORDER BY s.mean_rating DESC, s.n_ratings DESC, s.item_id) - 1 AS INT)
               AS position, s.item_id, m.title, s.n_ratings, s.mean_rating
      FROM s JOIN movies m ON s.item_id = m.item_id WHERE s.n_ratings >= 25)
SELECT * FROM r WHERE position < 100
"""

USER_GENRE_AFFINITY_SQL = f"""
WITH {HISTORY_CTE}, {GENRES_CTE}
SELECT h.user_id, g.genre, count(*) AS n_ratings, avg(h.rating) AS mean_rating
FROM hist h JOIN genre_of g ON h.item_id = g.item_id GROUP BY 1, 2
"""

MONTHLY_TOP_ITEMS_SQL = f"""
WITH {HISTORY_CTE},
c AS (SELECT {MONTH_SQL} AS month, item_id, count(*) AS n_ratings FROM hist GROUP BY 1, 2),
r AS (SELECT c.month, CAST(row_number() OVER (PARTITION BY c.month ORDER BY c.n_ratings DESC, c.item_id) - 1
                           AS INT) AS position, c.item_id, m.title, c.n_ratings
      FROM c JOIN movies m ON c.item_id = m.item_id)
SELECT * FROM r WHERE position < 10
"""

NEW_USER_SCALE_CHECK_SQL = f"""
SELECT user_id, count(*) AS n_rows, min(rating) AS min_rating, max(rating) AS max_rating,
       count(*) FILTER (WHERE NOT {HALF_STAR_SQL}) AS n_off_scale,
       count(*) FILTER (WHERE NOT {HALF_STAR_SQL}) = 0 AS on_scale
FROM (SELECT DISTINCT * FROM new_user_ratings) GROUP BY user_id
"""

CANDIDATE_PAIRS_SQL = """
WITH u AS (SELECT min(user_id) AS user_id FROM new_user_ratings)
SELECT u.user_id, m.item_id FROM movies m, u
WHERE m.item_id NOT IN (SELECT item_id FROM new_user_ratings WHERE user_id = u.user_id)
"""

NEW_USER_CANDIDATE_COUNTS_SQL = f"""
WITH {HISTORY_CTE},
e AS (SELECT item_id FROM hist WHERE item_id IN (SELECT item_id FROM movies)
      GROUP BY item_id HAVING count(*) >= 25),
p AS (SELECT DISTINCT user_id, item_id FROM new_user_ratings)
SELECT p.user_id, count(*) AS n_rated, (SELECT count(*) FROM e) - count(e.item_id) AS n_eligible_unseen
FROM p LEFT JOIN e ON p.item_id = e.item_id GROUP BY p.user_id
"""

GENRE_RATING_TREND_SQL = f"""
WITH {HISTORY_CTE}, {GENRES_CTE}
SELECT g.genre, CAST(year(rated_at AT TIME ZONE 'UTC') AS INT) AS year, count(*) AS n_ratings,
       count(DISTINCT h.user_id) AS n_users, avg(h.rating) AS mean_rating
FROM hist h JOIN genre_of g ON h.item_id = g.item_id GROUP BY 1, 2
"""
