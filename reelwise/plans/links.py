"""Links between records of the same film: movies with their entries in the title catalogue, and with each other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.functions.text import release_year
from reelwise.operators.cleaning import history
from reelwise.session import new_output_dir
from reelwise.sources.sinks import write_table
from reelwise.sources.tables import read_table

NAME_AND_YEAR = r"(?s)\A(.*)\(([0-9]{4})\)\z"
ARTICLE_BEHIND = r"(?s)\A(.*), (the|an|a)\z"


def plain_name(name: Column) -> Column:
    """A name in lower case, without outer blanks and with single inner ones."""
    return F.trim(F.regexp_replace(F.lower(name), " +", " "))


def movie_names(movies: DataFrame) -> DataFrame:
    """``item_id``, ``title``, and the ``name`` and ``year`` (text) in the title, null if it has no year.

    An article behind a comma goes in front: 'Tower, The (1999)' is the film 'the tower'.
    """
    title = F.trim("title")
    name = F.regexp_replace(plain_name(F.regexp_extract(title, NAME_AND_YEAR, 1)), ARTICLE_BEHIND, "$2 $1")
    year = F.regexp_extract(title, NAME_AND_YEAR, 2)
    return movies.select("item_id", "title", F.when(year != "", plain_name(name)).alias("name"), F.when(year != "", year).alias("year"))


def link_movies_to_titles(movies: DataFrame, basics: DataFrame, title_ratings: DataFrame) -> DataFrame:
    """Each movie with the number of catalogue titles of its name and year, and the votes of a single one.

    Titles are counted per name and year before the join, so a common name adds no rows.
    """
    names = F.array_distinct(F.array(plain_name(F.col("primary_title")), plain_name(F.col("original_title"))))
    titles = (basics.filter(F.col("title_type") != "tvEpisode")
              .select("title_id", F.explode(names).alias("name"), F.col("start_year").alias("year")).distinct()
              .groupBy("name", "year").agg(F.count("*").alias("n_matches"), F.min("title_id").alias("title_id")))
    linked = movie_names(movies).join(titles, ["name", "year"], "left").select(
        "item_id", "title", F.coalesce("n_matches", F.lit(0)).alias("n_matches"),
        F.when(F.col("n_matches") == 1, F.col("title_id")).alias("title_id"))
    return (linked.join(title_ratings.dropDuplicates(["title_id"]), "title_id", "left")
            .select("item_id", "title", "n_matches", "title_id", "avg_rating", "num_votes"))


def link_movies_to_titles_job(spark: SparkSession, folder: str) -> DataFrame:
    return link_movies_to_titles(*(read_table(spark, folder, name) for name in ("movies", "title_basics", "title_ratings")))


def duplicate_movies(movies: DataFrame) -> DataFrame:
    """``item_id``, ``title`` and ``item_ids`` of each movie listed under several ids; the smallest id is kept.

    Movies are the same if their whole titles are, but for case and blanks, and end in a release year.
    """
    same = movies.filter(release_year("title").isNotNull()).groupBy(plain_name(F.col("title")).alias("name")).agg(
        F.min(F.struct("item_id", "title")).alias("kept"), F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    return same.filter(F.size("item_ids") > 1).select("kept.item_id", "kept.title", "item_ids")


def merge_duplicate_movies(movies: DataFrame, hist: DataFrame, out_dir: str) -> DataFrame:
    """Write the catalogue with one row per movie and the history under the kept ids; report the merged movies."""
    spark = movies.sparkSession
    write_table(duplicate_movies(movies), f"{out_dir}/merged_movies")
    merged = spark.read.parquet(f"{out_dir}/merged_movies")
    ids = merged.select(F.explode("item_ids").alias("item_id"), F.col("item_id").alias("kept_id"))
    write_table(movies.join(ids.filter("item_id <> kept_id"), "item_id", "left_anti"), f"{out_dir}/movies")
    renamed = hist.join(ids, "item_id", "left")
    write_table(renamed.withColumn("item_id", F.coalesce("kept_id", "item_id")).select(*hist.columns), f"{out_dir}/history")
    # Summed per user and then per movie, so no movie's ratings meet in one task.
    per_user = renamed.filter("kept_id IS NOT NULL").groupBy("kept_id", "user_id").agg(
        F.count("*").alias("n"), F.sum("rating").alias("rating"), (F.min("item_id") < F.max("item_id")).alias("twice"))
    stats = per_user.groupBy(F.col("kept_id").alias("item_id")).agg(
        F.sum("n").alias("n_ratings"), F.count("*").alias("n_users"), F.count_if("twice").alias("n_users_twice"),
        (F.sum("rating") / F.sum("n")).alias("mean_rating"))
    counts = [F.coalesce(name, F.lit(0)).alias(name) for name in ("n_ratings", "n_users", "n_users_twice")]
    return merged.join(stats, "item_id", "left").select("item_id", "title", "item_ids", *counts, "mean_rating")


def merge_duplicate_movies_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    return merge_duplicate_movies(read_table(spark, folder, "movies"), history(read_table(spark, folder, "ratings")),
                                  out_dir or new_output_dir(spark, "merge_duplicate_movies"))


# Reference SQL (DuckDB dialect) over the source tables registered as views.

LINK_MOVIES_TO_TITLES_SQL = r"""
WITH named AS (
  SELECT item_id, title, regexp_extract(trim(title, ' '), '(?s)^(.*)\(([0-9]{4})\)$', 2) AS year,
         trim(regexp_replace(lower(regexp_extract(trim(title, ' '), '(?s)^(.*)\(([0-9]{4})\)$', 1)), ' +', ' ', 'g'), ' ') AS name
  FROM movies),
movie AS (
  SELECT item_id, title, year, trim(CASE
    WHEN name LIKE '%, the' THEN 'the ' || left(name, length(name) - 5)
    WHEN name LIKE '%, an' THEN 'an ' || left(name, length(name) - 4)
    WHEN name LIKE '%, a' THEN 'a ' || left(name, length(name) - 3) ELSE name END, ' ') AS name
  FROM named),
entry AS (
  SELECT title_id, start_year AS year, trim(regexp_replace(lower(n), ' +', ' ', 'g'), ' ') AS name
  FROM (SELECT title_id, start_year, unnest([primary_title, original_title]) AS n FROM title_basics WHERE title_type <> 'tvEpisode')),
matched AS (
  SELECT m.item_id, count(DISTINCT e.title_id) AS n_matches, min(e.title_id) AS title_id
  FROM movie m JOIN entry e ON m.year <> '' AND m.year = e.year AND m.name = e.name GROUP BY 1)
SELECT m.item_id, m.title, coalesce(n_matches, 0) AS n_matches, CASE WHEN n_matches = 1 THEN x.title_id END AS title_id,
       avg_rating, num_votes
FROM movies m LEFT JOIN matched x USING (item_id)
LEFT JOIN (SELECT DISTINCT title_id, avg_rating, num_votes FROM title_ratings) r ON n_matches = 1 AND r.title_id = x.title_id
"""

MERGE_DUPLICATE_MOVIES_SQL = r"""
WITH same AS (
  SELECT min(item_id) AS item_id, min_by(title, item_id) AS title, list_sort(list(DISTINCT item_id)) AS item_ids
  FROM movies WHERE regexp_matches(trim(title, ' '), '\([0-9]{4}\)\s*$')
  GROUP BY trim(regexp_replace(lower(title), ' +', ' ', 'g'), ' ') HAVING count(DISTINCT item_id) > 1),
rated AS (SELECT s.item_id, h.user_id, h.item_id AS listed, h.rating
          FROM (SELECT item_id, unnest(item_ids) AS listed FROM same) s
          JOIN (SELECT DISTINCT * FROM ratings WHERE rating BETWEEN 0.5 AND 5.0) h ON h.item_id = s.listed),
twice AS (SELECT item_id, count(*) AS n FROM (SELECT item_id, user_id FROM rated GROUP BY 1, 2 HAVING count(DISTINCT listed) > 1) GROUP BY 1)
SELECT s.item_id, s.title, s.item_ids, count(r.user_id) AS n_ratings, count(DISTINCT r.user_id) AS n_users,
       coalesce(any_value(t.n), 0) AS n_users_twice, avg(r.rating) AS mean_rating
FROM same s LEFT JOIN rated r USING (item_id) LEFT JOIN twice t USING (item_id) GROUP BY 1, 2, 3
"""
