"""Title catalogue jobs over ``title_basics`` (a text dump) and ``title_ratings``
(audience votes).

Rows equal in ``title_id`` are copies in both tables, so de-duplication shuffles on
``title_id`` alone; the join that follows reuses that partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.functions.text import NULL_MARKER, first_entry, list_entries, null_marker, whole_digits
from reelwise.operators.ranking import top_k, top_k_per_group
from reelwise.session import new_output_dir
from reelwise.sources.sinks import write_table
from reelwise.sources.tables import read_table

TITLE_COLUMNS = ["title_id", "title", "avg_rating", "num_votes"]


def _titles(basics: DataFrame) -> DataFrame:
    return basics.dropDuplicates(["title_id"])


def _votes(title_ratings: DataFrame) -> DataFrame:
    return title_ratings.dropDuplicates(["title_id"])


def titles_of_year(basics: DataFrame, title_ratings: DataFrame, year: str) -> DataFrame:
    """Titles whose start-year text equals ``year``, paired with their votes."""
    of_year = _titles(basics.filter(F.col("start_year") == F.lit(year)))
    return (of_year.join(_votes(title_ratings), "title_id")
            .select("title_id", F.col("primary_title").alias("title"), "avg_rating", "num_votes"))


def most_voted_titles(basics: DataFrame, title_ratings: DataFrame, year: str = "2001",
                      k: int = 16605) -> DataFrame:
    """One start year's titles with votes, the ``k`` most voted, ties by id."""
    return top_k(titles_of_year(basics, title_ratings, year),
                 [F.desc("num_votes"), F.asc("title_id")], k, position=None)


def best_rated_titles(basics: DataFrame, title_ratings: DataFrame, year: str = "2001",
                      votes_above: int = 10000, k: int = 16605) -> DataFrame:
    """One start year's titles with more than ``votes_above`` votes, best rated first."""
    voted = titles_of_year(basics, title_ratings, year).filter(F.col("num_votes") > votes_above)
    return top_k(voted, [F.desc("avg_rating"), F.asc("title_id")], k, position=None)


def ratings_extremes(title_ratings: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` rows by average rating and by votes, both descending as numbers."""
    votes = _votes(title_ratings)
    lists = []
    for column in ("avg_rating", "num_votes"):
        ranked = top_k(votes, [F.desc(column), F.asc("title_id")], n)
        lists.append(ranked.select(F.lit(column).alias("sorted_by"), "position", "title_id",
                                   "avg_rating", "num_votes"))
    return lists[0].unionByName(lists[1])


def raw_vote_lines(title_ratings: DataFrame) -> DataFrame:
    """The votes as the raw export holds them: every field as text, repeats kept,
    and the header line as one more row."""
    spark = title_ratings.sparkSession
    header = spark.range(1).select(F.lit("title_id").alias("title_id"),
                                   F.lit("avg_rating").alias("avg_rating_text"),
                                   F.lit("num_votes").alias("num_votes_text"))
    rows = title_ratings.select("title_id",
                                F.format_string("%.1f", "avg_rating").alias("avg_rating_text"),
                                F.col("num_votes").cast("string").alias("num_votes_text"))
    return header.unionByName(rows)


def ratings_extremes_text(title_ratings: DataFrame, n: int = 20) -> DataFrame:
    """The raw profile: each list sorted descending as text, so '9.5' beats '10.0'
    and the header row sorts first."""
    lines = raw_vote_lines(title_ratings)
    lists = []
    for name, column in (("avg_rating", "avg_rating_text"), ("num_votes", "num_votes_text")):
        ranked = top_k(lines, [F.desc(column), F.asc("title_id")], n)
        lists.append(ranked.select(F.lit(name).alias("sorted_by"), "position", "title_id",
                                   "avg_rating_text", "num_votes_text"))
    return lists[0].unionByName(lists[1])


def top_titles_chart(title_ratings: DataFrame, basics: DataFrame, min_votes: int = 800,
                     k: int = 100) -> DataFrame:
    """The ``k`` most voted titles with at least ``min_votes`` votes, numbered before
    the catalogue join, so a title missing from the catalogue leaves a gap.

    The ranked side holds at most ``k`` rows, which bounds its broadcast; the
    catalogue is de-duplicated only after the join, over the matching rows alone.
    """
    ranked = top_k(_votes(title_ratings).filter(F.col("num_votes") >= min_votes),
                   [F.desc("num_votes"), F.asc("title_id")], k)
    matched = (basics.select("title_id", "primary_title", "genres")
               .join(F.broadcast(ranked.select("title_id", "position", "avg_rating")), "title_id")
               .dropDuplicates(["title_id"]))
    return matched.select("position", "title_id", "avg_rating",
                          first_entry(null_marker("genres")).alias("genre"),
                          F.col("primary_title").alias("title"))


def clean_title_basics(basics: DataFrame) -> DataFrame:
    """Typed catalogue with real NULLs, one row per title."""
    def as_int(name: str):
        return F.when(whole_digits(name), F.col(name).try_cast("int"))

    return _titles(basics).select(
        "title_id", *[null_marker(c).alias(c) for c in ("title_type", "primary_title", "original_title")],
        F.when(F.col("is_adult") == "1", True).when(F.col("is_adult") == "0", False)
         .alias("is_adult"),
        as_int("start_year").alias("start_year"),
        as_int("end_year").alias("end_year"),
        as_int("runtime_minutes").alias("runtime_minutes"),
        F.when(F.col("genres") != F.lit(NULL_MARKER), list_entries("genres", ","))
         .alias("genres"),
    )


def clean_title_ratings(title_ratings: DataFrame, basics: DataFrame) -> DataFrame:
    """One row per voted title, flagged when the catalogue has no such id."""
    known = basics.select("title_id").distinct().withColumn("_known", F.lit(True))
    return (_votes(title_ratings).join(known, "title_id", "left")
            .select("title_id", "avg_rating", "num_votes",
                    F.coalesce("_known", F.lit(False)).alias("in_catalogue")))


def title_basics_profile(basics: DataFrame) -> DataFrame:
    """Per column: rows, missing markers and distinct values (exact text)."""
    columns = basics.columns
    long = basics.unpivot([], columns, "column_name", "value")
    per_value = long.groupBy("column_name", "value").agg(F.count("*").alias("n"))
    return per_value.groupBy("column_name").agg(
        F.sum("n").cast("bigint").alias("n_rows"),
        F.coalesce(F.sum(F.when(F.col("value") == F.lit(NULL_MARKER), F.col("n"))), F.lit(0))
         .cast("bigint").alias("n_missing"),
        F.count("*").cast("bigint").alias("n_distinct"),
    )


def _rated_titles(basics: DataFrame, title_ratings: DataFrame) -> DataFrame:
    return _titles(basics).join(_votes(title_ratings), "title_id", "left")


def titles_per_year(basics: DataFrame, title_ratings: DataFrame) -> DataFrame:
    """Titles, rated titles, votes and mean rating per four-digit start year."""
    titled = _rated_titles(basics.filter(whole_digits("start_year", 4)), title_ratings)
    return titled.groupBy(F.col("start_year").cast("int").alias("start_year")).agg(
        F.count("*").alias("n_titles"),
        F.count("num_votes").alias("n_rated"),
        F.coalesce(F.sum("num_votes"), F.lit(0)).cast("bigint").alias("total_votes"),
        F.avg("avg_rating").alias("mean_avg_rating"),
    )


def _title_genres(df: DataFrame) -> DataFrame:
    listed = df.filter(F.col("genres") != F.lit(NULL_MARKER))
    return listed.withColumn("genre", F.explode(F.array_distinct(list_entries("genres", ","))))


def genre_title_stats(basics: DataFrame, title_ratings: DataFrame) -> DataFrame:
    """Per listed genre: titles, rated titles, votes and the vote-weighted rating."""
    per_genre = _title_genres(_rated_titles(basics, title_ratings))
    weighted = F.col("avg_rating").cast("decimal(10,1)") * F.col("num_votes")
    return per_genre.groupBy("genre").agg(
        F.count("*").alias("n_titles"),
        F.count("num_votes").alias("n_rated"),
        F.coalesce(F.sum("num_votes"), F.lit(0)).cast("bigint").alias("total_votes"),
        F.try_divide(F.sum(weighted).cast("double"), F.sum("num_votes")).alias("weighted_rating"),
    )


def top_titles_per_year(basics: DataFrame, title_ratings: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most voted titles of every four-digit start year."""
    rated = (_titles(basics.filter(whole_digits("start_year", 4)))
             .join(_votes(title_ratings), "title_id"))
    ranked = top_k_per_group(rated.withColumn("start_year", F.col("start_year").cast("int")),
                             ["start_year"], [F.desc("num_votes"), F.asc("title_id")], k)
    return ranked.select("start_year", "position", "title_id",
                         F.col("primary_title").alias("title"), "avg_rating", "num_votes")


def top_titles_per_genre(basics: DataFrame, title_ratings: DataFrame, votes_above: int = 10000,
                         k: int = 10) -> DataFrame:
    """The ``k`` best-rated titles of every genre among those above ``votes_above`` votes."""
    voted = _titles(basics).join(_votes(title_ratings).filter(F.col("num_votes") > votes_above),
                                 "title_id")
    ranked = top_k_per_group(_title_genres(voted), ["genre"],
                             [F.desc("avg_rating"), F.desc("num_votes"), F.asc("title_id")], k)
    return ranked.select("genre", "position", "title_id", F.col("primary_title").alias("title"),
                         "avg_rating", "num_votes")


def title_type_vote_stats(basics: DataFrame, title_ratings: DataFrame) -> DataFrame:
    """Per kind of title (movie, short, tvSeries, ...): titles, rated titles, votes
    and the vote-weighted rating."""
    rated = _rated_titles(basics, title_ratings)
    weighted = F.col("avg_rating").cast("decimal(10,1)") * F.col("num_votes")
    return rated.groupBy("title_type").agg(
        F.count("*").alias("n_titles"),
        F.count("num_votes").alias("n_rated"),
        F.coalesce(F.sum("num_votes"), F.lit(0)).cast("bigint").alias("total_votes"),
        F.try_divide(F.sum(weighted).cast("double"), F.sum("num_votes")).alias("weighted_rating"),
    )


VOTE_PERCENTILES = [0.5, 0.9, 0.99, 0.999]


def approx_vote_percentiles(title_ratings: DataFrame, percentiles: list[float] = VOTE_PERCENTILES,
                            accuracy: int = 10000) -> DataFrame:
    """Vote counts at the given percentiles, from mergeable quantile sketches
    (rank error at most 1/accuracy of the row count)."""
    values = F.percentile_approx("num_votes", percentiles, accuracy)
    table = _votes(title_ratings).agg(values.alias("v"))
    pairs = F.arrays_zip(F.array(*[F.lit(p) for p in percentiles]).alias("p"), F.col("v").alias("x"))
    return (table.select(F.explode(pairs).alias("e"))
            .select(F.col("e.p").cast("double").alias("p"),
                    F.col("e.x").cast("int").alias("num_votes_at_p")))


# Loaders of the form job(spark, folder).

def most_voted_titles_job(spark: SparkSession, folder: str) -> DataFrame:
    return most_voted_titles(read_table(spark, folder, "title_basics"),
                             read_table(spark, folder, "title_ratings"))


def best_rated_titles_job(spark: SparkSession, folder: str) -> DataFrame:
    return best_rated_titles(read_table(spark, folder, "title_basics"),
                             read_table(spark, folder, "title_ratings"))


def ratings_extremes_job(spark: SparkSession, folder: str) -> DataFrame:
    return ratings_extremes(read_table(spark, folder, "title_ratings"))


def ratings_extremes_text_job(spark: SparkSession, folder: str) -> DataFrame:
    return ratings_extremes_text(read_table(spark, folder, "title_ratings"))


def top_titles_chart_job(spark: SparkSession, folder: str) -> DataFrame:
    return top_titles_chart(read_table(spark, folder, "title_ratings"),
                            read_table(spark, folder, "title_basics"))


def load_title_basics_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the cleaned catalogue and a report of repeated rows removed; return the
    written table."""
    out_dir = out_dir or new_output_dir(spark, "load_title_basics")
    basics = read_table(spark, folder, "title_basics")
    write_table(clean_title_basics(basics), f"{out_dir}/title_basics")
    cleaned = spark.read.parquet(f"{out_dir}/title_basics")
    report = basics.agg(F.count("*").alias("n_rows")).select(
        "n_rows", cleaned.select(F.count("*")).scalar().alias("n_titles"))
    write_table(report.withColumn("n_repeats_removed", F.col("n_rows") - F.col("n_titles")),
                f"{out_dir}/title_basics_report")
    return cleaned


def load_title_ratings_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or new_output_dir(spark, "load_title_ratings")
    cleaned = clean_title_ratings(read_table(spark, folder, "title_ratings"),
                                  read_table(spark, folder, "title_basics"))
    write_table(cleaned, f"{out_dir}/title_ratings")
    return spark.read.parquet(f"{out_dir}/title_ratings")


def title_basics_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    return title_basics_profile(read_table(spark, folder, "title_basics"))


def titles_per_year_job(spark: SparkSession, folder: str) -> DataFrame:
    return titles_per_year(read_table(spark, folder, "title_basics"),
                           read_table(spark, folder, "title_ratings"))


def genre_title_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    return genre_title_stats(read_table(spark, folder, "title_basics"),
                             read_table(spark, folder, "title_ratings"))


def top_titles_per_year_job(spark: SparkSession, folder: str) -> DataFrame:
    return top_titles_per_year(read_table(spark, folder, "title_basics"),
                               read_table(spark, folder, "title_ratings"))


def top_titles_per_genre_job(spark: SparkSession, folder: str) -> DataFrame:
    return top_titles_per_genre(read_table(spark, folder, "title_basics"),
                                read_table(spark, folder, "title_ratings"))


def title_type_vote_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    return title_type_vote_stats(read_table(spark, folder, "title_basics"),
                                 read_table(spark, folder, "title_ratings"))


def approx_vote_percentiles_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_vote_percentiles(read_table(spark, folder, "title_ratings"))


# Reference SQL (DuckDB dialect) stating what each job returns, over the source
# tables registered as views under their names.

MOST_VOTED_TITLES_SQL = r"""
WITH b AS (SELECT DISTINCT * FROM title_basics), r AS (SELECT DISTINCT * FROM title_ratings)
SELECT b.title_id, b.primary_title AS title, r.avg_rating, r.num_votes
FROM b JOIN r ON b.title_id = r.title_id
WHERE b.start_year = '2001'
ORDER BY r.num_votes DESC, b.title_id
LIMIT 16605
"""

BEST_RATED_TITLES_SQL = r"""
WITH b AS (SELECT DISTINCT * FROM title_basics), r AS (SELECT DISTINCT * FROM title_ratings)
SELECT b.title_id, b.primary_title AS title, r.avg_rating, r.num_votes
FROM b JOIN r ON b.title_id = r.title_id
WHERE b.start_year = '2001' AND r.num_votes > 10000
ORDER BY r.avg_rating DESC, b.title_id
LIMIT 16605
"""

RATINGS_EXTREMES_SQL = r"""
WITH r AS (SELECT DISTINCT * FROM title_ratings),
a AS (SELECT 'avg_rating' AS sorted_by,
             CAST(row_number() OVER (ORDER BY avg_rating DESC, title_id) - 1 AS INT) AS position,
             title_id, avg_rating, num_votes FROM r),
v AS (SELECT 'num_votes' AS sorted_by,
             CAST(row_number() OVER (ORDER BY num_votes DESC, title_id) - 1 AS INT) AS position,
             title_id, avg_rating, num_votes FROM r)
SELECT * FROM a WHERE position < 20
UNION ALL
SELECT * FROM v WHERE position < 20
"""

RATINGS_EXTREMES_TEXT_SQL = r"""
WITH t AS (
  SELECT title_id, printf('%.1f', avg_rating) AS avg_rating_text,
         CAST(num_votes AS VARCHAR) AS num_votes_text
  FROM title_ratings
  UNION ALL SELECT 'title_id', 'avg_rating', 'num_votes'),
a AS (SELECT 'avg_rating' AS sorted_by,
             CAST(row_number() OVER (ORDER BY avg_rating_text DESC, title_id) - 1 AS INT) AS position,
             title_id, avg_rating_text, num_votes_text FROM t),
v AS (SELECT 'num_votes' AS sorted_by,
             CAST(row_number() OVER (ORDER BY num_votes_text DESC, title_id) - 1 AS INT) AS position,
             title_id, avg_rating_text, num_votes_text FROM t)
SELECT * FROM a WHERE position < 20
UNION ALL
SELECT * FROM v WHERE position < 20
"""

TOP_TITLES_CHART_SQL = r"""
WITH r AS (SELECT DISTINCT * FROM title_ratings),
ranked AS (SELECT title_id, avg_rating,
                  CAST(row_number() OVER (ORDER BY num_votes DESC, title_id) - 1 AS INT) AS position
           FROM r WHERE num_votes >= 800),
b AS (SELECT DISTINCT title_id, primary_title, genres FROM title_basics)
SELECT ranked.position, ranked.title_id, ranked.avg_rating,
       CASE WHEN b.genres = '\N' THEN NULL ELSE split_part(b.genres, ',', 1) END AS genre,
       b.primary_title AS title
FROM ranked JOIN b ON ranked.title_id = b.title_id
WHERE ranked.position < 100
"""

LOAD_TITLE_BASICS_SQL = r"""
SELECT DISTINCT title_id, title_type, primary_title, original_title,
       CASE is_adult WHEN '1' THEN true WHEN '0' THEN false END AS is_adult,
       CASE WHEN regexp_full_match(start_year, '[0-9]+') THEN TRY_CAST(start_year AS INT) END AS start_year,
       CASE WHEN regexp_full_match(end_year, '[0-9]+') THEN TRY_CAST(end_year AS INT) END AS end_year,
       CASE WHEN regexp_full_match(runtime_minutes, '[0-9]+') THEN TRY_CAST(runtime_minutes AS INT) END
         AS runtime_minutes,
       CASE WHEN genres = '\N' THEN NULL ELSE string_split(genres, ',') END AS genres
FROM title_basics
"""

LOAD_TITLE_RATINGS_SQL = r"""
WITH r AS (SELECT DISTINCT * FROM title_ratings), b AS (SELECT DISTINCT title_id FROM title_basics)
SELECT r.title_id, r.avg_rating, r.num_votes, b.title_id IS NOT NULL AS in_catalogue
FROM r LEFT JOIN b ON r.title_id = b.title_id
"""

TITLE_BASICS_PROFILE_SQL = r"""
WITH long AS (UNPIVOT title_basics ON COLUMNS(*) INTO NAME column_name VALUE value)
SELECT column_name, count(*) AS n_rows, count(*) FILTER (WHERE value = '\N') AS n_missing,
       count(DISTINCT value) AS n_distinct
FROM long GROUP BY column_name
"""

TITLES_PER_YEAR_SQL = r"""
WITH b AS (SELECT DISTINCT * FROM title_basics), r AS (SELECT DISTINCT * FROM title_ratings)
SELECT CAST(b.start_year AS INT) AS start_year, count(*) AS n_titles, count(r.num_votes) AS n_rated,
       CAST(coalesce(sum(r.num_votes), 0) AS BIGINT) AS total_votes, avg(r.avg_rating) AS mean_avg_rating
FROM b LEFT JOIN r ON b.title_id = r.title_id
WHERE regexp_full_match(b.start_year, '[0-9]{4}')
GROUP BY 1
"""

GENRE_TITLE_STATS_SQL = r"""
WITH b AS (SELECT DISTINCT * FROM title_basics), r AS (SELECT DISTINCT * FROM title_ratings),
g AS (SELECT DISTINCT title_id, genre FROM (
        SELECT title_id, unnest(string_split(genres, ',')) AS genre FROM b WHERE genres <> '\N'))
SELECT g.genre, count(*) AS n_titles, count(r.num_votes) AS n_rated,
       CAST(coalesce(sum(r.num_votes), 0) AS BIGINT) AS total_votes,
       sum(r.avg_rating * r.num_votes) / sum(r.num_votes) AS weighted_rating
FROM g LEFT JOIN r ON g.title_id = r.title_id
GROUP BY g.genre
"""

TOP_TITLES_PER_YEAR_SQL = r"""
WITH b AS (SELECT DISTINCT * FROM title_basics), r AS (SELECT DISTINCT * FROM title_ratings),
j AS (SELECT CAST(b.start_year AS INT) AS start_year, b.title_id, b.primary_title AS title,
             r.avg_rating, r.num_votes
      FROM b JOIN r ON b.title_id = r.title_id
      WHERE regexp_full_match(b.start_year, '[0-9]{4}')),
k AS (SELECT *, CAST(row_number() OVER (PARTITION BY start_year ORDER BY num_votes DESC, title_id) - 1
                     AS INT) AS position FROM j)
SELECT start_year, position, title_id, title, avg_rating, num_votes FROM k WHERE position < 10
"""

TOP_TITLES_PER_GENRE_SQL = r"""
WITH b AS (SELECT DISTINCT * FROM title_basics), r AS (SELECT DISTINCT * FROM title_ratings),
g AS (SELECT DISTINCT title_id, primary_title, genre FROM (
        SELECT title_id, primary_title, unnest(string_split(genres, ',')) AS genre
        FROM b WHERE genres <> '\N')),
j AS (SELECT g.genre, g.title_id, g.primary_title AS title, r.avg_rating, r.num_votes
      FROM g JOIN r ON g.title_id = r.title_id WHERE r.num_votes > 10000),
k AS (SELECT *, CAST(row_number() OVER (PARTITION BY genre
                     ORDER BY avg_rating DESC, num_votes DESC, title_id) - 1 AS INT) AS position FROM j)
SELECT genre, position, title_id, title, avg_rating, num_votes FROM k WHERE position < 10
"""

TITLE_TYPE_VOTE_STATS_SQL = r"""
WITH b AS (SELECT DISTINCT * FROM title_basics), r AS (SELECT DISTINCT * FROM title_ratings)
SELECT b.title_type, count(*) AS n_titles, count(r.num_votes) AS n_rated,
       CAST(coalesce(sum(r.num_votes), 0) AS BIGINT) AS total_votes,
       sum(r.avg_rating * r.num_votes) / sum(r.num_votes) AS weighted_rating
FROM b LEFT JOIN r ON b.title_id = r.title_id
GROUP BY b.title_type
"""
