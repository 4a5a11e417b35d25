"""The first run over a new delivery: clean every source, account for its rows, analyse the catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.functions.text import NULL_MARKER
from reelwise.operators.cleaning import RATING_COLUMNS, with_reason
from reelwise.plans import history, songs, text_exports, titles
from reelwise.session import new_output_dir
from reelwise.sources.sinks import write_table
from reelwise.sources.tables import read_table


def marked_titles(basics: DataFrame) -> DataFrame:
    """The clean title catalogue with the text fields that the analyses read: missing values are marked."""
    return basics.select("title_id", *[F.coalesce(text, F.lit(NULL_MARKER)).alias(name) for name, text in (
        ("primary_title", F.col("primary_title")), ("start_year", F.col("start_year").cast("string")),
        ("genres", F.when(F.col("genres").isNotNull(), F.concat_ws(",", "genres"))))])


def clean_and_analyse_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write six clean tables with their quarantines and five analyses; return what became of each source's rows.

    Each source has its own folder under ``out_dir``, and the analyses lie in ``analyses``.
    They read the clean tables only. A rejected row is invalid or malformed, however often it
    occurs; a repeated row is a valid one whose clean row is there already.
    """
    out_dir = out_dir or new_output_dir(spark, "clean_and_analyse")
    source = {name: read_table(spark, folder, name) for name in ("ratings", "movies", "song_lines", "ratings_text", "title_basics", "title_ratings")}
    clean = {
        "ratings": history.load_ratings(spark, source["ratings"], source["movies"], f"{out_dir}/ratings"),
        "movies": history.load_movies_job(spark, folder, f"{out_dir}/movies"),
        "title_basics": titles.load_title_basics_job(spark, folder, f"{out_dir}/title_basics"),
        "title_ratings": titles.load_title_ratings_job(spark, folder, f"{out_dir}/title_ratings"),
        "song_lines": songs.parse_song_lines_job(spark, folder, f"{out_dir}/song_lines"),
        "ratings_text": text_exports.load_ratings_text(source["ratings_text"], f"{out_dir}/ratings_text"),
    }
    basics, votes = marked_titles(clean["title_basics"]), clean["title_ratings"].drop("in_catalogue")
    for name, analysis in {
        "genre_peak_years": songs.peak_years(clean["song_lines"]),
        "most_voted_titles": titles.most_voted_titles(basics, votes),
        "best_rated_titles": titles.best_rated_titles(basics, votes),
        "ratings_extremes": titles.ratings_extremes(votes),
        "top_titles_chart": titles.top_titles_chart(votes, basics),
    }.items():
        write_table(analysis, f"{out_dir}/analyses/{name}")

    def lines_equal(name: str, header: str) -> DataFrame:
        return source[name].filter(F.col("value") == header)

    headers = {"song_lines": lines_equal("song_lines", songs.HEADER_LINE),
               "ratings_text": lines_equal("ratings_text", ",".join(text_exports.RATING_FIELDS))}
    rejected = {"ratings": with_reason(source["ratings"].select(*RATING_COLUMNS), source["movies"]).filter("reason IS NOT NULL"),
                "song_lines": spark.read.parquet(f"{out_dir}/song_lines/song_lines_quarantine"),
                "ratings_text": spark.read.parquet(f"{out_dir}/ratings_text/quarantine")}
    counted = [rows.select(F.lit(name).alias("source"), F.lit(kind).alias("kind"))
               for kind, tables in (("n_read", source), ("n_header", headers), ("n_rejected", rejected), ("n_clean", clean))
               for name, rows in tables.items()]
    rows = spark.createDataFrame([(name, None) for name in clean], "source string, kind string")
    for part in counted:
        rows = rows.unionByName(part)
    kinds = {kind: F.count_if(F.col("kind") == kind) for kind in ("n_read", "n_header", "n_rejected", "n_clean")}
    return rows.groupBy("source").agg(*[F.coalesce(n, F.lit(0)).alias(kind) for kind, n in kinds.items()]).select(
        "source", "n_read", "n_header", "n_rejected",
        (F.col("n_read") - F.col("n_header") - F.col("n_rejected") - F.col("n_clean")).alias("n_repeated"), "n_clean")


# Reference SQL (DuckDB dialect) over the source tables registered as views.

TABLE_ROWS_SQL = """
WITH r AS (SELECT *, coalesce(rating BETWEEN 0.5 AND 5.0 AND rating * 2 = floor(rating * 2)
                              AND item_id IN (SELECT item_id FROM movies), false) AS valid FROM ratings)
SELECT 'ratings' AS source, count(*) AS n_read, 0 AS n_header, count(*) FILTER (NOT valid) AS n_rejected,
       count(*) FILTER (valid) - (SELECT count(*) FROM (SELECT DISTINCT * FROM r WHERE valid)) AS n_repeated,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM r WHERE valid)) AS n_clean FROM r
UNION ALL SELECT 'movies', count(*), 0, 0, 0, count(*) FROM movies
UNION ALL SELECT 'title_basics', count(*), 0, 0, count(*) - count(DISTINCT title_id), count(DISTINCT title_id) FROM title_basics
UNION ALL SELECT 'title_ratings', count(*), 0, 0, count(*) - count(DISTINCT title_id), count(DISTINCT title_id) FROM title_ratings
"""
