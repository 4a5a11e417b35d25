"""Song export jobs over ``song_lines``: one raw comma-separated line per row.

A field may be quoted, with doubled quotes inside; artist places hold commas, so the
lines are parsed with Spark's CSV parser (``from_csv``) rather than split on bare
commas. Header lines recur mid-file and are dropped wherever they appear.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.functions.text import is_plain_number, whole_digits
from reelwise.operators.ranking import top_k
from reelwise.session import new_output_dir
from reelwise.sources.sinks import write_table
from reelwise.sources.tables import read_table

# The 35 field names of the song export, in file order; joined with commas they
# form its header line.
SONG_FIELDS = [
    "song_id", "artist_id", "artist_name", "artist_location", "artist_latitude",
    "artist_longitude", "artist_familiarity", "artist_popularity", "release_id",
    "release_name", "duration", "end_of_fade_in", "start_of_fade_out", "tempo",
    "tempo_confidence", "loudness", "key", "key_confidence", "mode", "mode_confidence",
    "time_signature", "time_signature_confidence", "bars_count", "song_score",
    "beats_count", "sections_count", "segments_count", "tatums_count", "terms_count",
    "genre", "genre_weight", "similar_count", "label", "title", "year",
]
HEADER_LINE = ",".join(SONG_FIELDS)

_CORRUPT = "_corrupt_record"
LINE_SCHEMA = ", ".join(f"`{name}` STRING" for name in SONG_FIELDS + [_CORRUPT])
CSV_LINE_OPTIONS = {"sep": ",", "quote": '"', "escape": '"', "mode": "PERMISSIVE",
                    "columnNameOfCorruptRecord": _CORRUPT}

# Line kinds.
HEADER = "header"
EMPTY = "empty"
FIELD_COUNT = "field_count"
SONG = "song"

# Fields a song keeps: name in the export -> column name.
SONG_COLUMNS = {"song_id": "song_id", "artist_id": "artist_id", "artist_name": "artist_name",
                "song_score": "score_text", "genre": "genre", "title": "title", "year": "year_text"}

# Scores sum exactly in this type; the few that are too long for it sum as doubles.
SCORE_SUM = "decimal(38,12)"


def score_total():
    exact = F.col("score_text").try_cast(SCORE_SUM)
    rest = F.when(exact.isNull(), F.col("score_text").cast("double"))
    return F.coalesce(F.sum(exact).cast("double"), F.lit(0.0)) + F.coalesce(F.sum(rest), F.lit(0.0))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every line with its ``kind`` and, for songs, the unquoted text fields.

    A parsed empty field comes back as NULL; it is restored to '' so text is kept
    exactly as stored.
    """
    parsed = lines.select("line_no", "value",
                          F.from_csv("value", LINE_SCHEMA, CSV_LINE_OPTIONS).alias("f"))
    kind = (F.when(F.col("value") == F.lit(HEADER_LINE), F.lit(HEADER))
             .when(F.col("value") == "", F.lit(EMPTY))
             .when(F.col(f"f.{_CORRUPT}").isNotNull(), F.lit(FIELD_COUNT))
             .otherwise(F.lit(SONG)))
    fields = [F.coalesce(F.col(f"f.{src}"), F.lit("")).alias(dst) for src, dst in SONG_COLUMNS.items()]
    return parsed.select("line_no", "value", kind.alias("kind"), *fields)


def typed_songs(lines: DataFrame) -> DataFrame:
    """Song rows with all their fields, and a numeric score and year where the text allows one."""
    song = classify_lines(lines).filter(F.col("kind") == SONG)
    score = F.when(is_plain_number("score_text"), F.col("score_text").cast("double"))
    year = F.when(whole_digits("year_text", 4) & (F.col("year_text") != "0000"),
                  F.col("year_text").cast("int"))
    return song.withColumns({"score": score, "year": year})


def songs(lines: DataFrame) -> DataFrame:
    """The song table."""
    return typed_songs(lines).select("line_no", "song_id", "score_text", "score", "genre", "title", "year_text", "year")


def quarantined_lines(lines: DataFrame) -> DataFrame:
    """Lines that are neither songs nor headers, with the reason."""
    return (classify_lines(lines).filter(F.col("kind").isin(EMPTY, FIELD_COUNT))
            .select("line_no", "value", F.col("kind").alias("reason")))


def genre_peak_years(lines: DataFrame, genre: str = "hip hop", pool: int = 1000, skip: int = 2,
                     k: int = 12) -> DataFrame:
    """Years in which ``genre`` scores highest among the top-ranked songs.

    Songs with a plain-number score are ranked by (score, genre, title, year) compared
    as text, all descending; the first ``pool`` are taken and the first ``skip``
    dropped. Only then are unknown years (text '0') and other genres removed, and
    the scores summed per year. Filtering earlier would change the pool.
    """
    return peak_years(songs(lines), genre, pool, skip, k)


def peak_years(song_table: DataFrame, genre: str = "hip hop", pool: int = 1000, skip: int = 2, k: int = 12) -> DataFrame:
    """``genre_peak_years`` from the song table instead of the raw lines."""
    numeric = song_table.filter(is_plain_number("score_text"))
    ranked = top_k(numeric, [F.desc("score_text"), F.desc("genre"), F.desc("title"),
                             F.desc("year_text")], pool - skip, position=None, skip=skip)
    chosen = ranked.filter((F.col("year_text") != "0") & (F.col("genre") == F.lit(genre)))
    totals = chosen.groupBy("year_text").agg(
        score_total().alias("total_score"))
    return top_k(totals, [F.desc("total_score"), F.asc("year_text")], k, position=None)


def genre_year_scores(lines: DataFrame) -> DataFrame:
    """Song count and total score per (genre, year) over the whole export; genre is
    trimmed and lower-cased, years must be four digits."""
    usable = songs(lines).filter(is_plain_number("score_text") & whole_digits("year_text", 4)
                                 & (F.col("year_text") != "0"))
    keyed = usable.select(F.lower(F.trim("genre")).alias("genre"),
                          F.col("year_text").cast("int").alias("year"), "score_text")
    return (keyed.filter(F.col("genre") != "").groupBy("genre", "year").agg(
        F.count("*").alias("n_songs"),
        score_total().alias("total_score")))


def artist_summary(lines: DataFrame) -> DataFrame:
    """One profile per artist: name on the first line, songs, mean score, years, and main genre.

    The main genre is that of most songs, without regard to case and outer blanks; ties go to
    the first by code point. Songs are combined per artist and genre first, so an artist's
    songs never meet in one task.
    """
    genre = F.lower(F.trim("genre"))
    per_genre = (typed_songs(lines).filter(F.col("artist_id") != "").groupBy("artist_id", genre.alias("genre")).agg(
        F.min(F.struct("line_no", "artist_name")).alias("first"), F.count("*").alias("songs"), F.count("score").alias("scored"),
        F.sum("score").alias("score"), F.min("year").alias("first_year"), F.max("year").alias("last_year")))
    main = F.min(F.when(F.col("genre") != "", F.struct(-F.col("songs"), "genre")))
    return per_genre.groupBy("artist_id").agg(
        F.min("first")["artist_name"].alias("artist_name"), F.sum("songs").alias("n_songs"), F.sum("scored").alias("n_scored"),
        F.try_divide(F.sum("score"), F.sum("scored")).alias("mean_score"), F.min("first_year").alias("first_year"),
        F.max("last_year").alias("last_year"), main["genre"].alias("main_genre"))


def top_songs(lines: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` highest-scoring songs, scores compared as numbers, ties by line."""
    scored = songs(lines).filter(F.col("score").isNotNull())
    ranked = top_k(scored, [F.desc("score"), F.asc("line_no")], k)
    return ranked.select("position", "line_no", "song_id", "score", "genre", "title", "year_text")


def song_lines_profile(lines: DataFrame) -> DataFrame:
    """One-row profile: lines, headers, empty and malformed lines, songs, usable
    scores and unknown years."""
    c = classify_lines(lines)
    is_song = F.col("kind") == SONG

    def n(cond):
        return F.count(F.when(cond, 1))

    return c.agg(
        F.count("*").alias("n_lines"),
        n(F.col("kind") == HEADER).alias("n_header"),
        n(F.col("kind") == EMPTY).alias("n_empty"),
        n(F.col("kind") == FIELD_COUNT).alias("n_malformed"),
        n(is_song).alias("n_songs"),
        n(is_song & is_plain_number("score_text")).alias("n_numeric_score"),
        n(is_song & (F.col("year_text") == "0")).alias("n_unknown_year"),
    )


def parse_song_lines_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the song table and the quarantine of malformed lines; return the songs."""
    out_dir = out_dir or new_output_dir(spark, "parse_song_lines")
    lines = read_table(spark, folder, "song_lines")
    write_table(songs(lines), f"{out_dir}/songs")
    write_table(quarantined_lines(lines), f"{out_dir}/song_lines_quarantine")
    return spark.read.parquet(f"{out_dir}/songs")


def genre_peak_years_job(spark: SparkSession, folder: str) -> DataFrame:
    return genre_peak_years(read_table(spark, folder, "song_lines"))


def genre_year_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    return genre_year_scores(read_table(spark, folder, "song_lines"))


def artist_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return artist_summary(read_table(spark, folder, "song_lines"))


def top_songs_job(spark: SparkSession, folder: str) -> DataFrame:
    return top_songs(read_table(spark, folder, "song_lines"))


def song_lines_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    return song_lines_profile(read_table(spark, folder, "song_lines"))


# Reference SQL (DuckDB dialect). A field is either quoted, with doubled quotes
# inside, or a run of characters without comma or quote; a line is well formed when
# it is a comma-separated sequence of such fields.
_FIELD = r'"(?:[^"]|"")*"|[^,"]*'
_WELL_FORMED = f"(?:{_FIELD})(?:,(?:{_FIELD}))*"


def _unquoted(i: int) -> str:
    return f"""CASE WHEN starts_with(raw[{i}], '"') THEN replace(raw[{i}][2:-2], '""', '"') ELSE raw[{i}] END"""


_SONGS_CTE = f"""
WITH k AS (
  SELECT line_no, value, regexp_extract_all(value || ',', '({_FIELD}),', 1) AS raw FROM song_lines),
c AS (
  SELECT line_no, value, raw,
         CASE WHEN value = '{HEADER_LINE}' THEN 'header'
              WHEN value = '' THEN 'empty'
              WHEN NOT regexp_full_match(value, '{_WELL_FORMED}') OR len(raw) <> 35 THEN 'field_count'
              ELSE 'song' END AS kind
  FROM k),
songs AS (
  SELECT line_no, {_unquoted(1)} AS song_id, {_unquoted(2)} AS artist_id, {_unquoted(3)} AS artist_name,
         {_unquoted(24)} AS score_text, {_unquoted(30)} AS genre,
         {_unquoted(34)} AS title, {_unquoted(35)} AS year_text
  FROM c WHERE kind = 'song')
"""

_PLAIN_NUMBER_SQL = r"regexp_full_match(score_text, '-?[0-9]+(\.[0-9]+)?')"

PARSE_SONG_LINES_SQL = _SONGS_CTE + f"""
SELECT line_no, song_id, score_text,
       CASE WHEN {_PLAIN_NUMBER_SQL} THEN CAST(score_text AS DOUBLE) END AS score,
       genre, title, year_text,
       CASE WHEN regexp_full_match(year_text, '[0-9]{{4}}') AND year_text <> '0000'
            THEN CAST(year_text AS INT) END AS year
FROM songs
"""

GENRE_PEAK_YEARS_SQL = _SONGS_CTE + f"""
, pool AS (
  SELECT * FROM songs WHERE {_PLAIN_NUMBER_SQL}
  ORDER BY score_text DESC, genre DESC, title DESC, year_text DESC
  LIMIT 998 OFFSET 2),
totals AS (
  SELECT year_text, CAST(sum(CAST(score_text AS DECIMAL(38,12))) AS DOUBLE) AS total_score
  FROM pool WHERE year_text <> '0' AND genre = 'hip hop' GROUP BY year_text)
SELECT year_text, total_score FROM totals ORDER BY total_score DESC, year_text LIMIT 12
"""

GENRE_YEAR_SCORES_SQL = _SONGS_CTE + f"""
SELECT lower(trim(genre)) AS genre, CAST(year_text AS INT) AS year, count(*) AS n_songs,
       CAST(sum(CAST(score_text AS DECIMAL(38,12))) AS DOUBLE) AS total_score
FROM songs
WHERE {_PLAIN_NUMBER_SQL} AND regexp_full_match(year_text, '[0-9]{{4}}') AND year_text <> '0'
  AND trim(genre) <> ''
GROUP BY 1, 2
"""

TOP_SONGS_SQL = _SONGS_CTE + f"""
, ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY CAST(score_text AS DOUBLE) DESC, line_no) - 1 AS INT) AS position,
         line_no, song_id, CAST(score_text AS DOUBLE) AS score, genre, title, year_text
  FROM songs WHERE {_PLAIN_NUMBER_SQL})
SELECT * FROM ranked WHERE position < 100
"""

ARTIST_SUMMARY_SQL = _SONGS_CTE + f"""
, s AS (
  SELECT *, CASE WHEN {_PLAIN_NUMBER_SQL} THEN CAST(score_text AS DOUBLE) END AS score, lower(trim(genre, ' ')) AS plain_genre,
         CASE WHEN regexp_full_match(year_text, '[0-9]{{4}}') AND year_text <> '0000' THEN CAST(year_text AS INT) END AS year
  FROM songs WHERE artist_id <> ''),
g AS (
  SELECT artist_id, plain_genre, row_number() OVER (PARTITION BY artist_id ORDER BY count(*) DESC, plain_genre) AS place
  FROM s WHERE plain_genre <> '' GROUP BY artist_id, plain_genre)
SELECT s.artist_id, arg_min(artist_name, line_no) AS artist_name, count(*) AS n_songs, count(score) AS n_scored,
       avg(score) AS mean_score, min(year) AS first_year, max(year) AS last_year, any_value(g.plain_genre) AS main_genre
FROM s LEFT JOIN g ON s.artist_id = g.artist_id AND g.place = 1 GROUP BY s.artist_id
"""

SONG_LINES_PROFILE_SQL = _SONGS_CTE + f"""
SELECT count(*) AS n_lines,
       count(*) FILTER (WHERE kind = 'header') AS n_header,
       count(*) FILTER (WHERE kind = 'empty') AS n_empty,
       count(*) FILTER (WHERE kind = 'field_count') AS n_malformed,
       count(*) FILTER (WHERE kind = 'song') AS n_songs,
       count(*) FILTER (WHERE kind = 'song'
                        AND regexp_full_match({_unquoted(24)}, '-?[0-9]+(\\.[0-9]+)?')) AS n_numeric_score,
       count(*) FILTER (WHERE kind = 'song' AND {_unquoted(35)} = '0') AS n_unknown_year
FROM c
"""
