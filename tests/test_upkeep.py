"""Erasure, merged movies, related movies, model ageing and the first run, each against a plain version."""

import datetime as dt
import os
import random
import time

import pytest
from pyspark.sql import functions as F

from reelwise.operators import factorization as mf
from reelwise.operators.cleaning import history
from reelwise.plans import intake, links, songs, titles
from tests.compare import duck_rows, normalise, spark_rows

QUICK = mf.AlsSettings(rank=2, max_iter=1, num_blocks=2)
RATING = "user_id bigint, item_id bigint, rating double, rated_at timestamp, received_at timestamp"


def rated(spark, rows):
    """Rating rows made up for the test from (user, item, rating, day of 2023 or later)."""
    start = dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(u, i, r, start + dt.timedelta(days=d), start + dt.timedelta(days=d)) for u, i, r, d in rows], RATING)


def random_ratings(seed, n=600, users=30, items=12):
    rng = random.Random(seed)
    return [(rng.randrange(users), rng.choice([0, rng.randrange(items)]), rng.choice([None, 0.7, 2.0, 4.0, 4.5, 9.0]), rng.randrange(500))
            for _ in range(n)]


def test_movies_listed_twice_are_merged(spark, tmp_path):
    movies = [(5, "Night  Train (1999)", "Drama"), (3, " night train (1999) ", "(no genres listed)"), (9, "NIGHT TRAIN (1999)", "Comedy"),
              (1, "Night Train (2000)", "Drama"), (2, "Nïght Train (1999)", "Drama"), (4, "No Year", "Drama"), (6, "No Year", "Drama"),
              (7, "Unseen (1980)", "Drama"), (8, "unseen (1980)", "Drama")]
    catalogue = spark.createDataFrame(movies, "item_id bigint, title string, genres string")
    catalogue.write.parquet(f"{tmp_path}/movies.parquet")
    ratings = rated(spark, [(1, 3, 4.0, 1), (1, 5, 2.0, 1), (1, 5, 2.0, 1), (2, 9, 5.0, 2), (2, 9, 4.0, 3), (3, 4, 1.0, 1), (3, 5, None, 1), (4, 77, 3.0, 1)])
    ratings.write.parquet(f"{tmp_path}/ratings.parquet")
    got = spark_rows(links.merge_duplicate_movies_job(spark, str(tmp_path), f"{tmp_path}/out"))
    assert got == duck_rows(str(tmp_path), links.MERGE_DUPLICATE_MOVIES_SQL)
    assert got == normalise([(3, " night train (1999) ", [3, 5, 9], 4, 2, 1, 3.75), (7, "Unseen (1980)", [7, 8], 0, 0, 0, None)])
    assert sorted(r.item_id for r in spark.read.parquet(f"{tmp_path}/out/movies").collect()) == [1, 2, 3, 4, 6, 7]
    merged = spark.read.parquet(f"{tmp_path}/out/history").collect()
    assert sorted((r.user_id, r.item_id) for r in merged) == [(1, 3), (1, 3), (2, 3), (2, 3), (3, 4), (4, 77)]


def test_the_first_run_accounts_for_every_row_and_analyses_clean_tables(spark, odd, tmp_path):
    report = intake.clean_and_analyse_job(spark, odd, str(tmp_path / "run")).collect()
    assert all(r.n_read == r.n_header + r.n_rejected + r.n_repeated + r.n_clean and min(r[1:]) >= 0 for r in report)
    tables = ("ratings", "movies", "title_basics", "title_ratings")
    assert normalise(r for r in report if r.source in tables) == duck_rows(odd, intake.TABLE_ROWS_SQL)
    lines = {r.source: r for r in report if r.source not in tables}
    profile = songs.song_lines_profile_job(spark, odd).first()
    assert tuple(lines["song_lines"])[2:] == (profile.n_header, profile.n_empty + profile.n_malformed, 0, profile.n_songs)
    assert lines["ratings_text"].n_header > 0 and lines["ratings_text"].n_repeated > 0
    for job, name in ((songs.genre_peak_years_job, "genre_peak_years"), (titles.most_voted_titles_job, "most_voted_titles"),
                      (titles.best_rated_titles_job, "best_rated_titles"), (titles.ratings_extremes_job, "ratings_extremes"),
                      (titles.top_titles_chart_job, "top_titles_chart")):
        assert spark_rows(spark.read.parquet(f"{tmp_path}/run/analyses/{name}")) == spark_rows(job(spark, odd)), name


def test_the_first_run_reports_empty_sources(spark, odd, tmp_path):
    for name in ("ratings", "movies", "title_basics", "title_ratings", "song_lines", "ratings_text"):
        spark.read.parquet(f"{odd}/{name}.parquet").filter(F.lit(False)).write.parquet(f"{tmp_path}/{name}.parquet")
    report = intake.clean_and_analyse_job(spark, str(tmp_path), f"{tmp_path}/run").collect()
    assert len(report) == 6 and all(r[1:] == (0, 0, 0, 0, 0) for r in report)
