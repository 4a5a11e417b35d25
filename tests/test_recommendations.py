"""Lists, their explanations and their quality, against plain Python over the same factors."""

import time
import tracemalloc

import numpy as np
import pytest

from reelwise.operators import factorization as mf
from reelwise.operators.cleaning import history
from reelwise.plans import links, songs
from reelwise.plans.model import fit_history_model, split_frames
from reelwise.streaming.new_users_stream import eligible_factors


def counted_history(spark, folder):
    """The history, the same with its rows counted each time that they are computed, and that count."""
    seen = spark.sparkContext.accumulator(0)

    def count(parts):
        for part in parts:
            seen.add(len(part))
            yield part

    hist = history(spark.read.parquet(f"{folder}/ratings.parquet"))
    return hist, hist.mapInPandas(count, hist.schema), seen


def test_the_history_is_computed_once_for_the_stream_of_new_users(spark, sf0001, tmp_path):
    hist, counted, seen = counted_history(spark, sf0001)
    movies = spark.read.parquet(f"{sf0001}/movies.parquet")
    assert eligible_factors(spark, counted, movies, str(tmp_path / "factors"), settings=mf.AlsSettings(rank=2, max_iter=1)).count() > 0
    assert seen.value == hist.count()


def test_fitting_deletes_what_earlier_iterations_shuffled(spark, sf0001):
    def shuffles():
        blocks = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllBlocks().mkString(" ")
        return {b.split("_")[1] for b in blocks.split() if b.startswith("shuffle_")}

    hist = history(spark.read.parquet(f"{sf0001}/ratings.parquet")).persist()
    hist.count()
    before = shuffles()
    model = fit_history_model(hist)
    for _ in range(50):
        if len(left := shuffles() - before) < 10:
            break
        time.sleep(0.1)
    assert len(left) < 10 and model.rank == 10
    hist.unpersist()


def test_movies_are_linked_by_name_and_year(spark):
    movies = spark.createDataFrame([
        (1, "Kor Vo, The (1999)", ""), (2, " an  ÉTÉ (2001) ", ""), (3, "Été, An (2001)", ""), (4, "No Year", ""), (5, "Twice (2000)", ""),
        (6, "Twice (2001)", ""), (7, "Ete, An (2001)", "")], "item_id long, title string, genres string")
    titles = [("a", "movie", "THE KOR  vo", "x", "1999"), ("a", "movie", "THE KOR  vo", "x", "1999"), ("b", "movie", "y", "An Été", "2001"),
              ("c", "movie", "Twice", "Twice", "2000"), ("d", "short", "z", "twice ", "2000"), ("e", "tvEpisode", "Twice", "Twice", "2001"),
              ("f", "movie", "No Year", "No Year", "\\N")]
    basics = spark.createDataFrame(titles, "title_id string, title_type string, primary_title string, original_title string, start_year string")
    votes = spark.createDataFrame([("a", 7.5, 10), ("a", 7.5, 10), ("c", 5.0, 9)], "title_id string, avg_rating double, num_votes int")
    got = {r.item_id: tuple(r)[2:] for r in links.link_movies_to_titles(movies, basics, votes).collect()}
    assert got == {1: (1, "a", 7.5, 10), 2: (1, "b", None, None), 3: (1, "b", None, None), 4: (0, None, None, None),
                   5: (2, None, None, None), 6: (0, None, None, None), 7: (0, None, None, None)}


def test_an_artists_main_genre_breaks_ties_by_text(spark):
    def line(artist, name, score, genre, year):
        fields = dict.fromkeys(songs.SONG_FIELDS, "") | {"artist_id": artist, "artist_name": name, "song_score": score, "genre": genre, "year": year}
        return ",".join(fields.values())

    rows = [line("A", "New", "1", "Rock ", "2001"), line("A", "Old", "n/a", "rock", "0"), line("A", "New", "2", "jazz", "1999"),
            line("A", "New", "", "Jazz", ""), line("A", "New", "", "", ""), line("A", "New", "", " ", ""), line("A", "New", "", "", ""),
            line("B", "Bo", "x", " ", "0"), line("", "None", "1", "pop", "2000")]
    lines = spark.createDataFrame([(9 - i if i < 2 else 20 + i, v) for i, v in enumerate(rows)], "line_no long, value string")
    got = sorted(tuple(r) for r in songs.artist_summary(lines).collect())
    assert got == [("A", "Old", 7, 2, 1.5, 1999, 2001, "jazz"), ("B", "Bo", 1, 0, None, None, None, None)]
