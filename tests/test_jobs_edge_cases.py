"""Job semantics on small made-up tables with the awkward cases spelled out."""

import datetime as dt
import os
from reelwise.plans import ratings as rating_plans
from reelwise.plans import songs, titles

UTC = dt.timezone.utc


def _basics(spark, rows):
    schema = ("title_id string, title_type string, primary_title string, original_title string, "
              "is_adult string, start_year string, end_year string, runtime_minutes string, genres string")
    return spark.createDataFrame(rows, schema)


def test_chart_numbers_before_the_join_and_leaves_gaps(spark):
    votes = spark.createDataFrame([("t1", 7.0, 900), ("t2", 6.0, 850), ("t3", 5.0, 800), ("t4", 9.0, 799),
                                   ("t1", 7.0, 900)], "title_id string, avg_rating double, num_votes int")
    basics = _basics(spark, [("t1", "movie", "One", "One", "0", "2001", "\\N", "90", "Drama,Crime"),
                             ("t3", "movie", "Three", "Three", "0", "\\N", "\\N", "\\N", "\\N"),
                             ("t3", "movie", "Three", "Three", "0", "\\N", "\\N", "\\N", "\\N")])
    rows = titles.top_titles_chart(votes, basics).orderBy("position").collect()
    assert [(r.position, r.title_id, r.genre) for r in rows] == [(0, "t1", "Drama"), (2, "t3", None)]


def test_vote_bounds(spark):
    votes = spark.createDataFrame([("a", 5.0, 10000), ("b", 6.0, 10001)],
                                  "title_id string, avg_rating double, num_votes int")
    basics = _basics(spark, [("a", "movie", "A", "A", "0", "2001", "\\N", "1", "Drama"),
                             ("b", "movie", "B", "B", "0", "2001", "\\N", "1", "Drama")])
    assert [r.title_id for r in titles.best_rated_titles(basics, votes).collect()] == ["b"]


def test_genre_peak_years_filters_only_after_the_pool(spark):
    header = songs.HEADER_LINE

    def line(score, genre, year, title="t"):
        fields = ["x"] * 35
        fields[23], fields[29], fields[33], fields[34] = score, genre, title, year
        return ",".join(fields)

    # Export lines made up for the test, with a repeated header, an empty line and a
    # line cut short.
    values = [header, line("9", "rock", "2000"), line("8", "rock", "2000"), line("7", "hip hop", "2001"),
              line("6", "hip hop", "0"), line("5", "hip hop", "2002"), header, "", "a,b",
              line("4", "hip hop", "2003")]
    df = spark.createDataFrame(list(enumerate(values)), "line_no bigint, value string")
    rows = songs.genre_peak_years(df, pool=5, skip=2, k=12).collect()
    # The pool is the five best scores; the first two are dropped, year 0 is dropped
    # after that, and the song scoring 4 is outside the pool.
    assert sorted((r.year_text, r.total_score) for r in rows) == [("2001", 7.0), ("2002", 5.0)]
    profile = songs.song_lines_profile(df).first()
    assert (profile.n_header, profile.n_empty, profile.n_malformed, profile.n_songs) == (2, 1, 1, 6)


def test_item_rating_lists_keep_equal_values(spark):
    df = spark.createDataFrame([(1, 4.0), (1, 2.0), (1, 4.0), (2, 1.0)], "item_id bigint, rating double")
    got = {r.item_id: r.ratings for r in rating_plans.item_rating_lists(df).collect()}
    assert got == {1: [2.0, 4.0, 4.0], 2: [1.0]}


def test_keyed_upsert_replaces_rows_and_replays_cleanly(spark, tmp_path):
    from reelwise.sources.keyed import create_keyed_table, replace_rows, table_rows

    schema_df = spark.createDataFrame([(1, 2, 3.5)], "item_id bigint, n_ratings bigint, mean_rating double")
    path = str(tmp_path / "stats")
    create_keyed_table(spark, path, schema_df.schema, buckets=4)
    replace_rows(spark, path, spark.createDataFrame([(1, 2, 3.5), (2, 1, 4.0)], schema_df.schema),
                 ["item_id"])
    update = spark.createDataFrame([(1, 3, 3.0), (3, 1, 1.0)], schema_df.schema)
    replace_rows(spark, path, update, ["item_id"])
    replace_rows(spark, path, update, ["item_id"])
    rows = sorted(tuple(r) for r in table_rows(spark, path, schema_df.schema).collect())
    assert rows == [(1, 3, 3.0), (2, 1, 4.0), (3, 1, 1.0)]


def test_raw_vote_text_sorts_as_text_with_the_header_first(spark):
    votes = spark.createDataFrame([("t1", 9.5, 10), ("t2", 10.0, 900), ("t3", 8.0, 1000), ("t1", 9.5, 10)],
                                  "title_id string, avg_rating double, num_votes int")
    rows = titles.ratings_extremes_text(votes, n=5).collect()
    by_rating = [(r.title_id, r.avg_rating_text) for r in sorted(rows, key=lambda r: r.position)
                 if r.sorted_by == "avg_rating"]
    assert by_rating == [("title_id", "avg_rating"), ("t1", "9.5"), ("t1", "9.5"), ("t3", "8.0"), ("t2", "10.0")]
    by_votes = [r.num_votes_text for r in sorted(rows, key=lambda r: r.position) if r.sorted_by == "num_votes"]
    assert by_votes == ["num_votes", "900", "1000", "10", "10"]


def test_unknown_user_is_offered_every_movie(spark):
    movies = spark.createDataFrame([(1, "A", "Drama"), (2, "B", "Comedy")], "item_id bigint, title string, genres string")
    new = spark.createDataFrame([(7, 1, 4.0, dt.datetime(2024, 12, 1, tzinfo=UTC)),
                                 (7, 1, 4.0, dt.datetime(2024, 12, 2, tzinfo=UTC))],
                                "user_id bigint, item_id bigint, rating double, rated_at timestamp")
    assert sorted(tuple(r) for r in rating_plans.candidate_pairs(movies, new).collect()) == [(7, 2)]
    assert sorted(tuple(r) for r in rating_plans.candidate_pairs(movies, new, user_id=99).collect()) == [
        (99, 1), (99, 2)]


def test_ratings_profile_counts_each_defect(spark):
    from reelwise.plans.profiles import ratings_profile

    t0, t1 = dt.datetime(2020, 1, 1, tzinfo=UTC), dt.datetime(2020, 1, 3, tzinfo=UTC)
    schema = "user_id bigint, item_id bigint, rating double, rated_at timestamp, received_at timestamp"
    # Rows made up for the test: a repeat, a null, an off-scale value, an unknown
    # item, a late arrival and a re-rated pair.
    rows = [(1, 1, 3.0, t0, t0), (1, 1, 3.0, t0, t0), (1, 1, 4.0, t1, t1), (2, 1, None, t0, t0),
            (2, 2, 6.0, t0, t0), (3, 9, 2.5, t0, t0), (3, 2, 2.5, t0, t1)]
    movies = spark.createDataFrame([(1, "A", "Drama"), (2, "B", "Comedy")],
                                   "item_id bigint, title string, genres string")
    p = ratings_profile(spark.createDataFrame(rows, schema), movies).first()
    assert (p.n_rows, p.n_distinct_rows, p.n_users, p.n_items) == (7, 6, 3, 3)
    assert (p.n_null_rating, p.n_off_scale, p.n_unknown_item) == (1, 1, 1)
    assert (p.n_repeated_pairs, p.n_late) == (1, 1)


def test_genre_year_scores_normalise_genre_case_and_blanks(spark):
    def line(score, genre, year):
        fields = ["x"] * 35
        fields[23], fields[29], fields[33], fields[34] = score, genre, "t", year
        return ",".join(fields)

    # Export lines made up for the test.
    values = [songs.HEADER_LINE, line("1.5", " Hip Hop", "2001"), line("2", "hip hop ", "2001"),
              line("3", "hip-hop", "2001"), line("4", "   ", "2001"), line("5", "rock", "0"),
              line("1e3", "rock", "2001"), line("6", "rock", "01")]
    df = spark.createDataFrame(list(enumerate(values)), "line_no bigint, value string")
    got = sorted(tuple(r) for r in songs.genre_year_scores(df).collect())
    assert got == [("hip hop", 2001, 2, 3.5), ("hip-hop", 2001, 1, 3.0)]


def test_title_markers_become_null_in_every_field_and_unvoted_genres_have_no_rating(spark):
    fields = ["title_id", "title_type", "primary_title", "original_title", "is_adult", "start_year", "end_year",
              "runtime_minutes", "genres"]
    basics = spark.createDataFrame([("tt1", "\\N", "\\N", "\\N", "\\N", "\\N", "\\N", "\\N", "Drama")], ", ".join(f"{f} string" for f in fields))
    assert tuple(titles.clean_title_basics(basics).first()) == ("tt1", *[None] * 7, ["Drama"])
    votes = spark.createDataFrame([("tt1", 7.0, 0)], "title_id string, avg_rating double, num_votes int")
    assert titles.genre_title_stats(basics, votes).first().weighted_rating is None


def test_a_very_long_score_counts_in_its_total(spark):
    fields = [""] * len(songs.SONG_FIELDS)
    fields[23], fields[29], fields[34] = "1" + "0" * 27, "pop", "2001"
    lines = spark.createDataFrame([(1, ",".join(fields))], "line_no long, value string")
    assert songs.genre_year_scores(lines).first().total_score == 1e27


def test_repeated_rows_of_a_user_are_dropped_before_they_meet_in_one_task(spark, sf0001):
    plan = rating_plans.user_activity_job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    first = next(line for line in reversed(plan.splitlines()) if "Exchange" in line)
    assert "received_at" in first
