"""Physical plans: catalogue jobs stay in the JVM, filters reach the scan, and
per-group top-k limits rows before the shuffle."""

import pytest

from reelwise.plans import ratings, songs, titles

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def plan_text(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize("job", [songs.genre_peak_years_job, titles.most_voted_titles_job,
                                 titles.best_rated_titles_job, titles.ratings_extremes_job,
                                 titles.top_titles_chart_job])
def test_catalogue_jobs_have_no_python_nodes(spark, sf001, capsys, job):
    text = plan_text(job(spark, sf001), capsys)
    assert not any(node in text for node in PYTHON_NODES)


def test_year_filter_and_columns_reach_the_scan(spark, sf001, capsys):
    text = plan_text(titles.most_voted_titles_job(spark, sf001), capsys)
    assert "PushedFilters: [IsNotNull(start_year), EqualTo(start_year,2001)" in text
    assert "ReadSchema: struct<title_id:string,primary_title:string,start_year:string>" in text


def test_rating_filter_reaches_the_scan(spark, sf001, capsys):
    text = plan_text(ratings.item_stats_job(spark, sf001), capsys)
    assert "GreaterThanOrEqual(rating,0.5)" in text and "LessThanOrEqual(rating,5.0)" in text


def test_group_top_k_limits_before_the_shuffle(spark, sf001, capsys):
    text = plan_text(ratings.monthly_top_items_job(spark, sf001), capsys)
    assert "WindowGroupLimit" in text and "Partial" in text


@pytest.mark.parametrize("job", [titles.most_voted_titles_job, ratings.most_rated_movies_job,
                                 songs.top_songs_job])
def test_charts_use_a_bounded_top_k(spark, sf001, capsys, job):
    text = plan_text(job(spark, sf001), capsys)
    assert "TakeOrderedAndProject" in text
