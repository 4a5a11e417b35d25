"""Streams over made-up arrivals, stopped and resumed between two landings."""

import datetime as dt

import pytest

from reelwise.session import new_output_dir
from reelwise.streaming import ratings_stream as streams

T0 = dt.datetime(2024, 1, 1)


def rating(user, item, value, rated_day, received_day):
    return user, item, value, T0 + dt.timedelta(days=rated_day), T0 + dt.timedelta(days=received_day)


FIRST = [rating(1, 1, 4.0, 0, 0), rating(1, 1, 4.0, 0, 0), rating(2, 1, 2.0, 100, 100), rating(1, 9, 3.0, 1, 1)]
# The first of these reaches the store 92 days after it was rated.
SECOND = [rating(3, 1, 3.0, 9, 101), rating(1, 2, 5.0, 100, 101)]


@pytest.mark.parametrize("start,schema,expected", [
    (streams.item_stats_stream, streams.ITEM_STATS_SCHEMA, {(1, 3, 3.0), (2, 1, 5.0)}),
    (streams.daily_counts_stream, streams.DAILY_SCHEMA,
     {(dt.date(2024, 1, 1), 1, 1, 4.0), (dt.date(2024, 1, 10), 1, 1, 3.0), (dt.date(2024, 4, 10), 2, 2, 3.5)}),
    (streams.user_activity_stream, streams.USER_ACTIVITY_SCHEMA,
     {(1, 2, 2, T0, T0 + dt.timedelta(days=100)), (2, 1, 1, *[T0 + dt.timedelta(days=100)] * 2), (3, 1, 1, *[T0 + dt.timedelta(days=9)] * 2)}),
])
def test_summaries_survive_a_restart_and_count_late_ratings(spark, start, schema, expected):
    base = new_output_dir(spark, "test-stream")
    movies = spark.createDataFrame([(1,), (2,)], "item_id long")
    for number, rows in enumerate((FIRST, SECOND)):
        spark.createDataFrame(rows, streams.RATINGS_SCHEMA).write.parquet(f"{base}/landing/{number}")
        start(spark, f"{base}/landing/*", movies, f"{base}/table", f"{base}/progress", buckets=4).awaitTermination()
    assert {tuple(r) for r in streams.read_table_rows(spark, f"{base}/table", schema).collect()} == expected


def test_files_out_of_order_lose_no_rating(spark):
    base = new_output_dir(spark, "test-stream")
    movies = spark.createDataFrame([(1,), (2,)], "item_id long")
    for number, rows in enumerate((SECOND, FIRST, [*FIRST, rating(4, 1, None, 0, 0)], [rating(4, 1, None, 0, 0)])):
        spark.createDataFrame(rows, streams.RATINGS_SCHEMA).coalesce(1).write.parquet(f"{base}/landing/{number}")
    source = f"{base}/landing/*"
    streams.ingest_ratings(spark, source, movies, f"{base}/out", f"{base}/progress", files_per_batch=1).awaitTermination()
    assert sorted(map(tuple, streams.clean_history(spark, f"{base}/out").collect())) == sorted({*FIRST[:3], *SECOND})
    assert sorted((r.user_id, r.reason) for r in streams.quarantine(spark, f"{base}/out").collect()) == [(1, "unknown_item"), (4, "null_rating")]
    streams.item_stats_stream(spark, source, movies, f"{base}/items", f"{base}/item-progress", files_per_batch=1, buckets=4).awaitTermination()
    rows = streams.read_table_rows(spark, f"{base}/items", streams.ITEM_STATS_SCHEMA).collect()
    assert {tuple(r) for r in rows} == {(1, 3, 3.0), (2, 1, 5.0)}


def test_replayed_batch_changes_no_total(spark, monkeypatch):
    base = new_output_dir(spark, "test-stream")
    movies = spark.createDataFrame([(1,), (2,)], "item_id long")
    sinks = []
    monkeypatch.setattr(streams, "_run", lambda stream, sink, progress: sinks.append(sink))
    spark.createDataFrame(FIRST, streams.RATINGS_SCHEMA).write.parquet(f"{base}/landing")
    streams.item_stats_stream(spark, f"{base}/landing", movies, f"{base}/items", f"{base}/progress", buckets=4)
    batches = [spark.createDataFrame(rows, streams.RATINGS_SCHEMA) for rows in (FIRST[:3], [*SECOND, FIRST[0]], FIRST[:2])]  # already without unknown items
    expected = [{(1, 2, 3.0)}, {(1, 3, 3.0), (2, 1, 5.0)}, {(1, 3, 3.0), (2, 1, 5.0)}]
    for number, (batch, stats) in enumerate(zip(batches, expected, strict=True)):
        for _ in range(2):
            sinks[0](batch, number)
            assert {tuple(r) for r in streams.read_table_rows(spark, f"{base}/items", streams.ITEM_STATS_SCHEMA).collect()} == stats
