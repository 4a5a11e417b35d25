"""Properties over small generated inputs: a top-k is a prefix of the full sort,
semi and anti joins partition their input, and the split ignores partitioning."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelwise.operators.ranking import top_k, top_k_per_group
from reelwise.plans.model import split_ratings

rows = st.lists(st.tuples(st.integers(0, 30), st.integers(-3, 3)), min_size=0, max_size=40)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(data=rows, k=st.integers(1, 10), parts=st.integers(1, 4))
def test_top_k_is_a_prefix_of_the_full_sort(spark, data, k, parts):
    df = spark.createDataFrame(data, "id int, v int").repartition(parts)
    order = [F.desc("v"), F.asc("id")]
    got = [(r.id, r.v) for r in top_k(df, order, k).orderBy("position").collect()]
    assert got == sorted(data, key=lambda r: (-r[1], r[0]))[:k]


@SETTINGS
@given(data=rows, k=st.integers(1, 3))
def test_group_top_k_keeps_at_most_k_per_group(spark, data, k):
    df = spark.createDataFrame(data, "id int, v int")
    got = top_k_per_group(df, ["v"], [F.asc("id")], k).collect()
    want = {}
    for i, v in sorted(data):
        want.setdefault(v, [])
        if len(want[v]) < k:
            want[v].append(i)
    by_group = {}
    for r in sorted(got, key=lambda r: (r.v, r.position)):
        by_group.setdefault(r.v, []).append(r.id)
    assert by_group == {g: ids for g, ids in want.items() if ids}


@SETTINGS
@given(left=rows, keys=st.lists(st.integers(0, 30), max_size=10))
def test_semi_and_anti_joins_partition_the_input(spark, left, keys):
    df = spark.createDataFrame(left, "id int, v int")
    k = spark.createDataFrame([(x,) for x in keys], "id int")
    semi = df.join(k, "id", "left_semi").collect()
    anti = df.join(k, "id", "left_anti").collect()
    assert sorted(map(tuple, semi + anti)) == sorted(left)
    assert all(r.id in set(keys) for r in semi) and not any(r.id in set(keys) for r in anti)


@SETTINGS
@given(pairs=st.lists(st.tuples(st.integers(1, 10**6), st.integers(1, 10**6)), min_size=1, max_size=30),
       parts=st.integers(1, 5))
def test_split_ignores_partitioning(spark, pairs, parts):
    import datetime as dt

    t = dt.datetime(2020, 1, 1)
    df = spark.createDataFrame([(u, i, 3.0, t) for u, i in pairs],
                               "user_id bigint, item_id bigint, rating double, rated_at timestamp")
    a = sorted(map(tuple, split_ratings(df).collect()))
    b = sorted(map(tuple, split_ratings(df.repartition(parts)).collect()))
    assert a == b
