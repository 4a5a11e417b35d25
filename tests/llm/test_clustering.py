from hashlib import sha256

import numpy as np

from reelwise.llm.clustering import cluster_vectors, nearest_centroids, neighbour_lists


def every_distance(rows, clusters, rounds):
    """The same clusters by measuring every distance in Python's whole numbers."""
    usable = [(i, [int(np.floor(256 * float(c))) for c in v]) for i, v in rows
              if v is not None and len(v) == 4 and all(c is not None and np.isfinite(c) for c in v)]
    vectors = np.array([v for _, v in usable])
    first = sorted(range(len(usable)), key=lambda r: sha256(f"2:{usable[r][0]}".encode()).hexdigest())[:clusters]
    centroids = vectors[first].copy()
    for last in [*[False] * rounds, True]:
        apart = ((vectors[:, None] - centroids) ** 2).sum(2)
        nearest, distance = apart.argmin(1), apart.min(1)
        if not last:
            for c in set(nearest.tolist()):
                centroids[c] = vectors[nearest == c].sum(0) // (nearest == c).sum()
    return sorted((i, c, d, int(distance[nearest == c].sum()), int(distance.sum()),
                   sha256(",".join(map(str, centroids[c])).encode()).hexdigest())
                  for (i, _), c, d in zip(usable, nearest.tolist(), distance.tolist(), strict=True))


def clustered(spark, rows, **settings):
    vectors = spark.createDataFrame([(i, v, 0) for i, v in rows], "vec_id long, embedding array<float>, cluster int")
    return sorted(tuple(r) for r in cluster_vectors(vectors, dimensions=4, **settings).collect())


def test_clusters_equal_measuring_every_distance(spark):
    rng = np.random.default_rng(3)
    rows = [(i, v) for i, v in enumerate(np.round(rng.normal(size=(400, 4)), 2).tolist())]
    odd = [None, [], [1.0] * 3, [1.0, None, 0.0, 0.0], [float("nan"), 0.0, 0.0, 0.0], [float("-inf"), 0.0, 0.0, 0.0]]
    rows += list(enumerate([*odd, *[[0.5, 0.5, 0.5, 0.5]] * 100], 400))
    assert clustered(spark, rows, clusters=12, rounds=3) == every_distance(rows, 12, 3)


def test_fewer_vectors_than_clusters_and_none(spark):
    rows = [(1, [0.0] * 4), (2, [0.0] * 4), (3, [1.0] * 4)]
    assert clustered(spark, rows, clusters=5, rounds=2) == every_distance(rows, 5, 2)
    assert clustered(spark, [(1, None)], clusters=5, rounds=2) == []


def test_very_large_components_have_a_distance(spark):
    rows = clustered(spark, [(i, [3e38 * (-1) ** i] * 4) for i in range(1000)], clusters=1, rounds=1)
    assert len(rows) == 1000
    assert {(r[3], r[4]) for r in rows} == {(2 ** 63 - 1, 2 ** 63 - 1)}


def test_ties_go_to_the_smaller_number():
    centroids = np.array([[9, 0], [2, 0], [-2, 0], [2, 0]])
    nearest, distance = nearest_centroids(np.array([[0, 0], [2, 0], [9, 0]]), centroids, *neighbour_lists(centroids))
    assert nearest.tolist() == [1, 1, 0] and distance.tolist() == [4, 0, 0]
