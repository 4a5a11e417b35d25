"""Clusters of vectors around centroids, found by walking lists of neighbouring centroids.

Every centroid has a list of the others, nearest first. A vector starts at one centroid and
walks along its list; when it meets a nearer centroid, it goes on with that one's list, and it
skips those that it has met before. By the triangle inequality no centroid can be nearest that
lies more than twice as far from the current one as the vector does, so there the walk ends.
The comparison is strict, which keeps equally near centroids in reach: the smaller number wins.

All figures are whole numbers, so results are exact and do not depend on the order of rows.
Components are scaled by ``SCALE`` and rounded down; beyond ``LARGEST`` they count as that, as
squared distances would no longer fit in 64 bits; sums of distances stop at the largest such
number. A round returns one row of sums per task, cluster and component, and only the centroids
reach the driver.

Defined cases: vectors of another length, or with a null or non-finite component, are left out.
With fewer vectors than clusters, each vector starts a centroid. Repeated rows each count and
have their own result. A row without an id is clustered but starts no centroid.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.session import new_output_dir
from reelwise.sources.tables import read_table

DIMENSIONS = 64
CLUSTERS = 40
ROUNDS = 5
SEED = 2
SCALE = 256
LARGEST = 1 << 26
LONGEST_SUM = (1 << 63) - 1
CHUNK_ROWS = 2048


def whole_vectors(vectors: DataFrame, dimensions: int = DIMENSIONS) -> DataFrame:
    """``vec_id`` and ``components``, the usable vectors in whole numbers."""
    x = F.col("embedding")
    usable = (F.size(x) == dimensions) & F.forall(x, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))
    whole = F.transform(x, lambda c: F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), F.floor(c.cast("double") * SCALE))))
    return vectors.filter(usable).select(F.col("vec_id").cast("long").alias("vec_id"), whole.cast("array<long>").alias("components"))


def first_centroids(vectors: DataFrame, clusters: int = CLUSTERS, seed: int = SEED) -> np.ndarray:
    """The vectors whose ids have the smallest hashes, in the order of these."""
    place = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = vectors.filter("vec_id IS NOT NULL").orderBy(place, "components").limit(clusters).collect()
    return np.array([row["components"] for row in rows], np.int64)


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between the rows of two arrays of whole numbers."""
    apart = a - b
    return np.einsum("...i,...i->...", apart, apart)


def neighbour_lists(centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each centroid the others, nearest first, and their squared distances from it."""
    apart = np.stack([squared_distances(centroids, c) for c in centroids])
    np.fill_diagonal(apart, -1)  # each centroid leads its own list, where it is dropped
    order = np.argsort(apart, axis=1, kind="stable")[:, 1:]
    return order, np.take_along_axis(apart, order, axis=1)


def nearest_centroids(x: np.ndarray, centroids: np.ndarray, order: np.ndarray, gaps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each row of ``x`` and its squared distance."""
    current = np.zeros(len(x), np.int64)
    distance = squared_distances(x, centroids[0])
    met = np.zeros((len(x), len(centroids)), bool)
    met[:, 0] = True
    walking, place = np.arange(len(x)), np.zeros(len(x), np.int64)
    while len(walking):
        walking = walking[place[walking] < order.shape[1]]
        here = current[walking], place[walking]
        near = gaps[here] <= 4 * distance[walking]
        walking, other = walking[near], order[here][near]
        place[walking] += 1
        new = ~met[walking, other]
        row, other = walking[new], other[new]
        met[row, other] = True
        found = squared_distances(x[row], centroids[other])
        better = (found < distance[row]) | ((found == distance[row]) & (other < current[row]))
        row = row[better]
        current[row], distance[row], place[row] = other[better], found[better], 0
    return current, distance


def assignments(centroids: np.ndarray) -> Callable[[pa.RecordBatch], Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]]:
    """A function that gives, for each part of a batch, its first row, vectors, clusters and distances."""
    order, gaps = neighbour_lists(centroids)

    def assign(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        x = batch.column(1).flatten().to_numpy().reshape(-1, centroids.shape[1])
        for first in range(0, len(x), CHUNK_ROWS):
            part = x[first:first + CHUNK_ROWS]
            yield first, part, *nearest_centroids(part, centroids, order, gaps)

    return assign


def moved_centroids(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid at the mean of its vectors, rounded down; one without vectors stays."""
    clusters, dimensions = centroids.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        assign, sums, sizes = assignments(centroids), np.zeros(centroids.shape, np.int64), np.zeros(clusters, np.int64)
        for batch in batches:
            for _, x, cluster, _ in assign(batch):
                by_cluster = np.argsort(cluster, kind="stable")
                present, start = np.unique(cluster[by_cluster], return_index=True)
                sums[present] += np.add.reduceat(x[by_cluster], start)
                sizes += np.bincount(cluster, minlength=clusters)
        cells = pa.array(np.tile(np.arange(dimensions), clusters)), pa.array(np.repeat(np.arange(clusters), dimensions))
        yield pa.RecordBatch.from_arrays([*cells, pa.array(sums.ravel()), pa.array(np.repeat(sizes, dimensions))],
                                         ["dimension", "cluster", "total", "size"])

    moved = centroids.copy()
    parts = vectors.mapInArrow(add_up, "dimension long, cluster long, total long, size long").filter("size > 0")
    # Sums over all rows may pass 64 bits.
    total = F.sum(F.col("total").cast("decimal(38,0)")).alias("total")
    for row in parts.groupBy("cluster", "dimension").agg(total, F.sum("size").alias("size")).collect():
        moved[row["cluster"], row["dimension"]] = int(row["total"]) // row["size"]
    return moved


def cluster_vectors(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, dimensions: int = DIMENSIONS) -> DataFrame:
    """``vec_id``, ``cluster``, ``distance`` (squared) and figures of the clusters for every usable vector.

    ``cluster_inertia`` and ``inertia`` are the distances summed over the vector's cluster and
    over all; ``centroid_sha256`` is the digest of the centroid's components.
    """
    spark = vectors.sparkSession
    whole = whole_vectors(vectors, dimensions)
    centroids = first_centroids(whole, clusters)
    schema = "vec_id long, cluster int, distance long"
    if not len(centroids):
        return spark.createDataFrame([], f"{schema}, cluster_inertia long, inertia long, centroid_sha256 string")
    for _ in range(rounds):
        centroids = moved_centroids(whole, centroids)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        assign = assignments(centroids)
        for batch in batches:
            for first, x, cluster, distance in assign(batch):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(x)), pa.array(cluster.astype(np.int32)), pa.array(distance)],
                    ["vec_id", "cluster", "distance"])

    path = new_output_dir(spark, "cluster_vectors")
    whole.mapInArrow(label, schema).write.parquet(path)
    labelled = spark.read.parquet(path)
    sums = labelled.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("inertia")).collect()
    inertia = {row["cluster"]: int(row["inertia"]) for row in sums}
    digests = [sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids]
    figures = spark.createDataFrame([(c, min(inertia[c], LONGEST_SUM), min(sum(inertia.values()), LONGEST_SUM), digests[c]) for c in inertia],
                                    "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return labelled.join(figures, "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def embedding_clusters_job(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every embedding."""
    return cluster_vectors(read_table(spark, folder, "embeddings"))
