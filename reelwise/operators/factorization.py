"""Explicit-feedback matrix factorisation and what is computed from its factors.

The model is Spark's ALS: it minimises
    sum (r_ui - x_u . y_i)^2 + lambda (sum n_u |x_u|^2 + sum n_i |y_i|^2)
with n the rating count of a user or item, no bias terms, and no non-negativity.
Its factor tables are ordinary DataFrames ``(id, features array<float>)``;
predictions are dot products computed by joining the factors, in double precision.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

RANK = 10
REG_PARAM = 0.01
MAX_ITER = 10
SEED = 5
# Factor blocks per side. The initial factors depend on the block layout, so the count is
# fixed rather than taken from the cluster; raise it for more parallel fitting.
NUM_BLOCKS = 10
# Every so many iterations the item factors are checkpointed and what earlier iterations shuffled is deleted.
CHECKPOINT_INTERVAL = 3


@dataclass(frozen=True)
class AlsSettings:
    rank: int = RANK
    reg_param: float = REG_PARAM
    max_iter: int = MAX_ITER
    seed: int = SEED
    num_blocks: int = NUM_BLOCKS


def interactions(df: DataFrame) -> DataFrame:
    """(user_id, item_id, rating) for the model. ALS requires ids inside the 32-bit
    range and fails on any other."""
    return df.select("user_id", "item_id", F.col("rating").cast("double").alias("rating"))


def fit(ratings: DataFrame, settings: AlsSettings = AlsSettings()) -> ALSModel:
    als = ALS(
        rank=settings.rank, maxIter=settings.max_iter, regParam=settings.reg_param,
        seed=settings.seed, numUserBlocks=settings.num_blocks, numItemBlocks=settings.num_blocks,
        implicitPrefs=False, nonnegative=False, coldStartStrategy="drop",
        userCol="user_id", itemCol="item_id", ratingCol="rating",
        checkpointInterval=CHECKPOINT_INTERVAL, intermediateStorageLevel="MEMORY_AND_DISK", finalStorageLevel="MEMORY_AND_DISK",
    )
    return als.fit(interactions(ratings))


def user_factors(model: ALSModel) -> DataFrame:
    return model.userFactors.select(F.col("id").cast("bigint").alias("user_id"),
                                    F.col("features").alias("user_features"))


def item_factors(model: ALSModel) -> DataFrame:
    return model.itemFactors.select(F.col("id").cast("bigint").alias("item_id"),
                                    F.col("features").alias("item_features"))


def dot(a: Column | str, b: Column | str) -> Column:
    """Dot product of two float arrays, accumulated in double."""
    a = F.col(a) if isinstance(a, str) else a
    b = F.col(b) if isinstance(b, str) else b
    products = F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double"))
    return F.aggregate(products, F.lit(0.0).cast("double"), lambda acc, v: acc + v)


def predict(pairs: DataFrame, model: ALSModel) -> DataFrame:
    """``pairs`` with a ``prediction`` column; a pair whose user or item has no
    factors gets no row (inner joins), so no prediction is NaN."""
    scored = pairs.join(user_factors(model), "user_id").join(item_factors(model), "item_id")
    return scored.withColumn("prediction", dot("user_features", "item_features")).drop(
        "user_features", "item_features")


def mse(scored: DataFrame, label: str = "rating", prediction: str = "prediction") -> DataFrame:
    """Mean squared error (not its root) and the number of scored rows."""
    err = (F.col(label) - F.col(prediction)) * (F.col(label) - F.col(prediction))
    return scored.agg(F.avg(err).alias("mse"), F.count("*").alias("n_scored"))


def factor_table(model: ALSModel) -> DataFrame:
    """Both factor tables as (side, id, features)."""
    users = model.userFactors.select(F.lit("user").alias("side"), F.col("id").cast("bigint").alias("id"),
                                     "features")
    items = model.itemFactors.select(F.lit("item").alias("side"), F.col("id").cast("bigint").alias("id"),
                                     "features")
    return users.unionByName(items)


def solve_normal_equations(reg_param: float, rank: int):
    """A function of (Y'Y as a flat array, right-hand side, n) that returns the solution of (Y'Y + reg n I) x = rhs."""

    @F.pandas_udf(ArrayType(DoubleType()))
    def solve(gram: pd.Series, rhs: pd.Series, n: pd.Series) -> pd.Series:
        if gram.empty:
            return pd.Series([], dtype=object)
        a = np.stack(gram.to_numpy()).reshape(-1, rank, rank) + (reg_param * n.to_numpy())[:, None, None] * np.eye(rank)
        return pd.Series(list(np.linalg.solve(a, np.stack(rhs.to_numpy())[:, :, None])[:, :, 0]))

    return solve


def normal_equations(rows: DataFrame, items: DataFrame, rank: int = RANK) -> DataFrame:
    """Per user ``gram`` (Y'Y as a flat array), ``rhs`` (Y'r) and ``n_used``, over the rows whose item has factors.

    They are summed as columns with map-side combining, so a user with many ratings never
    gathers them in one task.
    """
    y = [F.element_at("item_features", i + 1).cast("double") for i in range(rank)]
    # Y'Y is symmetric: only its upper half is summed.
    upper = [(i, j) for i in range(rank) for j in range(i, rank)]
    sums = rows.join(items, "item_id").groupBy("user_id").agg(
        *[F.sum(y[i] * y[j]).alias(f"g{i}_{j}") for i, j in upper],
        *[F.sum(y[i] * F.col("rating")).alias(f"r{i}") for i in range(rank)], F.count("*").alias("n_used"))
    gram = [f"g{min(i, j)}_{max(i, j)}" for i in range(rank) for j in range(rank)]
    return sums.select("user_id", F.array(*gram).alias("gram"), F.array(*[f"r{i}" for i in range(rank)]).alias("rhs"), "n_used")


def fold_in(rows: DataFrame, items: DataFrame, reg_param: float = REG_PARAM,
            rank: int = RANK) -> DataFrame:
    """Factors for users outside a fixed model: for each user, x solves
    (Y'Y + reg n I) x = Y'r over the rows whose item has factors, n their count."""
    solve = solve_normal_equations(reg_param, rank)
    return normal_equations(rows, items, rank).select(
        "user_id", "n_used", solve("gram", "rhs", "n_used").cast("array<float>").alias("features"))
