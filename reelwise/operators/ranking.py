"""Ordered results: top-k with positions, per-group top-k, and ordered skips.

Every ranking names a full tie-break, so the result does not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: list[Column], k: int, position: str | None = "position",
          skip: int = 0) -> DataFrame:
    """The first ``k`` rows under ``order`` (after skipping ``skip``), optionally
    numbered from 0.

    ``orderBy(...).limit(k)`` plans as a per-task bounded heap merged in one task
    (TakeOrderedAndProject), so no full sort happens; the numbering window then
    runs over at most ``k`` rows.
    """
    ranked = df.orderBy(*order).limit(k + skip)
    if skip:
        ranked = ranked.offset(skip)
    if position is None:
        return ranked
    return ranked.withColumn(position, (F.row_number().over(Window.orderBy(*order)) - 1).cast("int"))


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int,
                    position: str = "position") -> DataFrame:
    """The first ``k`` rows of every group, numbered from 0.

    The ``row_number() <= k`` filter lets Spark insert a partial WindowGroupLimit
    before the shuffle, so even a hot group sends at most ``k`` rows per task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn("_rn", F.row_number().over(w))
              .filter(F.col("_rn") <= k)
              .withColumn(position, (F.col("_rn") - 1).cast("int"))
              .drop("_rn"))
