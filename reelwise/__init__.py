"""reelwise: catalogue profiling, cleaning, ranking and recommendation on Spark.

Every job is a plain function from DataFrames to DataFrames (``reelwise.plans``),
plus a thin loader of the form ``job(spark, folder)`` that reads the input tables
from ``folder`` and returns the result plan without running it.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
