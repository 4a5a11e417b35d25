"""Recommendations for new users, refreshed as their ratings arrive.

The history model is trained once and its item factors are stored with the
eligible items. Each micro-batch stores the arriving ratings, folds the affected
users into the fixed model from all their ratings so far (a small least-squares
solve per user, no retraining), scores them against every eligible item, and
replaces those users' rows in the recommendation table.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType, TimestampType

from reelwise.operators import factorization as mf
from reelwise.operators.scoring import top_k_dot
from reelwise.plans.recommend import fit_with_candidates
from reelwise.sources.keyed import create_keyed_table, replace_rows, store_batch, table_rows
from reelwise.sources.sinks import stored_buckets
from reelwise.streaming.ratings_stream import FILES_PER_BATCH

NEW_RATINGS_SCHEMA = StructType([
    StructField("user_id", LongType()), StructField("item_id", LongType()),
    StructField("rating", DoubleType()), StructField("rated_at", TimestampType()),
])
RECOMMENDATION_SCHEMA = StructType([
    StructField("user_id", LongType()), StructField("position", IntegerType()),
    StructField("item_id", LongType()), StructField("prediction", DoubleType()),
    StructField("n_ratings", LongType()),
])
USER_BUCKETS = 16


def eligible_factors(spark: SparkSession, hist: DataFrame, movies: DataFrame, path: str,
                     min_ratings: int = 25, settings: mf.AlsSettings = mf.AlsSettings()) -> DataFrame:
    """Item factors of the eligible movies with their support, trained once and
    stored at ``path``; later runs read the stored table, and fail if they ask for others."""
    fitted_with = f"min_ratings={min_ratings}, {settings}"
    try:
        stored = spark.read.parquet(path)
        if (first := stored.first()) and first["fitted_with"] != fitted_with:
            raise ValueError(f"{path} was fitted with {first['fitted_with']}, not with {fitted_with}")
        return stored
    except AnalysisException:
        pass
    model, eligible = fit_with_candidates(hist, movies, min_ratings, settings)
    factors = mf.item_factors(model).join(eligible, "item_id").select(
        "item_id", "item_features", "n_ratings", F.lit(fitted_with).alias("fitted_with"))
    factors.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def new_user_recommendations_stream(spark: SparkSession, source_dir: str, hist: DataFrame,
                                    movies: DataFrame, out_dir: str, checkpoint_dir: str,
                                    k: int = 25, min_ratings: int = 25,
                                    settings: mf.AlsSettings = mf.AlsSettings()) -> StreamingQuery:
    targets = eligible_factors(spark, hist, movies, f"{out_dir}/eligible_factors", min_ratings, settings)
    store = f"{out_dir}/new_ratings"
    table = f"{out_dir}/recommendations"
    create_keyed_table(spark, table, RECOMMENDATION_SCHEMA, USER_BUCKETS)
    arriving = (spark.readStream.schema(NEW_RATINGS_SCHEMA).option("maxFilesPerTrigger", FILES_PER_BATCH)
                .parquet(source_dir))

    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = store_batch(batch, batch_id, store, ["user_id"], stored_buckets(spark, table)).dropDuplicates()
        factors = mf.fold_in(rows.select("user_id", "item_id", "rating"),
                             targets.select("item_id", "item_features"), settings.reg_param, settings.rank)
        best = top_k_dot(
            factors.select(F.col("user_id").alias("query_id"), "features"),
            targets.select(F.col("item_id").alias("target_id"), F.col("item_features").alias("features")),
            k, rows.select(F.col("user_id").alias("query_id"), F.col("item_id").alias("target_id")))
        recs = (best.select(F.col("query_id").alias("user_id"), "position",
                            F.col("target_id").alias("item_id"), F.col("score").alias("prediction"))
                .join(targets.select("item_id", "n_ratings"), "item_id")
                .select(*RECOMMENDATION_SCHEMA.fieldNames()))
        replace_rows(spark, table, recs, ["user_id"])

    return (arriving.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True).start())


def recommendations(spark: SparkSession, out_dir: str) -> DataFrame:
    return table_rows(spark, f"{out_dir}/recommendations", RECOMMENDATION_SCHEMA)
