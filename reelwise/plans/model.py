"""Model selection and evaluation on a repeatable hold-out split of the history.

The split is a hash of the pair, so it does not move when the data is
repartitioned or re-read, and every row of a pair stays on one side.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.functions.ratings import split_bucket, split_name
from reelwise.operators import factorization as mf
from reelwise.operators.cleaning import history
from reelwise.session import ensure_checkpoint_dir, free_shuffle_files, new_output_dir
from reelwise.sources.sinks import write_table
from reelwise.sources.tables import read_table

TUNE_RANKS = (4, 10, 12)
TUNE_REGS = (0.01, 0.1)

METRIC_SCHEMA = "rank int, reg_param double, mse double, n_scored bigint"


def split_ratings(hist: DataFrame) -> DataFrame:
    """Every history row with its split: 'train', 'test' or 'validation'."""
    return hist.select("user_id", "item_id", "rating", "rated_at",
                       split_name(split_bucket("user_id", "item_id")).alias("split"))


def split_frames(hist: DataFrame, split: DataFrame | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(train, test, validation), each (user_id, item_id, rating); ``split`` may be
    an already computed (and persisted) ``split_ratings`` result."""
    split = split if split is not None else split_ratings(hist)
    part = [split.filter(F.col("split") == name).select("user_id", "item_id", "rating")
            for name in ("train", "test", "validation")]
    return part[0], part[1], part[2]


def mean_baseline_mse(hist: DataFrame) -> DataFrame:
    """Error of predicting the train mean for every validation row."""
    train, _, validation = split_frames(hist)
    train_mean = train.select(F.avg("rating")).scalar()
    err = (F.col("rating") - train_mean) * (F.col("rating") - train_mean)
    return validation.agg(F.avg(err).alias("mse"), F.count("*").alias("n_scored")).select(
        train_mean.alias("train_mean"), "mse", "n_scored")


def item_mean_baseline_mse(hist: DataFrame) -> DataFrame:
    """Error of predicting each item's train mean; items without train rows are
    not scored."""
    train, _, validation = split_frames(hist)
    means = train.groupBy("item_id").agg(F.avg("rating").alias("prediction"))
    return mf.mse(validation.join(means, "item_id"))


# Models of a grid fitted at the same time, as Spark ML's tuning estimators do with
# their ``parallelism`` parameter; each fit is still a distributed Spark job.
GRID_PARALLELISM = 3
# Training rows of all fits that run at the same time. What a fit exchanges lies on disk while
# it runs, so large ones take turns; each of them fills the cluster by itself.
GRID_ROWS = 5_000_000


def score_settings(train: DataFrame, validation: DataFrame, grid: list[mf.AlsSettings],
                   parallelism: int = GRID_PARALLELISM):
    """Fit one model per setting on ``train`` and score ``validation``.

    Returns the metric rows, one per setting in grid order, and the best model under its
    (rank, lambda). All others are let go once scored, with what their fits left on disk.
    The training rows are persisted once for the whole grid and released afterwards.
    Fits are independent and seeded, so running them concurrently does not change
    any result.
    """
    ensure_checkpoint_dir(train.sparkSession)
    train = mf.interactions(train).persist(StorageLevel.MEMORY_AND_DISK)

    def run(settings: mf.AlsSettings):
        model = mf.fit(train, settings)
        metric = mf.mse(mf.predict(validation, model)).first()
        return (settings.rank, settings.reg_param, metric["mse"], metric["n_scored"]), model

    rows, models = [], {}
    try:
        workers = max(1, min(parallelism, GRID_ROWS // max(1, train.count())))
        with ThreadPoolExecutor(workers) as pool:
            for row, model in pool.map(run, grid):
                rows.append(row)
                if best_setting(rows) == row[:2]:
                    models = {row[:2]: model}
                del model
                free_shuffle_files(train.sparkSession)
    finally:
        train.unpersist()
    return rows, models


def best_setting(rows) -> tuple[int, float] | None:
    """Lowest finite MSE; ties go to the smaller rank, then the smaller lambda."""
    finite = [r for r in rows if r[2] is not None and r[2] == r[2]]
    if not finite:
        return None
    best = min(finite, key=lambda r: (r[2], r[0], r[1]))
    return best[0], best[1]


def metrics_frame(spark: SparkSession, rows) -> DataFrame:
    best = best_setting(rows)
    frame = spark.createDataFrame(rows, METRIC_SCHEMA)
    if best is None:
        return frame.withColumn("is_best", F.lit(False))
    return frame.withColumn("is_best", (F.col("rank") == best[0]) & (F.col("reg_param") == best[1]))


def tune(hist: DataFrame, ranks=TUNE_RANKS, regs=(mf.REG_PARAM,)):
    """Fit and score every (rank, lambda). The split history is persisted for the
    grid, so the de-duplication and hashing run once rather than once per model."""
    split = split_ratings(hist).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        train, _, validation = split_frames(hist, split)
        grid = [mf.AlsSettings(rank=r, reg_param=g) for r in ranks for g in regs]
        rows, models = score_settings(train, validation, grid)
    finally:
        split.unpersist()
    return metrics_frame(hist.sparkSession, rows), rows, models


def tune_rank(hist: DataFrame, ranks=TUNE_RANKS) -> DataFrame:
    """One row per rank: validation MSE, rows scored, and whether it is the best."""
    metrics, _, _ = tune(hist, ranks)
    return metrics.select("rank", "mse", "n_scored", "is_best")


def tune_rank_and_reg(hist: DataFrame, ranks=TUNE_RANKS, regs=TUNE_REGS) -> DataFrame:
    metrics, _, _ = tune(hist, ranks, regs)
    return metrics.select("rank", "reg_param", "mse", "n_scored", "is_best")


def evaluate_test_split(hist: DataFrame, ranks=TUNE_RANKS) -> DataFrame:
    """Score the rank chosen on validation once on the untouched test split."""
    spark = hist.sparkSession
    _, rows, models = tune(hist, ranks)
    rank, reg = best_setting(rows)
    _, test, _ = split_frames(hist)
    metric = mf.mse(mf.predict(test, models[(rank, reg)]))
    return metric.select(F.lit(rank).cast("int").alias("rank"), "mse", "n_scored")


def validation_predictions(hist: DataFrame, settings: mf.AlsSettings = mf.AlsSettings()) -> DataFrame:
    """Predictions next to the validation ratings they try to match."""
    ensure_checkpoint_dir(hist.sparkSession)
    split = split_ratings(hist).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        train, _, validation = split_frames(hist, split)
        scored = mf.predict(validation, mf.fit(train, settings))
        err = (F.col("rating") - F.col("prediction")) * (F.col("rating") - F.col("prediction"))
        return scored.select("user_id", "item_id", "rating", "prediction", err.alias("squared_error")).checkpoint()
    finally:
        split.unpersist()


def fit_history_model(hist: DataFrame, settings: mf.AlsSettings = mf.AlsSettings()):
    ensure_checkpoint_dir(hist.sparkSession)
    return mf.fit(hist, settings)


def fold_in_new_users(hist: DataFrame, new_ratings: DataFrame,
                      settings: mf.AlsSettings = mf.AlsSettings()) -> DataFrame:
    """New users' factors against the history model's fixed item factors."""
    model = fit_history_model(hist, settings)
    rows = new_ratings.dropDuplicates().select("user_id", "item_id", "rating")
    return mf.fold_in(rows, mf.item_factors(model), settings.reg_param, settings.rank)


def _hist(spark: SparkSession, folder: str) -> DataFrame:
    return history(read_table(spark, folder, "ratings"))


def split_ratings_job(spark: SparkSession, folder: str) -> DataFrame:
    return split_ratings(_hist(spark, folder))


def mean_baseline_mse_job(spark: SparkSession, folder: str) -> DataFrame:
    return mean_baseline_mse(_hist(spark, folder))


def item_mean_baseline_mse_job(spark: SparkSession, folder: str) -> DataFrame:
    return item_mean_baseline_mse(_hist(spark, folder))


def tune_rank_job(spark: SparkSession, folder: str) -> DataFrame:
    return tune_rank(_hist(spark, folder))


def tune_rank_and_reg_job(spark: SparkSession, folder: str) -> DataFrame:
    return tune_rank_and_reg(_hist(spark, folder))


def evaluate_test_split_job(spark: SparkSession, folder: str) -> DataFrame:
    return evaluate_test_split(_hist(spark, folder))


def validation_predictions_job(spark: SparkSession, folder: str) -> DataFrame:
    return validation_predictions(_hist(spark, folder))


def fit_factors_job(spark: SparkSession, folder: str, out_dir: str | None = None,
                    settings: mf.AlsSettings = mf.AlsSettings()) -> DataFrame:
    """Train on the whole history; write the user and item factor tables."""
    out_dir = out_dir or new_output_dir(spark, "fit_factors")
    model = fit_history_model(_hist(spark, folder), settings)
    factors = mf.factor_table(model)
    write_table(factors.filter(F.col("side") == "user"), f"{out_dir}/user_factors")
    write_table(factors.filter(F.col("side") == "item"), f"{out_dir}/item_factors")
    return (spark.read.parquet(f"{out_dir}/user_factors")
            .unionByName(spark.read.parquet(f"{out_dir}/item_factors")))


def fold_in_new_users_job(spark: SparkSession, folder: str) -> DataFrame:
    return fold_in_new_users(_hist(spark, folder), read_table(spark, folder, "new_user_ratings"))


# Reference SQL (DuckDB dialect) over the source tables registered as views.

_SPLIT_CTE = """hist AS (SELECT DISTINCT * FROM ratings WHERE rating BETWEEN 0.5 AND 5.0),
b AS (SELECT *, CAST(('0x' || substr(md5('11:' || CAST(user_id AS VARCHAR) || ':' || CAST(item_id AS VARCHAR)),
                                      1, 8)) AS BIGINT) % 100 AS bucket FROM hist),
s AS (SELECT user_id, item_id, rating, rated_at,
             CASE WHEN bucket < 60 THEN 'train' WHEN bucket < 80 THEN 'test' ELSE 'validation' END AS split
      FROM b)"""

SPLIT_RATINGS_SQL = f"""
WITH {_SPLIT_CTE}
SELECT * FROM s
"""

MEAN_BASELINE_MSE_SQL = f"""
WITH {_SPLIT_CTE},
m AS (SELECT avg(rating) AS train_mean FROM s WHERE split = 'train')
SELECT m.train_mean, avg((v.rating - m.train_mean) * (v.rating - m.train_mean)) AS mse, count(*) AS n_scored
FROM s v, m WHERE v.split = 'validation' GROUP BY m.train_mean
"""

ITEM_MEAN_BASELINE_MSE_SQL = f"""
WITH {_SPLIT_CTE},
m AS (SELECT item_id, avg(rating) AS prediction FROM s WHERE split = 'train' GROUP BY item_id)
SELECT avg((v.rating - m.prediction) * (v.rating - m.prediction)) AS mse, count(*) AS n_scored
FROM s v JOIN m ON v.item_id = m.item_id WHERE v.split = 'validation'
"""
