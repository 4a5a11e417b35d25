"""Rating-scale checks, UTC calendar keys and the repeatable hold-out split."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The history's rating scale: half stars from 0.5 to 5.0.
MIN_RATING = 0.5
MAX_RATING = 5.0

# Hold-out split: seed, and the bucket bounds (out of 100) of train and test;
# the remaining buckets are validation.
SPLIT_SEED = 11
TRAIN_BELOW = 60
TEST_BELOW = 80

MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def in_range(rating: Column | str) -> Column:
    """Non-null and within the scale; NaN and NULL are out."""
    return _col(rating).between(MIN_RATING, MAX_RATING)


def half_star(rating: Column | str) -> Column:
    """Within the scale and a multiple of 0.5."""
    r = _col(rating)
    return in_range(r) & ((r * 2) == F.floor(r * 2))


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / MICROS_PER_DAY).cast("int"))


def utc_month(ts: Column | str) -> Column:
    """First day of the UTC calendar month of a timestamp."""
    return F.trunc(utc_day(ts), "month")


def split_bucket(user: Column | str, item: Column | str, seed: int = SPLIT_SEED) -> Column:
    """Bucket 0..99 of a user-item pair: the first eight hex digits of
    md5('<seed>:<user>:<item>') read as an unsigned number, modulo 100.

    It depends only on the pair, so every row of a pair lands in the same split,
    independent of partitioning and row order.
    """
    text = F.concat_ws(":", F.lit(str(seed)), _col(user).cast("string"), _col(item).cast("string"))
    head = F.substring(F.md5(text), 1, 8)
    return (F.conv(head, 16, 10).cast("bigint") % 100).cast("int")


def split_name(bucket: Column | str) -> Column:
    b = _col(bucket)
    return (F.when(b < TRAIN_BELOW, "train")
             .when(b < TEST_BELOW, "test")
             .otherwise("validation"))
