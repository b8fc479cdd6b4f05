"""Partitioning helpers that distribute groups of rows across tasks."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, GroupedData

from tillwise.functions.columns import hash_bucket
from tillwise.scratch import small_rows
from tillwise.session import get_shuffle_partitions

ROWS_PER_TASK = 500_000
N_KEY_BUCKETS = 4096

Transform = Callable[[DataFrame], DataFrame]


def group_round_robin(
    df: DataFrame, name: str, number: Column, n_groups: int
) -> GroupedData:
    """Group by a sequential ID and assign groups to partitions round-robin; hashing would spread them unevenly."""
    spark = df.sparkSession
    n_partitions = min(
        n_groups,
        max(get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism),
    )
    return (
        df.withColumn(name, number.cast("int"))
        .repartitionById(n_partitions, name)
        .groupBy(name)
    )


def apply_per_key(
    df: DataFrame,
    key: Sequence[str],
    transform: Transform,
    skew_transform: Transform | None = None,
) -> DataFrame:
    """Apply a ``transform`` that processes each key independently, using enough partitions to bound task size.

    Spark runs a partial aggregation before the shuffle, so with high-cardinality keys a task holds all of its input.
    This function counts the rows in one pass, then repartitions them before the transform in a second. A skewed key
    that would overload a task is never co-located: its hash bucket is passed, without repartitioning, to
    ``skew_transform``, which defaults to ``transform``.
    """
    bucket = hash_bucket(N_KEY_BUCKETS, *key)
    bucket_sizes = dict(small_rows(df.groupBy(bucket).count(), "key buckets"))
    n_rows = sum(bucket_sizes.values())
    n_partitions = max(
        math.ceil(n_rows / ROWS_PER_TASK),
        df.sparkSession.sparkContext.defaultParallelism,
    )
    skewed_buckets = [
        bucket_id
        for bucket_id, size in bucket_sizes.items()
        if size > ROWS_PER_TASK + n_rows / N_KEY_BUCKETS
    ]
    if not skewed_buckets:
        return transform(df.repartition(n_partitions, *key))
    non_skewed_df = transform(
        df.filter(~bucket.isin(skewed_buckets)).repartition(n_partitions, *key)
    )
    return non_skewed_df.unionByName(
        (skew_transform or transform)(df.filter(bucket.isin(skewed_buckets)))
    )
