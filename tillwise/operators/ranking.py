"""Ranking and prefix sums that scale to arbitrarily large groups."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    row_number,
    spark_partition_id,
)

from tillwise.scratch import materialize


def with_prefix_sums(
    df: DataFrame,
    weights: Mapping[str, Column],
    order: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add a column for each entry in ``weights`` with its exclusive prefix sum within the ``by`` group.

    A plain window would process a whole group in one task. Instead, rows are range-partitioned, each partition is
    summed independently, and only the partition totals are combined. ``order`` must be unique within a group, and the
    ``by`` columns must not be null.
    """
    # Checkpoint so that each row's partition assignment stays stable across retries.
    partitioned_df = materialize(
        df.repartitionByRange(*by, *order).withColumn("_range", spark_partition_id())
    )
    offset_window = (
        Window.partitionBy(*by)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Only a group that continues from the previous partition has an offset, so there is at most one row per partition.
    offsets_df = (
        partitioned_df.groupBy(*by, "_range")
        .agg(*(F.sum(weight).alias(name) for name, weight in weights.items()))
        .select(
            *by,
            "_range",
            *(F.sum(name).over(offset_window).alias(f"_{name}") for name in weights),
        )
        .dropna("all", subset=[f"_{name}" for name in weights])
    )
    local_window = (
        Window.partitionBy(*by, "_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_sums = (
        (
            coalesce(F.sum(weight).over(local_window), lit(0))
            + coalesce(f"_{name}", lit(0))
        ).alias(name)
        for name, weight in weights.items()
    )
    return partitioned_df.join(broadcast(offsets_df), [*by, "_range"], "left").select(
        *df.columns, *prefix_sums
    )


def with_prefix_sum(
    df: DataFrame,
    weight: Column,
    name: str,
    order: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add the exclusive prefix sum of a single weight. See ``with_prefix_sums``."""
    return with_prefix_sums(df, {name: weight}, order, by)


def with_row_index(
    df: DataFrame, name: str, order: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Add a consecutive, 0-based row index within each ``by`` group."""
    return with_prefix_sum(df, lit(1), name, order, by)


def top_k_per_group(
    df: DataFrame, k: int, order: Sequence[Column | str], by: Sequence[str]
) -> DataFrame:
    """Return the top ``k`` rows of each group with a 1-based ``position``.

    Spark applies the limit in each task before the shuffle, so a large group is never shuffled in full.
    """
    position = row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn("position", position).filter(col("position") <= k)


def top_k_overall(df: DataFrame, k: int, order: Sequence[Column | str]) -> DataFrame:
    """Return the top ``k`` rows with a 1-based ``position``."""
    return (
        df.orderBy(*order)
        .limit(k)
        .withColumn("position", row_number().over(Window.orderBy(*order)))
    )
