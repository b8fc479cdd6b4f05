"""Stratified train/test splits of customers with exact class proportions.

``randomSplit`` and ``sampleBy`` give only approximate sizes and depend on the partitioning. Instead, customers are
sorted by a seeded hash of their id and split at exact row indices.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, coalesce, col, count_if, lit, when, xxhash64

from tillwise.functions.numbers import to_exact_fraction
from tillwise.operators.ranking import with_row_index
from tillwise.scratch import materialize, small_rows

HOLDOUT_FRACTION = 0.2
N_FOLDS = 5
SEED = 42


def allocate_holdout_counts(
    class_sizes: Mapping[int, int], fraction: float = HOLDOUT_FRACTION
) -> dict[int, int]:
    """Allocate ``fraction`` of all rows, rounded up, to classes by largest remainder; ties go to the lower label."""
    total = sum(class_sizes.values())
    n_holdout = math.ceil(total * to_exact_fraction(fraction))
    holdout_counts = {
        label: size * n_holdout // total for label, size in class_sizes.items()
    }
    labels_by_remainder = sorted(
        class_sizes,
        key=lambda label: (-(class_sizes[label] * n_holdout % total), label),
    )
    for label in labels_by_remainder[: n_holdout - sum(holdout_counts.values())]:
        holdout_counts[label] += 1
    return holdout_counts


def stratified_split(
    labelled: DataFrame,
    holdout_fraction: float = HOLDOUT_FRACTION,
    n_folds: int = N_FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Add ``held_out`` and, for training rows, a ``fold``. Fold sizes differ by at most one, per label and overall."""
    sizes = dict(sorted(small_rows(labelled.groupBy("label").count(), "labels")))
    holdout_counts = allocate_holdout_counts(sizes, holdout_fraction)
    # Continue the round-robin fold assignment across labels to keep the overall fold sizes balanced.
    fold_offsets = {
        label: sum(
            sizes[lower] - holdout_counts[lower] for lower in sizes if lower < label
        )
        for label in sizes
    }

    hashed = labelled.withColumn("draw", xxhash64(lit(seed), "customer_id"))
    indexed = with_row_index(
        hashed, "place", order=["draw", "customer_id"], by=["label"]
    )
    train_index = col("place") - _map_label_to_value(holdout_counts)
    fold = when(
        train_index >= 0, (train_index + _map_label_to_value(fold_offsets)) % n_folds
    ).cast("int")
    return materialize(
        indexed.select(
            *labelled.columns, (train_index < 0).alias("held_out"), fold.alias("fold")
        )
    )


def summarize_split(split: DataFrame) -> DataFrame:
    """Return the training and holdout row counts and the overall repurchase rate."""
    return split.agg(
        count_if(~col("held_out")).alias("n_training"),
        count_if("held_out").alias("n_held_out"),
        avg("label").alias("repurchase_rate"),
    )


def _map_label_to_value(values: Mapping[int, int]) -> Column:
    return coalesce(
        *(when(col("label") == label, value) for label, value in values.items()), lit(0)
    )
