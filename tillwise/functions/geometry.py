"""Distances from a row's feature columns to fixed points."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql.functions import array, array_min, col, lit, struct


def squared_distance(columns: Sequence[str], point: Sequence[float]) -> Column:
    """Return the squared Euclidean distance between ``columns`` and ``point``."""
    diffs = [
        col(name) - float(value) for name, value in zip(columns, point, strict=True)
    ]
    return reduce(add, (diff * diff for diff in diffs))


def nearest_centre(
    columns: Sequence[str], centres: Mapping[int, Sequence[float]]
) -> Column:
    """Return a struct of the nearest centre's ``squared_distance`` and ``cluster_id``, breaking ties by lowest id."""
    candidates = [
        struct(
            squared_distance(columns, centre).alias("squared_distance"),
            lit(cluster_id).cast("bigint").alias("cluster_id"),
        )
        for cluster_id, centre in centres.items()
    ]
    return array_min(array(*candidates))
