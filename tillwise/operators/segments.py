"""Assign customers to segments, using existing centres or by fitting K-Means to recency, frequency and spend."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import array, col, get, lit, map_from_arrays, sqrt

from tillwise.functions.geometry import nearest_centre
from tillwise.operators.kmeans import (
    N_STARTS,
    SEED,
    Clustering,
    fit_kmeans,
    refit_kmeans,
)
from tillwise.operators.scaling import RFM_Z_COLUMNS, standardize, log_standardize
from tillwise.scratch import small_rows
from tillwise.sources.tables import create_literal_df

# Segment names, indexed by cluster id.
SEGMENT_NAMES = ("high_value_active", "mid_value_potential", "high_churn_risk")

# Segments that are one-hot encoded in the model table; mid_value_potential is the baseline.
FLAGGED_SEGMENTS = ("high_value_active", "high_churn_risk")
SEGMENT_FLAG_COLUMNS = tuple(f"is_{name}" for name in FLAGGED_SEGMENTS)

CLUSTER_STATS_SCHEMA = "n_customers bigint, recency_z double, frequency_z double, monetary_z double, cost double"


def assign_segments(scaled: DataFrame, centres: DataFrame) -> DataFrame:
    """Add the ``cluster_id`` and ``segment`` of each standardised customer's nearest centre, and its ``distance``."""
    rows = _collect_centres(centres)
    nearest = nearest_centre(
        RFM_Z_COLUMNS, {row.cluster_id: _get_coordinates(row) for row in rows}
    )
    cluster_ids = array(*(lit(row.cluster_id).cast("bigint") for row in rows))
    segment_by_id = map_from_arrays(cluster_ids, lit([row.segment for row in rows]))
    cluster_id = col("nearest.cluster_id")
    return scaled.withColumn("nearest", nearest).select(
        *scaled.columns,
        cluster_id,
        segment_by_id[cluster_id].alias("segment"),
        sqrt("nearest.squared_distance").alias("distance"),
    )


def fit_segments(
    customers: DataFrame, n_starts: int = N_STARTS, seed: int = SEED
) -> DataFrame:
    """Standardise the features, fit three clusters, and add ``cluster_id`` and ``segment``.

    K-Means cluster ids are arbitrary, so segments are named from their centroids: the cluster with the highest mean
    recency is the churn risk, and of the other two, the one with the higher mean spend is the high-value segment.
    """
    scaled = standardize(customers)
    clustering = _fit_clustering(scaled, len(SEGMENT_NAMES), n_starts, seed)
    recency, _, monetary = clustering.means.T
    churn_index = recency.argmax()
    other_indices = [
        index for index in np.argsort(-monetary, kind="stable") if index != churn_index
    ]
    clustered = scaled.withColumn(
        "cluster_id",
        clustering.renumbered([*other_indices, churn_index]).cluster_id(RFM_Z_COLUMNS),
    )
    return with_segment_names(clustered)


def fit_log_segments(
    customers: DataFrame, k: int = 3, n_starts: int = N_STARTS, seed: int = SEED
) -> DataFrame:
    """Cluster on log-scaled features and add ``cluster_id``, numbered by descending mean log spend."""
    scaled = log_standardize(customers)
    clustering = _fit_clustering(scaled, k, n_starts, seed)
    _, _, monetary = clustering.means.T
    sorted_clustering = clustering.renumbered(np.argsort(-monetary, kind="stable"))
    return scaled.withColumn("cluster_id", sorted_clustering.cluster_id(RFM_Z_COLUMNS))


def with_segment_names(
    clustered: DataFrame, names: Sequence[str] = SEGMENT_NAMES
) -> DataFrame:
    """Add ``segment`` by using ``cluster_id`` as an index into ``names``."""
    return clustered.withColumn(
        "segment", get(lit(list(names)), col("cluster_id").cast("int"))
    )


def refit_centres(
    scaled: DataFrame, centres: DataFrame, tolerance: float = 0
) -> DataFrame:
    """Warm-start K-Means from ``centres``, preserving ids and names, and add ``n_customers`` and ``cost``."""
    rows = _collect_centres(centres)
    clustering = refit_kmeans(
        scaled.select(*RFM_Z_COLUMNS),
        [_get_coordinates(row) for row in rows],
        settled_share=tolerance,
    )
    fitted_rows = [
        (row.cluster_id, row.segment, *stats)
        for row, stats in zip(rows, _get_cluster_stats(clustering))
    ]
    return create_literal_df(
        scaled.sparkSession,
        fitted_rows,
        f"cluster_id bigint, segment string, {CLUSTER_STATS_SCHEMA}",
    )


def compare_segment_counts(
    scaled: DataFrame,
    k_values: Sequence[int] = range(2, 9),
    n_starts: int = N_STARTS,
    seed: int = SEED,
) -> DataFrame:
    """Return the size, centroid and cost of every cluster for each k, numbered by ascending mean recency."""
    rows = [
        (k, cluster_id, *stats)
        for k, clustering in fit_kmeans(
            scaled.select(*RFM_Z_COLUMNS), k_values, n_starts, seed
        ).items()
        for cluster_id, stats in enumerate(
            _get_cluster_stats(
                clustering.renumbered(np.lexsort(clustering.means.T[::-1]))
            )
        )
    ]
    return create_literal_df(
        scaled.sparkSession, rows, f"k int, cluster_id bigint, {CLUSTER_STATS_SCHEMA}"
    )


def get_segment_members(segments: DataFrame, cluster_id: int) -> DataFrame:
    """Return the customers in the given cluster."""
    return segments.filter(col("cluster_id") == cluster_id)


def with_segment_flags(
    segments: DataFrame, names: Sequence[str] = FLAGGED_SEGMENTS
) -> DataFrame:
    """Add a 0/1 column ``is_<name>`` for each named segment."""
    return segments.withColumns(
        {f"is_{name}": (col("segment") == name).cast("int") for name in names}
    )


def _fit_clustering(scaled: DataFrame, k: int, n_starts: int, seed: int) -> Clustering:
    clusterings = fit_kmeans(scaled.select(*RFM_Z_COLUMNS), [k], n_starts, seed)
    if k not in clusterings:
        raise ValueError(
            f"Cannot form {k} segments: fewer than {k} customers differ in recency, frequency or spend"
        )
    return clusterings[k]


def _collect_centres(centres: DataFrame) -> list[Row]:
    rows = sorted(
        small_rows(centres, "segment centres"), key=lambda row: row.cluster_id
    )
    if not rows:
        raise ValueError("There are no segment centres")
    return rows


def _get_coordinates(centre: Row) -> list[float]:
    return [centre[name] for name in RFM_Z_COLUMNS]


def _get_cluster_stats(clustering: Clustering) -> list[tuple]:
    stat_lists = (
        clustering.sizes.tolist(),
        clustering.means.tolist(),
        clustering.costs.tolist(),
    )
    return [(size, *mean, cost) for size, mean, cost in zip(*stat_lists)]
