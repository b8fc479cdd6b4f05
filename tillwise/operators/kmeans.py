"""K-Means with multiple initialisations, multiple values of k, or user-supplied initial centres.

MLlib's KMeans supports none of these, and ten initialisations for each of seven values of k would scan the customer
data thousands of times. This implementation shares each scan across all active models:

1. Duplicate points are aggregated into a single weighted point.
2. All runs are initialised with greedy k-means++ (Arthur and Vassilvitskii, 2007), using one scan per centre.
3. Lloyd's algorithm iterates every run to convergence on the full dataset before the lowest-cost run is selected.

Results are independent of row order and partitioning, so the same points and seed produce the same clusters.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count

from tillwise.functions.geometry import nearest_centre
from tillwise.scratch import materialize

N_STARTS = 10
SEED = 42
MAX_ITERATIONS = 300
# Convergence tolerance: the maximum fraction of points that may be closer to another cluster's mean than to their own.
SETTLED_SHARE = 0.001

# Number of candidates sampled for each new centre; the lowest-cost candidate is kept.
SEED_TRIALS = 3
SPLITMIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


@dataclass(frozen=True)
class Clustering:
    """Clusters defined by ``centres``. ``costs`` holds each cluster's sum of squared distances to its mean."""

    centres: np.ndarray
    sizes: np.ndarray
    means: np.ndarray
    costs: np.ndarray

    def renumbered(self, order: Sequence[int]) -> "Clustering":
        """Return a copy in which cluster ``order[i]`` has ID i."""
        order = list(order)
        return Clustering(
            self.centres[order], self.sizes[order], self.means[order], self.costs[order]
        )

    def cluster_id(self, columns: Sequence[str]) -> Column:
        """Return an expression for the ID of each row's nearest centre."""
        return nearest_centre(columns, dict(enumerate(self.centres)))["cluster_id"]


def fit_kmeans(
    points: DataFrame,
    k_values: Sequence[int],
    n_starts: int = N_STARTS,
    seed: int = SEED,
) -> dict[int, Clustering]:
    """Fit standardised ``points`` and return the best of ``n_starts`` runs for each k.

    Values of k greater than the number of distinct points are skipped.
    """
    weighted_df = _to_weighted_points(points)
    n_distinct = weighted_df.count()
    k_values = [k for k in k_values if k <= n_distinct]
    if not k_values:
        return {}
    starts = _init_centres(weighted_df, max(k_values), n_starts, seed)
    fits = _settle(
        weighted_df,
        [centres[:k] for k in k_values for centres in starts],
        SETTLED_SHARE,
        MAX_ITERATIONS,
    )
    best_fits = {
        k: min(
            (fit for fit in fits if len(fit.sizes) == k),
            key=lambda fit: fit.costs.sum(),
        )
        for k in k_values
    }
    return {
        k: _relocate_empty_clusters(weighted_df, fit) for k, fit in best_fits.items()
    }


def refit_kmeans(
    points: DataFrame,
    centres: Sequence[Sequence[float]],
    max_iterations: int = MAX_ITERATIONS,
    settled_share: float = 0,
) -> Clustering:
    """Run Lloyd's algorithm from the given centres, by default until no point changes cluster.

    Centres of empty clusters are left unchanged.
    """
    return _settle(
        _to_weighted_points(points),
        [np.array(centres, float)],
        settled_share,
        max_iterations,
    )[0]


def _to_weighted_points(points: DataFrame) -> DataFrame:
    """Deduplicate points, append their count as a weight column, and repartition to one partition per core."""
    weighted_df = points.groupBy(*points.columns).agg(count("*").alias("_weight"))
    return materialize(
        weighted_df.repartition(
            points.sparkSession.sparkContext.defaultParallelism, *points.columns
        )
    )


def _settle(
    points: DataFrame,
    starts: list[np.ndarray],
    settled_share: float,
    max_iterations: int,
) -> list[Clustering]:
    clusterings = [clustering for clustering, _ in _scan(points, starts)]
    active = list(range(len(clusterings)))
    for _ in range(max_iterations - 1):
        if not active:
            break
        current = [clusterings[index] for index in active]
        updates = _scan(
            points, [fit.means for fit in current], [fit.centres for fit in current]
        )
        still_active = []
        for index, (updated, n_changed) in zip(active, updates):
            if n_changed > settled_share * updated.sizes.sum():
                still_active.append(index)
                clusterings[index] = updated
            elif n_changed == 0:
                clusterings[index] = updated
        active = still_active
    return clusterings


def _relocate_empty_clusters(points: DataFrame, clustering: Clustering) -> Clustering:
    """Move each empty cluster's centre to the point farthest from its nearest centre, then refit."""
    feature_cols = points.columns[:-1]
    while not clustering.sizes.all():
        centres = clustering.centres.copy()
        distance = nearest_centre(feature_cols, dict(enumerate(centres)))[
            "squared_distance"
        ]
        centres[clustering.sizes.argmin()] = (
            points.select(*feature_cols).orderBy(distance.desc(), *feature_cols).first()
        )
        [clustering] = _settle(points, [centres], SETTLED_SHARE, MAX_ITERATIONS)
    return clustering


def _map_reduce_batches(
    points: DataFrame, map_fn: Callable, reduce_fn: Callable
) -> np.ndarray | None:
    """Map each batch to a flat array with ``map_fn(coordinates, weights)`` and merge the arrays with ``reduce_fn``.

    Each task reduces its own batches first, so it sends at most one array to the driver.
    """

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        batch_arrays = (
            [column.to_numpy() for column in batch.columns] for batch in batches
        )
        summaries = (
            map_fn(np.stack(coordinates), weights)
            for *coordinates, weights in batch_arrays
        )
        for first in summaries:
            yield pa.record_batch(
                {"summary": [reduce(reduce_fn, summaries, first).tobytes()]}
            )

    partials = [
        np.frombuffer(row.summary)
        for row in points.mapInArrow(aggregate_partition, "summary binary").collect()
    ]
    return reduce(reduce_fn, partials) if partials else None


def _scan(
    points: DataFrame,
    models: list[np.ndarray],
    prev_models: list[np.ndarray] | None = None,
) -> list[tuple[Clustering, int]]:
    """Compute each model's clusters and the number of points reassigned since ``prev_models``, in a single pass."""

    def compute_cluster_stats(
        coordinates: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        stats = []
        for i, centres in enumerate(models):
            cluster, distance = _find_nearest_centres(coordinates, centres)
            changed = cluster != (
                _find_nearest_centres(coordinates, prev_models[i])[0]
                if prev_models
                else cluster
            )
            sums = [
                np.bincount(cluster, weights * x, len(centres))
                for x in (1.0, changed, distance, *coordinates)
            ]
            stats.append(np.column_stack(sums))
        return np.concatenate(stats).ravel()

    end_offsets = np.cumsum([len(centres) for centres in models])
    summary = _map_reduce_batches(points, compute_cluster_stats, np.add)
    if summary is None:
        summary = np.zeros(end_offsets[-1] * (3 + models[0].shape[1]))
    stats_by_model = np.split(summary.reshape(end_offsets[-1], -1), end_offsets[:-1])

    results = []
    for centres, model_stats in zip(models, stats_by_model):
        sizes, changed, costs, sums = (
            model_stats[:, 0],
            model_stats[:, 1],
            model_stats[:, 2],
            model_stats[:, 3:],
        )
        means = np.divide(
            sums, sizes[:, None], out=centres.copy(), where=sizes[:, None] > 0
        )
        costs_about_means = np.maximum(
            costs - sizes * ((means - centres) ** 2).sum(axis=1), 0
        )
        results.append(
            (
                Clustering(centres, sizes.astype(np.int64), means, costs_about_means),
                int(changed.sum()),
            )
        )
    return results


def _init_centres(
    points: DataFrame, k: int, n_starts: int, seed: int
) -> list[np.ndarray]:
    """Choose ``k`` initial centres per run with greedy k-means++. Any prefix also initialises a smaller k."""
    trials = np.empty((n_starts, 1, 0, len(points.columns) - 1))
    for step in range(k + 1):
        costs, samples = _compute_cost_and_sample(
            points, trials, np.random.default_rng([seed, step])
        )
        best_idx = np.arange(n_starts), costs.argmin(axis=1)
        centres = trials[best_idx]
        trials = np.concatenate(
            [
                np.repeat(centres[:, None], SEED_TRIALS, axis=1),
                samples[best_idx][:, :, None],
            ],
            axis=2,
        )
    return list(centres)


def _compute_cost_and_sample(
    points: DataFrame, trials: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, ...]:
    """Compute the cost of each run's trial centres and sample points in proportion to their cost, in a single pass.

    For weighted sampling, each point gets an exponential variate, derived from a hash of its coordinates, with a rate
    equal to its cost. The point with the smallest variate is selected.
    """
    n_starts, n_trials, _, n_dimensions = trials.shape
    salts = rng.integers(2**64, size=(n_starts, SEED_TRIALS, 1), dtype=np.uint64)
    shape = (n_starts, n_trials, SEED_TRIALS, 2 + n_dimensions)

    def sample_batch(coordinates: np.ndarray, weights: np.ndarray) -> np.ndarray:
        result = np.empty(shape)
        for start, salt in enumerate(salts):
            exp_variates = -np.log(_hashed_uniforms(coordinates, salt))
            for trial, centres in enumerate(trials[start]):
                costs = weights * (
                    _find_nearest_centres(coordinates, centres)[1]
                    if len(centres)
                    else 1.0
                )
                priorities = costs / exp_variates
                samples = coordinates.T[priorities.argmax(axis=1)]
                result[start, trial] = np.column_stack(
                    [np.full(SEED_TRIALS, costs.sum()), priorities.max(axis=1), samples]
                )
        return result.ravel()

    def merge_samples(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        a, b = a.reshape(shape), b.reshape(shape)
        merged = np.where(a[..., [1]] >= b[..., [1]], a, b)
        merged[..., 0] = a[..., 0] + b[..., 0]
        return merged.ravel()

    summary = _map_reduce_batches(points, sample_batch, merge_samples).reshape(shape)
    return summary[:, :, 0, 0], summary[..., 2:]


def _hashed_uniforms(coordinates: np.ndarray, salts: np.ndarray) -> np.ndarray:
    """Return a deterministic uniform value in the open interval (0, 1) for each salt and point."""
    state = salts
    for values in (coordinates + 0.0).view(np.uint64):
        state = state ^ values
        for multiplier in SPLITMIX_MULTIPLIERS:
            state = (state ^ (state >> 31)) * np.uint64(multiplier)
    return ((state >> 12) + 0.5) / 2**52


def _find_nearest_centres(
    coordinates: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    distances = _squared_distances(coordinates, centres)
    return distances.argmin(axis=0), distances.min(axis=0)


def _squared_distances(coordinates: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return squared distances of shape (n_centres, n_points) for ``coordinates`` of shape (n_dimensions, n_points)."""
    return sum(
        (values - centres[:, [dimension]]) ** 2
        for dimension, values in enumerate(coordinates)
    )
