from itertools import product

import numpy as np
import pytest

from tests.support import rows, read_table_rows
from tillwise import schemas
from tillwise.operators import kmeans, segments, strategies
from tillwise.operators.customers import RFM_COLUMNS
from tillwise.operators.scaling import RFM_Z_COLUMNS, standardize
from tillwise.queries import jobs
from tillwise.queries import segments as segment_queries
from tillwise.sources.tables import create_literal_df

RFM_SCHEMA = "customer_id bigint, recency bigint, frequency bigint, monetary double"


def reference_kmeans(points, centroids):
    """Run Lloyd's algorithm to convergence and return the centroids, cluster assignments and total cost."""
    clusters = None
    while True:
        distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        if np.array_equal(clusters, clusters := distances.argmin(axis=1)):
            return centroids, clusters, distances.min(axis=1).sum()
        centroids = np.array(
            [
                points[clusters == i].mean(0) if i in clusters else old
                for i, old in enumerate(centroids)
            ]
        )


def find_min_kmeans_cost(points, k):
    """Return the lowest cost across multiple independent k-means++ initializations."""
    rng, costs = np.random.default_rng(0), []
    for _ in range(25):
        centroids = rng.choice(points, 1)
        while len(centroids) < k:
            weights = ((points[:, None] - centroids) ** 2).sum(axis=2).min(axis=1)
            centroids = np.vstack(
                [centroids, rng.choice(points, p=weights / weights.sum())]
            )
        costs.append(reference_kmeans(points, centroids)[2])
    return min(costs)


@pytest.fixture(scope="module")
def scaled_points(spark, medium_data):
    return np.array(
        segment_queries.standardized_rfm(spark, medium_data)
        .select(*RFM_Z_COLUMNS)
        .collect()
    )


def test_standardize_uses_population_stddev(spark):
    rfm_df = create_literal_df(
        spark,
        [(n, recency, 3, 0.1) for n, recency in enumerate([1, 1, 31, 31, 1, 31])],
        RFM_SCHEMA,
    )
    assert {
        tuple(row) for row in standardize(rfm_df).select(*RFM_Z_COLUMNS).collect()
    } == {(-1, 0, 0), (1, 0, 0)}


def test_segment_names_match_rfm_profiles(spark):
    profiles = {
        "high_churn_risk": (300, 1, 900),
        "high_value_active": (5, 40, 800),
        "mid_value_potential": (40, 5, 90),
    }
    customers = [
        (name, r + jitter, f, m + jitter / 2)
        for name, (r, f, m) in profiles.items()
        for jitter in range(20)
    ]
    rfm_df = create_literal_df(
        spark, customers, RFM_SCHEMA.replace("customer_id bigint", "expected string")
    )
    segmented_df = segments.fit_segments(rfm_df)
    assert set(rows(segmented_df.select("cluster_id", "segment", "expected"))) == {
        (cluster_id, name, name)
        for cluster_id, name in enumerate(segments.SEGMENT_NAMES)
    }
    assert segments.get_segment_members(segmented_df, 2).count() == 20


def test_fit_segments_raises_on_too_few_distinct_points(spark):
    rfm_df = create_literal_df(
        spark, [(n, 1 + n % 2, 1, 5.0) for n in range(10)], RFM_SCHEMA
    )
    with pytest.raises(ValueError, match="fewer than 3"):
        segments.fit_segments(rfm_df)


def test_kmeans_separates_nearly_identical_points(spark):
    points_df = create_literal_df(
        spark, [(0.0,), (1e-12,), (1e-12,), (5.0,)], "x double"
    )
    fits = kmeans.fit_kmeans(points_df, [2, 3, 4])
    assert {k: sorted(fit.sizes) for k, fit in fits.items()} == {
        2: [1, 3],
        3: [1, 1, 2],
    }


def test_kmeans_finds_global_optimum_for_few_close_points(spark):
    points = np.vstack([np.random.default_rng(2).normal(0, 0.01, (7, 2)), [[3, 3]]])

    def compute_cost(clusters):
        return sum(
            points[clusters == i].var(axis=0).sum() * (clusters == i).sum()
            for i in set(clusters)
        )

    min_cost = min(
        compute_cost(np.array([*clusters, 3]))
        for clusters in product(range(3), repeat=7)
    )
    fit = kmeans.fit_kmeans(
        create_literal_df(spark, points.tolist(), "x double, y double"), [4]
    )[4]
    assert fit.costs.sum() == pytest.approx(min_cost)


@pytest.mark.parametrize(
    ("query", "slack"),
    [(jobs.segmentation_job, 1.3), (segment_queries.log_rfm_segments, 1.1)],
)
def test_segmentation_converges_near_min_cost_on_large_data(
    spark, large_data, query, slack
):
    result = query(spark, large_data).toPandas()
    points = result[
        list(RFM_COLUMNS if "recency" in result else RFM_Z_COLUMNS)
    ].to_numpy(float)
    points, clusters = (points - points.mean(axis=0)) / points.std(
        axis=0
    ), result.cluster_id.to_numpy()
    distances = (
        (points[:, None] - [points[clusters == i].mean(axis=0) for i in range(3)]) ** 2
    ).sum(axis=2)
    assert len(np.unique(points, axis=0)) > 10_000
    assert (distances.argmin(axis=1) == clusters).mean() >= 0.99
    assert np.choose(clusters, distances.T).sum() <= slack * find_min_kmeans_cost(
        points, 3
    )


def test_segment_count_selection_converges_for_every_k_on_large_data(spark, large_data):
    points = (
        segment_queries.standardized_rfm(spark, large_data)
        .select(*RFM_Z_COLUMNS)
        .toPandas()
        .to_numpy()
    )
    for k, fit in (
        segment_queries.segment_count_selection(spark, large_data)
        .toPandas()
        .groupby("k")
    ):
        nearest = (
            ((points[:, None] - fit[list(RFM_Z_COLUMNS)].to_numpy()) ** 2)
            .sum(axis=2)
            .argmin(axis=1)
        )
        assert fit.n_customers.sum() == len(points)
        assert np.abs(np.bincount(nearest) - fit.n_customers).sum() <= 0.01 * len(
            points
        )
        assert k not in (2, 5) or fit.cost.sum() <= 1.3 * find_min_kmeans_cost(
            points, k
        )


def test_best_fit_is_selected_after_all_initializations_converge(spark, monkeypatch):
    original_settle = kmeans._settle
    converged_fits = []
    monkeypatch.setattr(
        kmeans,
        "_settle",
        lambda *args: converged_fits.extend(original_settle(*args)) or converged_fits,
    )
    points = np.random.default_rng(3).lognormal(size=(500, 2))
    best_fit = kmeans.fit_kmeans(
        create_literal_df(spark, points.tolist(), "x double, y double"), [5]
    )[5]
    costs = [fit.costs.sum() for fit in converged_fits]
    assert len(costs) == 10 and best_fit.costs.sum() == min(costs) < max(costs)
    assert costs == pytest.approx(
        [reference_kmeans(points, fit.means)[2] for fit in converged_fits]
    )


def test_fit_does_not_depend_on_partitioning(spark, as_at_scale):
    points_df = create_literal_df(
        spark,
        np.random.default_rng(1).normal(size=(600, 2)).tolist(),
        "x double, y double",
    )
    first, second = (
        kmeans.fit_kmeans(df, [4])[4]
        for df in (points_df.coalesce(1), points_df.repartition(3))
    )
    assert first.sizes.tolist() == second.sizes.tolist()
    assert first.means == pytest.approx(second.means)


def test_refit_matches_reference_kmeans(spark, medium_data, scaled_points):
    initial_centroids = np.array(
        [row[2:] for row in sorted(read_table_rows(medium_data, "segment_centres"))]
    )
    centroids, clusters, _ = reference_kmeans(scaled_points, initial_centroids)
    expected = [
        (
            i,
            *centroid,
            (clusters == i).sum(),
            ((scaled_points[clusters == i] - centroid) ** 2).sum(),
        )
        for i, centroid in enumerate(centroids)
    ]
    assert np.array(
        rows(segment_queries.kmeans_from_centres(spark, medium_data))
    ) == pytest.approx(np.array(expected))


def test_empty_cluster_keeps_its_centroid(spark):
    fit = kmeans.refit_kmeans(
        create_literal_df(spark, [(0.0,), (2.0,)], "x double"),
        [[0.5], [0.5], [99.0]],
        1,
    )
    assert (fit.sizes.tolist(), fit.means.tolist(), fit.costs.tolist()) == (
        [2, 0, 0],
        [[1], [0.5], [99]],
        [2, 0, 0],
    )


def test_segment_count_selection_is_near_min_cost_for_every_k(
    spark, medium_data, scaled_points
):
    result = segment_queries.segment_count_selection(spark, medium_data).toPandas()
    assert sorted(set(result.k)) == list(range(2, 9))
    for k, clusters in result.groupby("k"):
        assert (
            clusters.cluster_id.tolist() == list(range(k))
            and clusters.recency_z.is_monotonic_increasing
        )
        assert clusters.n_customers.min() >= 1 and clusters.n_customers.sum() == len(
            scaled_points
        )
        distances = (
            (scaled_points[:, None] - clusters[list(RFM_Z_COLUMNS)].to_numpy()) ** 2
        ).sum(axis=2)
        assert clusters.cost.sum() == pytest.approx(
            distances.min(axis=1).sum(), rel=0.001
        )
        assert clusters.cost.sum() <= 1.1 * find_min_kmeans_cost(scaled_points, k)


def test_log_rfm_segments_converge_and_are_ordered_by_spend(spark, medium_data):
    result = segment_queries.log_rfm_segments(spark, medium_data).toPandas()
    points = result[list(RFM_Z_COLUMNS)].to_numpy()
    means = result.groupby("cluster_id")[list(RFM_Z_COLUMNS)].mean()
    distances = ((points[:, None] - means.to_numpy()) ** 2).sum(axis=2)
    assert (
        points.std(axis=0) == pytest.approx(1)
        and means.monetary_z.is_monotonic_decreasing
    )
    assert (distances.argmin(axis=1) == result.cluster_id).mean() >= 0.999
    assert distances.min(axis=1).sum() <= 1.02 * find_min_kmeans_cost(points, 3)
    assert result.cluster_id.value_counts().min() > 20


def test_strategy_uses_lowest_numbered_matching_rule_and_literal_keywords(spark):
    segments_df = create_literal_df(
        spark, [("a_b",), ("axb",), ("A_B",)], "segment string"
    )
    rules_df = create_literal_df(
        spark, [(9, "a", "any a"), (1, "a_b", "exact")], schemas.STRATEGY_RULES
    )
    assert dict(strategies.with_strategy(segments_df, rules_df).collect()) == {
        "a_b": "exact",
        "axb": "any a",
        "A_B": None,
    }


def test_default_strategies_cover_every_segment_name(spark):
    segments_df = create_literal_df(
        spark,
        [(name,) for name in (*segments.SEGMENT_NAMES, "other")],
        "segment string",
    )
    result = strategies.with_strategy(
        segments_df, strategies.build_default_strategy_rules(spark)
    ).collect()
    assert [row.strategy for row in result] == [
        strategy for _, _, strategy in strategies.DEFAULT_RULES
    ]
