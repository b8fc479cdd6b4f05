import math

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import with_conflicting_columns
from tests.support import read_table_rows
from tillwise.llm import neighbours, queries
from tillwise.llm.neighbours import SearchSettings, nearest_neighbours
from tillwise.sources.tables import create_literal_df

SCHEMA = "vec_id bigint, embedding array<double>"


def compute_recall(rows, matrix, k=20):
    """Return mean recall@k against brute force, asserting that scores are exact and correctly ranked."""
    recalls = []
    for query_id in range(0, len(matrix), 20):
        scores = matrix @ matrix[query_id]
        scores[query_id] = -np.inf
        query_rows = sorted(row for row in rows if row.query_id == query_id)
        assert [row.rank for row in query_rows] == list(range(1, k + 1))
        assert query_rows == sorted(
            query_rows, key=lambda row: (-row.score, row.vec_id)
        )
        assert [row.score for row in query_rows] == pytest.approx(
            [scores[row.vec_id] for row in query_rows], rel=1e-12
        )
        recalls.append(
            len({row.vec_id for row in query_rows} & set(np.argsort(-scores)[:k])) / k
        )
    return np.mean(recalls)


@pytest.mark.parametrize("shape", ["sphere", "clusters", "uneven norms"])
@pytest.mark.parametrize("rows_per_shard", [60, 700, 5000])
def test_recall_against_brute_force(spark, shape, rows_per_shard):
    rng = np.random.default_rng(1)
    matrix = rng.standard_normal((2000, 48))
    if shape == "clusters":
        matrix = rng.standard_normal((15, 48))[rng.integers(0, 15, 2000)] + 0.3 * matrix
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    if shape == "uneven norms":
        matrix *= rng.lognormal(0, 1, (2000, 1))
    vectors = create_literal_df(spark, list(enumerate(matrix.tolist())), SCHEMA)
    settings = SearchSettings(rows_per_shard=rows_per_shard, queries_per_block=60)
    assert (
        compute_recall(
            nearest_neighbours(
                vectors.filter("vec_id % 20 = 0"), vectors, 20, settings
            ).collect(),
            matrix,
        )
        > 0.95
    )


def test_only_frequently_colliding_vectors_are_verified(monkeypatch):
    matrix = np.random.default_rng(2).standard_normal((8000, 64))
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    index = neighbours._CollisionIndex(np.arange(8000), matrix, SearchSettings())
    original_verify = index._verify
    candidate_counts = []
    monkeypatch.setattr(
        index,
        "_verify",
        lambda *args: candidate_counts.append(len(args[1])) or original_verify(*args),
    )
    index.search(np.arange(50), matrix[:50], 20)
    assert len(candidate_counts) > 1
    assert sum(candidate_counts) < 0.3 * 50 * 8000


@pytest.mark.parametrize("n_sets", [1, 2, 7, 8, 20])
def test_bitwise_counting(n_sets):
    bits = np.random.default_rng(n_sets).integers(0, 2, (n_sets, 4096), np.uint8)
    for threshold in range(1, n_sets + 1):
        threshold_mask = neighbours._bits_set_in_at_least(
            threshold, np.packbits(bits, axis=1)
        )
        assert (np.unpackbits(threshold_mask) == (bits.sum(axis=0) >= threshold)).all()


def test_handles_edge_case_rows_and_ties(spark):
    invalid_embeddings = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    valid_rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (3, [2.0, 1.0]),
        (2, [2.0, 5.0]),
        (2, [9.0, 9.0]),
        (1, [-1.0, 0.0]),
    ]
    invalid_rows = [
        (None, [5.0, 5.0]),
        (4, [1.0, 1.0, 1.0]),
        *((20 * i, embedding) for i, embedding in enumerate(invalid_embeddings, 1)),
    ]
    vectors = with_conflicting_columns(
        create_literal_df(spark, valid_rows + invalid_rows, SCHEMA)
    )
    result = nearest_neighbours(vectors.filter("vec_id % 20 = 0"), vectors)
    assert sorted(result.collect()) == [(0, 1, 2, 2.0), (0, 2, 3, 2.0), (0, 3, 1, -1.0)]


@pytest.mark.parametrize("first_wave_shards", [1, 8])
def test_duplicate_vectors_are_ranked_by_id(spark, first_wave_shards):
    vectors = create_literal_df(
        spark, [(vec_id, [0.3, 0.1, 0.7]) for vec_id in range(500)], SCHEMA
    )
    settings = SearchSettings(rows_per_shard=100, first_wave_shards=first_wave_shards)
    result = nearest_neighbours(vectors.filter("vec_id = 1"), vectors, 3, settings)
    assert [row.vec_id for row in sorted(result.collect())] == [0, 2, 3]


def test_query_with_fewer_than_k_results_keeps_all_later_wave_candidates(
    spark, as_at_scale
):
    vectors = create_literal_df(
        spark, [(vec_id, [6.5 - vec_id, 1.0]) for vec_id in range(15)], SCHEMA
    )
    settings = SearchSettings(rows_per_shard=3, first_wave_shards=1)
    result = nearest_neighbours(vectors.filter("vec_id = 0"), vectors, 20, settings)
    assert [row.vec_id for row in sorted(result.collect())] == list(range(1, 15))


def test_later_wave_returns_only_candidates_above_score_threshold():
    matrix = np.random.default_rng(3).standard_normal((20_000, 32))
    scores = matrix[:100] @ matrix[100:].T
    score_thresholds = np.sort(scores[:, 1000:])[:, -20]
    query_block = {
        "vec_id": range(100),
        "embedding": list(matrix[:100]),
        "floor": score_thresholds,
        "floor_id": [0] * 100,
    }
    shard = {"vec_id": range(100, 1100), "embedding": list(matrix[100:1100])}
    result = neighbours._search_shard(
        pa.table(query_block), pa.table(shard), 20, SearchSettings()
    )
    actual_pairs = set(
        zip(result["query_id"].to_pylist(), result["vec_id"].to_pylist())
    )
    expected_pairs = {
        (query_id, 100 + offset)
        for query_id, offset in np.argwhere(
            scores[:, :1000] > score_thresholds[:, None]
        ).tolist()
    }
    assert actual_pairs <= expected_pairs and len(actual_pairs) > 0.95 * len(
        expected_pairs
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_empty_or_single_row_input_has_no_neighbours(spark, rows):
    vectors = create_literal_df(spark, rows, SCHEMA)
    assert nearest_neighbours(vectors, vectors).collect() == []


def test_query_meets_recall_target(spark, medium_data):
    matrix = np.array(
        [row[1] for row in sorted(read_table_rows(medium_data, "embeddings"))]
    )
    assert (
        compute_recall(queries.nearest_neighbours(spark, medium_data).collect(), matrix)
        > 0.95
    )
