import random
import re

import numpy as np
import pytest
import xxhash

from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    sort_rows,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import read_table_rows
from tillwise.llm import queries
from tillwise.llm.simhash import (
    drop_near_duplicates,
    near_duplicate_groups,
    find_near_pairs,
)
from tillwise.llm.vantage import BIT_POSITIONS, VantagePointIndex, VantageTree
from tillwise.sources.tables import create_literal_df


def reference_simhash(text):
    words = re.findall(
        "[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        words[start : start + 3]
        for start in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def brute_force_groups(rows, max_distance=2):
    fingerprints = [reference_simhash(text) for _, text in rows]
    groups = []
    for fingerprint in set(fingerprints):
        connected_groups = [
            group
            for group in groups
            if any((fingerprint ^ other).bit_count() <= max_distance for other in group)
        ]
        groups = [group for group in groups if group not in connected_groups] + [
            {fingerprint}.union(*connected_groups)
        ]
    for group in groups:
        members = [
            (doc_id, fingerprint)
            for (doc_id, _), fingerprint in zip(rows, fingerprints)
            if fingerprint in group
        ]
        min_doc_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        yield from (
            (doc_id, f"{fingerprint:016x}", min_doc_id)
            for doc_id, fingerprint in members
        )


@pytest.mark.parametrize(("max_distance", "shard_size"), [(2, 40), (3, 5000)])
def test_sharded_pair_search_matches_brute_force(spark, max_distance, shard_size):
    rng = np.random.default_rng(1)
    random_points = rng.integers(-(2**63), 2**63, 900)
    neighbours = (
        random_points
        ^ (1 << rng.integers(0, 64, 900))
        ^ (1 << rng.integers(0, 64, 900))
    )
    dense_cluster = random_points[0] ^ rng.integers(0, 2**12, 900)
    points = np.unique([*random_points, *neighbours, *dense_cluster])
    hamming_distances = np.bitwise_count((points[:, None] ^ points).view(np.uint64))
    expected = [
        (points[a], points[b])
        for a, b in np.argwhere(np.triu(hamming_distances <= max_distance, 1))
    ]

    fingerprints_df = create_literal_df(
        spark, [(point,) for point in points.tolist()], "fingerprint bigint"
    )
    assert (
        sorted(
            tuple(sorted(pair))
            for pair in find_near_pairs(
                fingerprints_df, max_distance, shard_size
            ).collect()
        )
        == expected
    )


def test_triangle_inequality_prunes_most_leaves():
    points = np.random.default_rng(2).integers(-(2**63), 2**63, 50_000)
    tree = VantageTree.fit(points, 10)
    assert np.bincount(tree.leaves(points)).max() < 200
    assert len(tree.reachable_leaves(points[:1000], 2)[0]) < 0.05 * 1000 * 2**10


@pytest.mark.parametrize("depth", [8, 12, 15])
def test_visited_leaf_count_is_at_most_quadratic_in_depth(depth):
    points = np.random.default_rng(depth).integers(-(2**63), 2**63, 32 * 2**depth)
    query_indices, _, _ = VantageTree.fit(points, depth).reachable_leaves(
        points[:1000], 2
    )
    assert len(query_indices) / 1000 < depth**2 / 3


def test_leaves_stay_balanced_for_clustered_points():
    rng = np.random.default_rng(4)
    dense_cluster = 12345 ^ (rng.choice(2**20, 20_000, replace=False) << 40)
    points = np.concatenate([dense_cluster, rng.integers(-(2**63), 2**63, 40_000)])
    assert (
        np.bincount(VantageTree.fit(points, 6, BIT_POSITIONS[:30]).leaves(points)).max()
        < 3 * len(points) / 2**6
    )


@pytest.mark.parametrize("reach", [0, 1, 2, 5, 64])
@pytest.mark.parametrize(
    "bits", [BIT_POSITIONS, BIT_POSITIONS[40:], BIT_POSITIONS[62:], BIT_POSITIONS[64:]]
)
def test_index_search_is_exact_regardless_of_available_bits(reach, bits):
    rng = np.random.default_rng(reach)
    flip_masks = np.bitwise_xor.reduce(
        1 << rng.integers(0, 64, (700, 3)), axis=1, where=rng.random((700, 3)) < 0.5
    )
    points = np.unique(rng.choice(rng.integers(-(2**63), 2**63, 60), 700) ^ flip_masks)
    expected_indices = np.argwhere(
        np.bitwise_count((points[:, None] ^ points).view(np.uint64)) <= reach
    )
    result_batches = VantagePointIndex(points, bits).search(
        points, np.zeros(len(points), int), reach
    )
    assert (
        sorted(
            np.concatenate(
                [np.column_stack(pairs) for pairs in result_batches]
            ).tolist()
        )
        == points[expected_indices].tolist()
    )


def test_transitive_duplicates_and_skewed_group_match_brute_force(spark, as_at_scale):
    rng = random.Random(3)
    words = generate_text(rng, 300).split()
    texts = [generate_text(rng, 50)] * 60 + [generate_text(rng, 40) for _ in range(40)]
    for _ in range(80):
        words[rng.randrange(len(words))] = generate_text(rng, 1)
        texts.append(" ".join(words))
    rows = list(zip(rng.sample(range(1000), len(texts)), texts))
    expected = list(brute_force_groups(rows))
    assert len({row[2] for row in expected}) < len({row[1] for row in expected})
    assert sort_rows(
        near_duplicate_groups(documents(spark, rows)).collect()
    ) == sort_rows(expected)
    deduped_rows = drop_near_duplicates(documents(spark, rows)).collect()
    assert sorted(row.doc_id for row in deduped_rows) == sorted(
        {row[2] for row in expected}
    )


def test_handles_edge_case_rows(spark):
    docs = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    assert sort_rows(near_duplicate_groups(docs).collect()) == sort_rows(
        brute_force_groups(make_edge_case_rows())
    )
    deduped_df = drop_near_duplicates(docs)
    assert sort_rows(deduped_df.select("doc_id").collect()) == sort_rows(
        (doc_id,) for doc_id in (1, 4, 5, 6, 6, None, -7, 2**62, 9)
    )
    assert_conflicting_columns_preserved(deduped_df)


def test_handles_empty_input(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, small_data):
    expected = brute_force_groups(
        [row[:2] for row in read_table_rows(small_data, "documents")]
    )
    assert sort_rows(
        queries.near_duplicate_groups(spark, small_data).collect()
    ) == sort_rows(expected)
