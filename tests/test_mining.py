import math
import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, spark_partition_id

from tests.support import (
    brute_force_itemsets,
    sort_rows,
    make_items_df,
    make_line,
    rows,
    write_data_dir,
)
from tillwise.operators import itemsets, joins, levels, recommend, rules
from tillwise.queries import itemsets as itemset_queries
from tillwise.sources.tables import create_literal_df


def make_random_baskets(seed, n_baskets, items="abcdefgh"):
    rng = random.Random(seed)
    probabilities = {item: 0.6 / (1 + rank / 3) for rank, item in enumerate(items)}
    return [
        {item for item in items if rng.random() < probabilities[item]}
        for _ in range(n_baskets)
    ]


def collect_itemset_counts(itemsets_df):
    return {tuple(row["items"]): row.freq for row in itemsets_df.collect()}


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(
    baskets=st.lists(
        st.sets(st.sampled_from(["", " ", "a", "A", "é", "～", "😀"])), max_size=30
    ),
    min_support=st.sampled_from([0.01, 0.2, 0.5, 1]),
)
def test_itemsets_match_brute_force(spark, baskets, min_support):
    itemsets_df = itemsets.frequent_itemsets(make_items_df(spark, baskets), min_support)
    assert collect_itemset_counts(itemsets_df) == brute_force_itemsets(
        baskets, min_support
    )


def test_itemsets_match_brute_force_across_chunks_passes_and_slices(spark, monkeypatch):
    monkeypatch.setattr(itemsets, "CANDIDATES_PER_PASS", 20)
    monkeypatch.setattr(itemsets, "LOOKAHEAD_CANDIDATES", 12)
    monkeypatch.setattr(joins, "SLICE_BYTES", 300)
    monkeypatch.setattr(itemsets, "BASKETS_PER_CHUNK", 70)
    markets = {
        "large": make_random_baskets(1, 600),
        "small": make_random_baskets(2, 40),
    }
    large_df, small_df = (
        make_items_df(spark, baskets).withColumn("market", lit(name))
        for name, baskets in markets.items()
    )

    itemsets_df = itemsets.frequent_itemsets(
        large_df.union(small_df), 0.04, by=["market"], min_count=5
    )
    for name, baskets in markets.items():
        assert collect_itemset_counts(
            itemsets_df.filter(col("market") == name)
        ) == brute_force_itemsets(baskets, 0.04, min_count=5)
    assert collect_itemset_counts(
        itemsets.frequent_itemsets(large_df, 0.04)
    ) == brute_force_itemsets(markets["large"], 0.04)


def test_min_support_threshold_is_inclusive(spark):
    itemsets_df = itemsets.frequent_itemsets(
        make_items_df(spark, ["a"] * 7 + ["b"] * 6 + ["c"] * 87), 0.07
    )
    assert collect_itemset_counts(itemsets_df) == {("a",): 7, ("c",): 87}


def test_oversized_basket_is_included_in_counts(spark):
    baskets = [["a", "b", *map(str, range(20_000))]] + ["ab"] * 3 + ["c"] * 196
    itemsets_df = itemsets.frequent_itemsets(make_items_df(spark, baskets))
    assert collect_itemset_counts(itemsets_df) == {
        ("a",): 4,
        ("b",): 4,
        ("a", "b"): 4,
        ("c",): 196,
    }


@pytest.mark.parametrize("repeats", [3, 30_000])
def test_duplicate_lines_are_counted_once(spark, repeats):
    itemsets_df = itemsets.frequent_itemsets(
        make_items_df(spark, ["ab" * repeats, "a", "a"]), 0.5
    )
    assert rows(itemsets_df) == [(["a"], 3, 3)]


def test_count_itemsets_returns_zero_for_absent_itemsets(spark):
    candidates_df = create_literal_df(
        spark, [(["a"],), (["a", "b"],), (["a", "z"],)], "items array<string>"
    )
    counts_df = itemsets.count_itemsets(
        make_items_df(spark, ["ab", "ac", "c"]), candidates_df
    )
    assert collect_itemset_counts(counts_df) == {
        ("a",): 2,
        ("a", "b"): 1,
        ("a", "z"): 0,
    }


@pytest.fixture
def pass_sizes(monkeypatch):
    """Record the number of candidates in each counting pass."""
    sizes = []
    original_count_levels = levels.count_levels

    def count_levels_spy(chunks, candidates):
        sizes.append(sum(map(len, candidates)))
        return original_count_levels(chunks, candidates)

    monkeypatch.setattr(levels, "count_levels", count_levels_spy)
    return sizes


def test_large_itemset_just_below_min_support_is_pruned(spark, pass_sizes):
    bundle = [f"gift {n}" for n in range(30)]
    baskets = [bundle] * 720 + [[item] for item in bundle] * 160
    itemsets_df = itemsets.frequent_itemsets(
        make_items_df(spark, baskets + [["card"]] * (80_000 - len(baskets)))
    )
    assert collect_itemset_counts(itemsets_df) == {
        **{(item,): 880 for item in bundle},
        ("card",): 80_000 - len(baskets),
    }
    assert sum(pass_sizes) < 10_000


def test_large_basket_pairs_are_counted_in_multiple_passes(
    spark, monkeypatch, pass_sizes
):
    monkeypatch.setattr(itemsets, "CANDIDATES_PER_PASS", 2000)
    large_basket = [f"{n:03}" for n in range(120)]
    counts = collect_itemset_counts(
        itemsets.count_items_and_pairs(
            make_items_df(spark, [large_basket, large_basket[:2]])
        )
    )
    assert (
        len(counts) == 120 + math.comb(120, 2)
        and counts["000", "001"] == 2
        and counts["118", "119"] == 1
    )
    assert len(pass_sizes) >= 4 and max(pass_sizes) <= 2000 + 2 * 120


def test_counting_pass_over_large_basket_is_distributed_across_tasks(spark):
    basket_df = spark.range(600).selectExpr(
        "0L AS group", "'1' AS invoice_no", "id AS item", "1L AS n_chunks"
    )
    pairs = np.array([(0, 1, *pair) for pair in combinations(range(600), 2)])
    counts = levels.count_levels_per_task(
        levels.build_basket_bitmaps(basket_df), [pairs]
    ).withColumn("task", spark_partition_id())
    counts = counts.toArrow()
    assert np.bincount(counts["task"]).max() <= len(pairs) / 3
    assert np.array_equal(*levels.group_into_levels(counts["row"]), pairs) and set(
        counts["freq"].to_pylist()
    ) == {1}


def test_approximate_supports_meet_error_bounds_at_boundary_values(
    spark, small_data, tmp_path
):
    baskets = ["ab"] * 120 + ["cd"] * 79 + ["c", "d"] * 41 + ["efg"] * 120 + ["h"] * 79
    baskets += ["z"] * (10_000 - len(baskets))
    lines = [
        make_line(str(basket_id), description=item)
        for basket_id, basket in enumerate(baskets)
        for item in basket
    ]
    data_dir = write_data_dir(spark, tmp_path, small_data, invoice_lines=lines)
    approx = dict(
        itemset_queries.approx_frequent_itemsets(spark, data_dir)
        .drop("n_items")
        .collect()
    )
    exact = {
        " | ".join(items): count / 10_000
        for items, count in brute_force_itemsets(baskets, 0.008).items()
    }
    assert (
        {name for name, support in exact.items() if support >= 0.012}
        <= set(approx)
        <= set(exact)
    )
    assert all(abs(support - exact[name]) <= 0.002 for name, support in approx.items())


def brute_force_rules(counts, min_confidence_pct):
    for itemset, freq in counts.items():
        for size in range(1, len(itemset)):
            for antecedent in combinations(itemset, size):
                if freq * 100 >= counts[antecedent] * min_confidence_pct:
                    yield list(antecedent), sorted(
                        set(itemset) - set(antecedent)
                    ), freq / counts[antecedent]


def test_rules_match_brute_force(spark):
    baskets = make_random_baskets(4, 100)
    rules_df = rules.generate_association_rules(
        itemsets.frequent_itemsets(make_items_df(spark, baskets), 0.02), 0.3
    )
    expected = brute_force_rules(brute_force_itemsets(baskets, 0.02), 30)
    assert rows(rules_df.select("antecedent", "consequent", "confidence")) == sort_rows(
        expected
    )


def test_top_rules_is_empty_when_no_rules_are_found(spark):
    rules_df = rules.generate_association_rules(
        itemsets.frequent_itemsets(make_items_df(spark, ["a", "b"]))
    )
    assert rows(rules.top_rules(rules_df)) == []


def test_recommendations_match_brute_force_across_chunks(spark, monkeypatch):
    monkeypatch.setattr(recommend, "HOLDINGS_PER_CHUNK", 100)
    monkeypatch.setattr(joins, "SLICE_BYTES", 2000)
    baskets = make_random_baskets(5, 300)
    all_rules = list(brute_force_rules(brute_force_itemsets(baskets, 0.03), 10))
    expected = []
    for basket_id, basket in enumerate(baskets):
        max_confidence = {}
        for antecedent, (item, *other_items), confidence in all_rules:
            if not other_items and basket >= set(antecedent) and item not in basket:
                max_confidence[item] = max(confidence, max_confidence.get(item, 0))
        ranked = sorted(
            max_confidence.items(), key=lambda candidate: (-candidate[1], candidate[0])
        )
        expected += [
            (str(basket_id), rank, *candidate)
            for rank, candidate in enumerate(ranked[:2], start=1)
        ]

    items_df = make_items_df(spark, baskets)
    rules_df = recommend.build_recommendation_rules(
        itemsets.frequent_itemsets(items_df, 0.03)
    )
    assert rows(
        recommend.recommend(items_df, "invoice_no", rules_df, k=2)
    ) == sort_rows(expected)
