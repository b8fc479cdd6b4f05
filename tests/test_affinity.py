import random
import tracemalloc
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from tests.support import sort_rows, make_items_df, rows
from tillwise.operators import components, joins
from tillwise.sources.tables import create_literal_df


def make_mixed_baskets(seed):
    """Generate many small baskets skewed towards one hot item, plus a few large overlapping baskets."""
    rng = random.Random(seed)
    codes = [f"{rng.choice('aZé😀～')}{i}" for i in range(120)]
    small_baskets = [
        {*rng.sample(codes[:70], rng.randint(1, 4)), *(["hot"] * rng.randrange(2))}
        for _ in range(200)
    ]
    return small_baskets + [set(rng.sample(codes, size)) for size in (20, 40, 40, 90)]


def brute_force_pair_counts(left_baskets, right_baskets):
    return Counter(
        (a, b)
        for left, right in zip(left_baskets, right_baskets)
        for a in left
        for b in right
    )


@pytest.fixture
def tiny_broadcasts(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1k")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def get_metric_values(df, metric_name):
    """Execute ``df`` and return (node name, value) for each physical plan node that reports the metric."""

    def walk(node):
        if node.metrics().contains(metric_name):
            yield node.nodeName(), node.metrics().apply(metric_name).value()
        children = [node.children().apply(n) for n in range(node.children().size())]
        for child in (
            [node.plan()] if node.nodeName().endswith("QueryStage") else children
        ):
            yield from walk(child)

    df.collect()
    return list(walk(df._jdf.queryExecution().executedPlan().executedPlan()))


@pytest.mark.usefixtures("tiny_broadcasts")
def test_skewed_lookup_does_not_shuffle_hot_keys(spark):
    counts = {"hot": 3000, "": 2000} | {f"rare{i}": 1 for i in range(300)}
    facts_df = make_items_df(
        spark, [[item] for item in [*Counter(counts).elements(), None, "unknown"]]
    )
    lookup_df = create_literal_df(
        spark,
        [(item, n, len(item)) for item, n in counts.items()],
        "item string, n int, id int",
    )
    joined_df = joins.skewed_lookup(facts_df, lookup_df, ["item"], "n")
    assert (
        sum(n for _, n in get_metric_values(joined_df, "shuffleRecordsWritten")) < 2000
    )
    assert (
        max(
            n
            for node, n in get_metric_values(joined_df, "numOutputRows")
            if node == "BroadcastExchange"
        )
        < 32
    )
    assert rows(joined_df) == rows(facts_df.join(lookup_df.drop("n"), "item"))


@pytest.mark.usefixtures("tiny_broadcasts")
def test_skewed_lookup_scans_facts_once_when_keys_are_uniform(spark):
    facts_df = make_items_df(spark, [[str(i)] for i in range(300)])
    joined_df = joins.skewed_lookup(
        facts_df, facts_df.groupBy("item").count(), ["item"], "count"
    )
    assert "Union" not in joined_df._jdf.queryExecution().optimizedPlan().toString()
    assert joined_df.count() == 300


@pytest.mark.parametrize("is_small", [True, False])
def test_connected_components_handles_long_chains(spark, monkeypatch, is_small):
    monkeypatch.setattr(components, "fits_broadcast", lambda _: is_small)
    chain = random.Random(3).sample(range(100, 140), 40)
    edges = [
        *pairwise(chain),
        *((299, leaf) for leaf in range(200, 230)),
        (1, 2),
        (2, 1),
    ]
    expected = (
        [(node, 100) for node in chain]
        + [(node, 200) for node in (*range(200, 230), 299)]
        + [(1, 1), (2, 1)]
    )
    assert rows(
        components.connected_components(create_literal_df(spark, edges, "a int, b int"))
    ) == sort_rows(expected)
