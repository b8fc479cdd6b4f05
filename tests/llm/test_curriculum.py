import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    sort_rows,
    documents,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tillwise.llm import queries
from tillwise.llm.curriculum import (
    Curriculum,
    mix,
    named_schedules,
    plan_mix,
    round_robin_schedules,
    with_training_order,
)
from tillwise.sources.tables import create_literal_df

SCHEMA = "doc_id bigint, text string, source string"


def make_corpus(spark, docs_per_source):
    rng = random.Random(1)
    sources = [source for source, n in docs_per_source.items() for _ in range(n)]
    return create_literal_df(
        spark,
        [
            (doc_id, "w " * rng.randint(1, 9), source)
            for doc_id, source in enumerate(sources)
        ],
        SCHEMA,
    )


def compute_expected_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)}
    targets, remaining_budget = {}, 1.5 * sum(sizes.values())
    while capped_sources := [
        s
        for s in weights
        if remaining_budget * weights[s] / sum(weights.values()) > 2 * sizes[s]
    ]:
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            remaining_budget -= targets[source]
            del weights[source]
    return targets | {
        source: remaining_budget * weight / sum(weights.values())
        for source, weight in weights.items()
    }


def assert_meets_targets(rows):
    sizes, sampled_sizes = Counter(), Counter()
    for row in rows:
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
    targets = compute_expected_targets(sizes)
    for row in rows:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert row.taken in (0, row.size, 2 * row.size)
    for source, target in targets.items():
        assert (
            abs(sampled_sizes[source] - target)
            <= max(row.size for row in rows if row.source == source) / 2
        )


def test_targets_are_redistributed_and_met_regardless_of_partitioning(
    spark, as_at_scale
):
    docs = make_corpus(
        spark, {"": 5, "B": 400, "a": 30, "é": 150, "～": 90, "😀": 200, None: 300}
    )
    rows = plan_mix(docs, queries.TRAINING_CURRICULUM).collect()
    assert_meets_targets(rows)
    assert plan_mix(docs.repartition(5), queries.TRAINING_CURRICULUM).collect() == rows


def test_order_follows_cumulative_schedule_weights(spark):
    schedules = {
        "fading": (2, 0),
        "late": (0, 0, 1, 3),
        "paused": (1, 0, 0, 1),
        None: (1, 1),
    }
    docs = make_corpus(spark, {**dict.fromkeys(schedules, 400), "unwanted": 50})
    mixed_rows = mix(
        docs, Curriculum(named_schedules(schedules), max_epochs=3)
    ).collect()
    assert [row.position for row in mixed_rows] == sorted(
        row.position for row in mixed_rows
    )
    assert {row.source for row in mixed_rows} == set(schedules)

    progress_grid = np.linspace(0, 1, 12_001)
    for source, weights in schedules.items():
        source_rows = [row for row in mixed_rows if row.source == source]
        sizes = np.array([len(row.text.split()) for row in source_rows])
        cumulative_weights = np.interp(
            progress_grid, np.linspace(0, 1, len(weights)), weights
        ).cumsum()
        scheduled_fractions = np.interp(
            [row.position for row in source_rows],
            progress_grid,
            cumulative_weights / cumulative_weights[-1],
        )
        assert scheduled_fractions == pytest.approx(
            (sizes.cumsum() - sizes / 2) / sizes.sum(), abs=0.01
        )
        assert [row.epoch for row in source_rows] == sorted(
            row.epoch for row in source_rows
        )


def test_oversized_budget_is_capped_at_max_epochs(spark):
    plan = plan_mix(
        make_corpus(spark, {"a": 3, "b": 30}),
        Curriculum(round_robin_schedules((1, 1)), budget=9, max_epochs=2),
    )
    assert all(row.taken == 2 * row.size for row in plan.collect())


def test_handles_edge_case_rows(spark):
    source = when(col("doc_id") > 3, "worded").when(col("doc_id") > 0, "wordless")
    docs = with_conflicting_columns(
        documents(spark, make_edge_case_rows())
    ).withColumns({"source": source, "size": lit("large")})
    rows = plan_mix(docs, queries.TRAINING_CURRICULUM).collect()
    expected_sizes = (
        (doc_id, len((text or "").encode().split()))
        for doc_id, text in make_edge_case_rows()
    )
    assert sort_rows((row.doc_id, row.size) for row in rows) == sort_rows(
        expected_sizes
    )
    assert_meets_targets(rows)
    mixed_df = mix(docs, queries.TRAINING_CURRICULUM)
    assert mixed_df.count() == sum(len(row.positions) for row in rows)
    assert_conflicting_columns_preserved(mixed_df)


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_empty_or_null_input_yields_empty_mix(spark, rows):
    assert (
        mix(
            create_literal_df(spark, rows, SCHEMA), queries.TRAINING_CURRICULUM
        ).collect()
        == []
    )


def test_rejects_negative_weight(spark):
    with pytest.raises(ValueError, match="schedule"):
        plan_mix(
            make_corpus(spark, {"a": 1}), Curriculum(round_robin_schedules((1, -1)))
        )


def test_query_meets_targets(spark, medium_data):
    assert_meets_targets(queries.source_mix_plan(spark, medium_data).collect())


def test_training_order_survives_parquet_round_trip(spark, tmp_path, as_at_scale):
    docs = with_conflicting_columns(make_corpus(spark, {"a": 300, "b": 200, None: 100}))
    conflicting_columns = {
        name: lit(name) for name in ("_metadata", "_file", "_start", "path")
    }
    mixed_df = mix(docs.withColumns(conflicting_columns), queries.TRAINING_CURRICULUM)
    mixed_df.write.option("maxRecordsPerFile", 70).parquet(str(tmp_path / "the mix"))

    indexed_df = with_training_order(spark.read.parquet(str(tmp_path / "the mix")))
    rows = indexed_df.orderBy("position", "source").collect()
    assert [row.training_order for row in rows] == list(range(mixed_df.count()))
    assert indexed_df.columns == [*mixed_df.columns, "training_order"]
    assert_conflicting_columns_preserved(indexed_df)


def test_training_order_is_null_for_in_memory_rows(spark):
    assert [
        row.training_order
        for row in with_training_order(make_corpus(spark, {"a": 2})).collect()
    ] == [None, None]
