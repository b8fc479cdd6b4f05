"""Tests for the helpers that spread hot keys and large groups across tasks, and for the resulting query plans."""

import random
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    repeat,
    spark_partition_id,
    when,
)

from tests.support import rows
from tillwise import scratch
from tillwise.operators import joins, ranking
from tillwise.queries import features
from tillwise.sources.tables import create_literal_df


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.fixture
def skewed(spark):
    return spark.range(3000).withColumn(
        "key", when(col("id") % 2 == 0, 0).when(col("id") > 9, col("id"))
    )


@pytest.mark.usefixtures("as_at_scale")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, skewed, how):
    int_key = col("id").cast("int").alias("key")
    lookup_df = spark.range(0, 2000, 3).select(
        int_key, explode(lit(["a", "b"])).alias("value")
    )
    assert rows(joins.lookup(skewed, lookup_df, ["key"], how)) == rows(
        skewed.join(lookup_df, "key", how)
    )


@pytest.mark.usefixtures("as_at_scale")
@pytest.mark.parametrize("facts_per_key", [None, "count"])
def test_salted_lookup_spreads_hot_key_across_partitions(skewed, facts_per_key):
    joined_df = joins.lookup(
        skewed, skewed.groupBy("key").count(), ["key"], facts_per_key=facts_per_key
    )
    joined_rows = joined_df.withColumn("task", spark_partition_id()).collect()
    assert len(joined_rows) == skewed.dropna().count()
    assert len({row.task for row in joined_rows if row.key == 0}) > 1


def test_broadcast_depends_on_measured_bytes_not_row_count(spark):
    long_text_df = spark.range(20).select(repeat(lit("x"), 1_000_000).alias("text"))
    assert joins.fits_broadcast(spark.range(20_000))
    assert not joins.fits_broadcast(long_text_df)


@pytest.mark.usefixtures("as_at_scale")
@pytest.mark.parametrize("by", [[], ["part"]])
def test_prefix_sum_matches_window_function(spark, by):
    rng = random.Random(1)
    data = [
        (rng.choice("aaaaabc"), position, rng.randrange(5))
        for position in rng.sample(range(10_000), 500)
    ]
    df = create_literal_df(spark, data, "part string, place int, weight int")
    preceding_window = (
        Window.partitionBy(*by)
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = df.withColumn(
        "total", coalesce(F.sum("weight").over(preceding_window), lit(0))
    )
    assert rows(
        ranking.with_prefix_sum(df, col("weight"), "total", ["place"], by)
    ) == rows(expected_df)


def test_top_k_per_group_applies_limit_before_shuffle(skewed, capsys):
    assert "row_number(), 3, Partial" in get_query_plan(
        ranking.top_k_per_group(skewed, 3, ["id"], ["key"]), capsys
    )


def test_scan_prunes_unused_columns(spark, small_data, capsys):
    plan = get_query_plan(features.customer_dayparts(spark, small_data), capsys)
    assert (
        "struct<quantity:int,invoice_date:string,unit_price:decimal(18,4),customer_id:bigint>"
        in plan
    )


def test_small_rows_raises_when_row_limit_is_exceeded(spark):
    with pytest.raises(ValueError, match="at most 5 centres"):
        scratch.small_rows(spark.range(6), "centres", limit=5)


def make_mock_cluster_session(conf):
    """Return a mock cluster session and a list that records the checkpoint directories set on it."""
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=conf, sparkContext=context), checkpoint_dirs


def test_cluster_uses_shared_checkpoint_dir():
    session, checkpoint_dirs = make_mock_cluster_session(
        {"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert scratch.new_scratch_path(session, "work").startswith("hdfs:///shared/work-")
    assert checkpoint_dirs == ["hdfs:///shared"]


def test_cluster_without_checkpoint_dir_raises_instead_of_using_local_dir():
    session, _ = make_mock_cluster_session({})
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(session)
