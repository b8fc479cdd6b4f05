"""Tests for batch job outputs, reports and rerun behaviour."""

import math
import shutil
import threading
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support import clean, get_file_mtimes, make_items_df, make_line, raw, rows
from tillwise.operators.cleaning import clean_lines
from tillwise.operators.itemsets import frequent_itemsets
from tillwise.operators.snapshots import monthly_rfm
from tillwise.plans import basket_rules, clean_table, feature_build, publishing
from tillwise.plans.analysis import run_analysis
from tillwise.plans.repurchase import run_repurchase
from tillwise.plans.workspace import Workspace
from tillwise.queries import jobs, labels
from tillwise.sources.storage import MissingInputError
from tillwise.sources.tables import create_literal_df, read_table

# Synthetic records: five valid (including duplicates and nulls), five dropped by cleaning, and two malformed.
CLEAN_RECORDS = [
    *["1,A,MUG,2,1/5/2024 9:00,1.5,7,UK"] * 2,
    ",A,MUG,1,1/6/2024 9:00,1,7,UK",
]
CLEAN_RECORDS += ["2,,,1,1/7/2024 19:00,1,8,", "2,B,CUP,1,1/7/2024 19:00,1,8,UK"]
DROPPED_RECORDS = [
    "3,A,MUG,1,1/5/2024 9:00,1,,UK",
    "3,A,MUG,-1,1/5/2024 9:00,1,9,UK",
    "3,A,MUG,,1/5/2024 9:00,1,9,UK",
]
DROPPED_RECORDS += ["3,A,MUG,1,1/5/2024 9:00,0,9,UK", "3,A,MUG,1,2/30/2024 9:00,1,9,UK"]
MALFORMED_RECORDS = ["4,A,MUG,1,1/5/2024 9:00,1,9,UK,extra", "cut,off"]


def test_save_features_counts_clean_lines_without_extra_scan(spark, tmp_path):
    lines_df = clean(spark, [make_line(customer=i) for i in range(10)])
    n_read = spark.sparkContext.accumulator(0)

    def count_rows_read(batches):
        for batch in batches:
            n_read.add(len(batch))
            yield batch

    feature_build.save_features(
        Workspace(spark, str(tmp_path)),
        lines_df.mapInArrow(count_rows_read, lines_df.schema),
    )
    # One scan for each of the three tables, plus one to fetch the first rows.
    assert n_read.value == 4 * 10


def test_configured_analysis_job_applies_settings_and_returns_one_row_per_customer(
    spark, small_data
):
    result = jobs.configured_analysis_job(spark, small_data).toPandas()
    assert (
        result.customer_id.is_unique
        and result.n_itemsets.min() > 0
        and result.n_rules.nunique() == 1
    )
    assert result.held_out.sum() == math.ceil(
        len(result) / 4
    ) and result.held_out.equals(result.prediction.notna())
    assert (
        result[result.label == 1].recency.max()
        <= 61
        <= result[result.label == 0].recency.min()
    )


def test_far_future_date_adds_one_snapshot_and_no_empty_months(spark):
    dates = {1: "1/5/2024 9:00", 2: "3/5/2024 9:00", 3: "12/31/9999 9:00"}
    snapshots_df = monthly_rfm(
        clean(
            spark,
            [
                make_line(date=text, customer=customer)
                for customer, text in dates.items()
            ],
        )
    )
    expected_months = [
        date(2024, 1, 1),
        *[date(2024, 3, 1)] * 2,
        *[date(9999, 12, 1)] * 3,
    ]
    assert sorted(row.month for row in snapshots_df.collect()) == expected_months

    node = snapshots_df._jdf.queryExecution().executedPlan().executedPlan().plan()
    while node.nodeName() != "Generate":
        node = node.children().head()
    assert node.metrics().apply("numOutputRows").value() == len(expected_months)


@pytest.mark.parametrize(
    ("job", "missing"),
    [
        ("features", "inbox"),
        ("baskets", "inbox"),
        ("segments", "customer_features"),
        ("repurchase", "clean_lines"),
    ],
)
def test_missing_input_error_includes_path(spark, tmp_path, job, missing):
    with pytest.raises(MissingInputError, match=f"/{missing} does not exist"):
        run_analysis(
            spark, str(tmp_path / "inbox"), str(tmp_path / "output"), jobs=[job]
        )


def test_itemsets_round_trip_through_save_and_load(spark, tmp_path):
    workspace = Workspace(spark, str(tmp_path))
    itemsets_df = frequent_itemsets(
        make_items_df(spark, [["", 'a, "b" | c', "back\\slash\r\n", " 😀 "]])
    )
    basket_rules.save_itemsets(workspace, itemsets_df)
    assert rows(basket_rules.load_itemsets(workspace)) == rows(itemsets_df)


def test_segmentation_job_orders_clusters(spark, small_data):
    means = (
        jobs.segmentation_job(spark, small_data)
        .toPandas()
        .groupby("cluster_id")[["recency", "monetary"]]
        .mean()
    )
    assert means.recency.idxmax() == 2 and means.monetary[0] > means.monetary[1]


def test_repurchase_job_predicts_held_out_customers(spark, small_data):
    result = jobs.repurchase_job(spark, small_data).toPandas()
    ground_truth = labels.repurchase_labels(spark, small_data).toPandas()
    held_out = result[result.held_out]
    assert (
        len(result) == len(result.merge(ground_truth)) == len(ground_truth)
        and result.model.nunique() == 1
    )
    assert (
        len(held_out)
        == math.ceil(len(result) / 5)
        == result.probability.count()
        == result.prediction.count()
    )
    assert (held_out.prediction == held_out.label).mean() >= 0.95


def test_load_or_clean_rebuilds_only_when_success_marker_is_missing(spark, tmp_path):
    table_path = tmp_path / "clean"
    source_path = str(tmp_path / "raw")
    raw(spark, [make_line(), make_line(customer=None)]).write.parquet(source_path)
    assert clean_table.load_or_clean(spark, str(table_path), source_path)[1] == "raw"
    mtimes = get_file_mtimes(table_path)
    assert (
        clean_table.load_or_clean(spark, str(table_path), "nowhere")[1] == "saved"
        and get_file_mtimes(table_path) == mtimes
    )

    (table_path / "_SUCCESS").unlink()
    lines_df, origin = clean_table.load_or_clean(spark, str(table_path), source_path)
    assert (lines_df.count(), origin) == (1, "raw")

    # Deliberately add a corrupt file to a committed table.
    (table_path / "part-99999.parquet").write_text("not parquet")
    with pytest.raises(Exception, match="part-99999.parquet"):
        clean_table.load_or_clean(spark, str(table_path), source_path)[0].count()


def test_backfill_overwrites_only_requested_month_partition(spark, tmp_path):
    def make_sales_df(quantity):
        return clean(
            spark,
            [
                make_line(str(month), date=f"{month}/5/2024 9:00", quantity=quantity)
                for month in (1, 2, 4)
            ],
        )

    output_dir = tmp_path / "snapshots"
    publishing.backfill_monthly_rfm(make_sales_df(1), str(output_dir))
    january_mtimes = get_file_mtimes(output_dir / "month=2024-01-01")
    publishing.backfill_monthly_rfm(
        make_sales_df(10), str(output_dir), [date(2024, 2, 1)]
    )

    saved_df = publishing.read_monthly_rfm(spark, str(output_dir))
    assert rows(saved_df.select(F.month("month"), "monetary")) == [
        (1, 1.0),
        (2, 20.0),
        (4, 3.0),
    ]
    assert (
        january_mtimes
        and get_file_mtimes(output_dir / "month=2024-01-01") == january_mtimes
    )


def test_audiences_are_overwritten_and_read_by_partition(spark, tmp_path):
    schema = "customer_id bigint, cluster_id bigint, segment string, strategy string"
    output_dir = tmp_path / "lists"
    publishing.write_audiences(
        create_literal_df(spark, [(1, 0, "gone", "x")], schema), str(output_dir)
    )
    publishing.write_audiences(
        create_literal_df(spark, [(1, 1, "a/b", "x"), (2, 2, "other", "y")], schema),
        str(output_dir),
    )
    assert not (output_dir / "segment=gone").exists()
    # Deliberately add a corrupt file; reading a different segment's partition must never open it.
    (output_dir / "segment=other" / "part-99999.parquet").write_text("not parquet")
    assert rows(publishing.read_audiences(spark, str(output_dir), "a/b")) == [
        (1, 1, "a/b", "x")
    ]
