"""The first job: from raw CSV exports to clean lines, customer features and product features."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from tillwise.operators.cleaning import (
    clean_parsed_lines,
    is_valid_parsed_line,
    preview_lines,
    with_invoice_time,
)
from tillwise.operators.customers import customer_features, aggregate_customer_totals
from tillwise.operators.products import product_features
from tillwise.operators.summaries import count_table_rows
from tillwise.plans.settings import USUAL_SETTINGS, AnalysisSettings
from tillwise.plans.workspace import Reports, Workspace
from tillwise.scratch import materialize, materialize_as_parquet
from tillwise.session import run_concurrently, temporary_defaults
from tillwise.sources import exports
from tillwise.sources.layouts import read_records_by_header

OUTPUTS = ("clean_lines", "customer_features", "product_features")

# With more writers than output partitions, a task writes the partitions concurrently instead of sorting first.
UNSORTED_WRITE_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "3"}


def run_feature_build(
    workspace: Workspace,
    exports_folder: str,
    settings: AnalysisSettings = USUAL_SETTINGS,
) -> Reports:
    """Read the exports, quarantine malformed records and save the three output tables."""
    return save_features(workspace, clean_exports(workspace, exports_folder, settings))


def clean_exports(
    workspace: Workspace,
    exports_folder: str,
    settings: AnalysisSettings = USUAL_SETTINGS,
) -> DataFrame:
    """Parse the exports and their dates once, save the malformed records and return the clean lines."""
    read_records = (
        read_records_by_header if settings.by_header else exports.read_export_records
    )
    parsed_df = exports.without_parsed_text(
        read_records(workspace.spark, exports_folder)
    )
    filtered_df = with_invoice_time(parsed_df, settings.time_formats).filter(
        col("malformed") | is_valid_parsed_line()
    )
    with temporary_defaults(workspace.spark, UNSORTED_WRITE_CONF):
        records = materialize_as_parquet(filtered_df, partition_by="malformed")
    workspace.save("malformed_records", exports.malformed(records))
    return clean_parsed_lines(exports.well_formed(records))


def save_features(workspace: Workspace, clean_df: DataFrame) -> Reports:
    """Save clean lines from any source with both feature tables; report row counts and a preview of the lines."""
    totals, *_ = run_concurrently(
        workspace.spark,
        [
            lambda: materialize(aggregate_customer_totals(clean_df)),
            lambda: workspace.save("clean_lines", clean_df),
            lambda: workspace.save("product_features", product_features(clean_df)),
        ],
    )
    workspace.save("customer_features", customer_features(clean_df, totals))
    n_lines = coalesce(F.sum("total_lines"), lit(0))
    feature_counts = count_table_rows(
        customer_features=workspace.load("customer_features"),
        product_features=workspace.load("product_features"),
    )
    row_counts = totals.agg(
        lit("clean_lines").alias("table"), n_lines.alias("n_rows")
    ).unionByName(feature_counts)
    return workspace.report(
        {"row_counts": row_counts, "first_lines": preview_lines(clean_df)}
    )
