"""The net sales job: save sales net of returns, and the unmatched returns."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillwise.operators.returns import (
    match_returns,
    compute_net_spend,
    filter_sales_and_returns,
)
from tillwise.session import run_concurrently
from tillwise.sources.storage import write_parquet


def run_net_sales(lines: DataFrame, folder: str) -> DataFrame:
    """Overwrite the ``net_sales`` and ``unmatched_returns`` tables in ``folder``; return each customer's net spend."""
    matched_df = match_returns(filter_sales_and_returns(lines))
    sales_df = matched_df.filter(col("quantity") > 0).withColumnRenamed(
        "open_units", "net_quantity"
    )
    unmatched_df = matched_df.filter((col("quantity") < 0) & (col("open_units") > 0))
    unmatched_df = unmatched_df.withColumnRenamed("open_units", "unmatched_units")
    run_concurrently(
        lines.sparkSession,
        [
            lambda: write_parquet(sales_df, f"{folder}/net_sales"),
            lambda: write_parquet(unmatched_df, f"{folder}/unmatched_returns"),
        ],
    )
    return compute_net_spend(matched_df)
