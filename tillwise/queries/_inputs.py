"""Input helpers shared by the queries."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators.baskets import select_basket_lines
from tillwise.operators.cleaning import clean_lines
from tillwise.operators.customers import compute_customer_rfm
from tillwise.operators.itemsets import MIN_SUPPORT, frequent_itemsets
from tillwise.operators.scaling import standardize
from tillwise.operators.segments import assign_segments
from tillwise.scratch import new_scratch_path
from tillwise.sources.exports import restore_exports
from tillwise.sources.tables import read_table, stream_feed, get_table_path


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean lines of the sales history."""
    return clean_lines(read_table(spark, data_dir, "invoice_lines"))


def mine_history_itemsets(
    spark: SparkSession, data_dir: str, min_support: float = MIN_SUPPORT
) -> DataFrame:
    """Mine frequent itemsets of product descriptions from the historical baskets."""
    return frequent_itemsets(select_basket_lines(history(spark, data_dir)), min_support)


def assign_predefined_segments(
    spark: SparkSession, data_dir: str, customers: DataFrame | None = None
) -> DataFrame:
    """Assign customers (by default, all in the history) to the nearest centroid predefined by marketing."""
    if customers is None:
        customers = compute_customer_rfm(history(spark, data_dir))
    return assign_segments(
        standardize(customers), read_table(spark, data_dir, "segment_centres")
    )


def prepare_export_files(spark: SparkSession, data_dir: str) -> str:
    """Restore the archived branch exports as CSV files in a scratch folder and return its path."""
    folder = new_scratch_path(spark, "exports")
    restore_exports(read_table(spark, data_dir, "invoice_exports"), folder)
    return folder


def read_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the point-of-sale feed as a streaming DataFrame."""
    return stream_feed(spark, get_table_path(data_dir, "invoice_feed"))
