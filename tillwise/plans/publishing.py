"""Publish partitioned customer tables that downstream teams read one partition at a time."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillwise import schemas
from tillwise.functions.times import month_start
from tillwise.operators.customers import RFM_COLUMNS
from tillwise.operators.snapshots import monthly_rfm
from tillwise.sources import storage


def backfill_monthly_rfm(
    clean_df: DataFrame, folder: str, months: Collection[date] = ()
) -> None:
    """Write month-end RFM snapshots partitioned by month, for all months or only ``months`` (first-of-month dates)."""
    if months:
        lines_to_date = clean_df.filter(month_start(col("invoice_ts")) <= max(months))
        snapshots = monthly_rfm(lines_to_date).filter(col("month").isin(list(months)))
    else:
        snapshots = monthly_rfm(clean_df)
    snapshots.write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("month").parquet(folder)


def read_monthly_rfm(spark: SparkSession, folder: str) -> DataFrame:
    """Read the saved snapshots. Filtering on ``month`` prunes the other partitions."""
    storage.require_path_exists(spark, folder)
    return (
        spark.read.schema(schemas.MONTHLY_RFM)
        .parquet(folder)
        .select("month", "customer_id", *RFM_COLUMNS)
    )


def write_audiences(audiences: DataFrame, folder: str) -> None:
    """Overwrite the campaign audiences, partitioned by segment. A large segment is written in parallel by all tasks."""
    storage.write_parquet(audiences, folder, ["segment"])


def read_audiences(
    spark: SparkSession, folder: str, segment: str | None = None
) -> DataFrame:
    """Read all campaign audiences, or only the partition for ``segment``."""
    audiences = storage.read_parquet(spark, folder, schemas.AUDIENCES)
    if segment is not None:
        audiences = audiences.filter(col("segment") == segment)
    return audiences.select("customer_id", "cluster_id", "segment", "strategy")
