"""Build the clean lines Parquet table, quarantine invalid records, and merge late-arriving data."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    lit,
    nullif,
    when,
)

from tillwise import schemas
from tillwise.functions.numbers import to_report_amount
from tillwise.functions.times import month_start
from tillwise.operators.cleaning import (
    OUTCOME_KEPT,
    clean_lines,
    clean_feed_messages,
    with_cleaning_outcome,
)
from tillwise.scratch import materialize, materialize_as_parquet
from tillwise.session import run_concurrently, temporary_defaults
from tillwise.sources import exports, storage
from tillwise.sources.layouts import read_records_by_header
from tillwise.sources.stages import read_csv_stage, write_stage

MONTHLY_LINES_SCHEMA = f"{schemas.CLEAN_MESSAGES}, month date"

# Concurrent writers keep one file open per month partition, so a task does not have to sort its input first.
MONTHLY_WRITE_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "64"}


def load_or_clean(
    spark: SparkSession, clean_folder: str, raw_path: str
) -> tuple[DataFrame, str]:
    """Return the clean table and its source: ``saved``, or ``raw`` if it had to be built from ``raw_path``.

    Only a missing or incomplete table is rebuilt. A complete but unreadable table raises an error.
    """
    source = "saved" if storage.is_write_complete(spark, clean_folder) else "raw"
    if source == "raw":
        storage.require_path_exists(spark, raw_path)
        storage.write_parquet(
            clean_lines(spark.read.schema(schemas.INVOICE_LINES).parquet(raw_path)),
            clean_folder,
        )
    return storage.read_parquet(spark, clean_folder, schemas.CLEAN_LINES), source


def clean_by_header(
    spark: SparkSession, exports_folder: str, output_folder: str
) -> DataFrame:
    """Clean exports of any layout, write the ``clean_lines`` CSV table (extra columns first), and read it back.

    Records that do not match their file's header are written to ``malformed_records`` in the same output folder.
    """
    records = materialize_as_parquet(
        exports.without_parsed_text(read_records_by_header(spark, exports_folder))
    )
    clean_df = clean_lines(exports.well_formed(records).drop("file_name"))
    run_concurrently(
        spark,
        [
            lambda: write_stage(
                exports.malformed(records), f"{output_folder}/malformed_records"
            ),
            lambda: write_stage(clean_df, f"{output_folder}/clean_lines"),
        ],
    )
    return read_csv_stage(spark, f"{output_folder}/clean_lines", clean_df.schema)


def quarantine_records(
    records: DataFrame, clean_folder: str, quarantine_folder: str
) -> DataFrame:
    """Write valid archived records as clean lines, quarantine the rest with a reason, and return the quarantine."""
    spark = records.sparkSession
    reason = when(col("malformed"), "malformed").otherwise(
        nullif("outcome", lit(OUTCOME_KEPT))
    )
    is_rejected = col("reason").isNotNull()
    validated_df = (
        with_cleaning_outcome(records)
        .withColumn("reason", reason)
        .drop("malformed", "outcome")
    )
    validated_df = materialize(
        validated_df.withColumn("record", when(is_rejected, col("record")))
    )

    def write_and_count(df: DataFrame, folder: str) -> int:
        storage.write_parquet(df, folder)
        return storage.read_parquet(spark, folder, "line_id bigint").count()

    valid_df = validated_df.filter(~is_rejected).drop("reason", "record")
    rejected_df = validated_df.filter(is_rejected).select(
        "line_id", "file_name", "reason", "record"
    )
    n_read, n_clean, n_rejected = run_concurrently(
        spark,
        [
            validated_df.count,
            lambda: write_and_count(valid_df, clean_folder),
            lambda: write_and_count(rejected_df, quarantine_folder),
        ],
    )
    if n_clean + n_rejected != n_read:
        raise RuntimeError(
            f"Read {n_read} records but saved {n_clean} clean and {n_rejected} rejected ones"
        )
    return storage.read_parquet(spark, quarantine_folder, schemas.QUARANTINE)


def save_by_month(clean_df: DataFrame, folder: str) -> None:
    """Create a table partitioned by month. Historical lines get a null ``message_id``."""
    lines = _with_month(clean_df.withColumn("message_id", lit(None).cast("bigint")))
    with temporary_defaults(clean_df.sparkSession, MONTHLY_WRITE_CONF):
        storage.write_parquet(lines, folder, ["month"])


def read_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Read the partitioned table created by ``save_by_month``."""
    return storage.read_parquet(spark, folder, MONTHLY_LINES_SCHEMA)


def merge_feed(feed: DataFrame, folder: str) -> int:
    """Append the feed's clean lines that are not yet in the monthly table, and return their count.

    The merge is append-only and reads only the month partitions present in the feed. It deduplicates against the
    table itself, so retrying a partial merge appends exactly the remaining rows. Do not run merges concurrently.
    """
    incoming_df = materialize(_with_month(clean_feed_messages(feed.drop("sent_at"))))
    months = incoming_df.agg(collect_set("month")).first()[0]
    existing_ids = (
        read_by_month(feed.sparkSession, folder)
        .filter(col("month").isin(months))
        .select("message_id")
        .dropna()
    )
    new_df = materialize(incoming_df.join(existing_ids, "message_id", "left_anti"))
    n_new = new_df.count()
    if n_new:
        writer = (
            new_df.hint("rebalance", "month").write.mode("append").partitionBy("month")
        )
        # With the default attempt ID, Hadoop would also commit the pending files left by a killed merge.
        writer.option(
            "mapreduce.job.application.attempt.id",
            random.SystemRandom().randrange(1, 2**31),
        ).parquet(folder)
    return n_new


def compute_control_totals(clean_df: DataFrame) -> DataFrame:
    """Return one row of control totals for reconciling two copies of a clean table."""
    return clean_df.agg(
        count("*").alias("n_lines"),
        count_if(col("description").isNull()).alias("n_undescribed"),
        count_distinct("customer_id").alias("n_customers"),
        F.sum("total_amount").cast("double").alias("total_amount"),
        F.max("invoice_ts").alias("latest_ts"),
    )


def compute_monthly_control_totals(monthly_df: DataFrame) -> DataFrame:
    """Return control totals per month of the monthly table; ``n_added`` counts the lines that came from the feed."""
    return monthly_df.groupBy("month").agg(
        count("*").alias("n_lines"),
        count("message_id").alias("n_added"),
        count_distinct("invoice_no").alias("n_invoices"),
        to_report_amount(F.sum("total_amount")).alias("amount"),
    )


def _with_month(clean_df: DataFrame) -> DataFrame:
    return clean_df.withColumn("month", month_start(col("invoice_ts")))
