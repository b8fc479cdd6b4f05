"""Streaming jobs that clean invoice lines from the till feed or from CSV exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when
from pyspark.sql.streaming import DataStreamWriter

from tillwise import schemas
from tillwise.functions.numbers import to_report_amount
from tillwise.operators.cleaning import (
    OUTCOME_KEPT,
    clean_feed_messages,
    with_cleaning_outcome,
)
from tillwise.scratch import materialize
from tillwise.session import run_concurrently
from tillwise.sources import exports
from tillwise.sources.batch_table import BatchTable
from tillwise.streaming.job import StreamJob


class CleanFeedJob(StreamJob):
    """Append cleaned feed messages to a Parquet table with exactly-once semantics."""

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return (
            clean_feed_messages(stream)
            .writeStream.format("parquet")
            .option("path", f"{self.folder}/lines")
        )

    def result(self) -> DataFrame:
        return self.spark.read.schema(schemas.CLEAN_MESSAGES).parquet(
            f"{self.folder}/lines"
        )


class ExportFilesJob(StreamJob):
    """Ingest CSV exports, appending clean lines to one table and malformed records to another.

    A file with an unexpected header fails the job before its batch is written. Fix the file in place and restart.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.lines = BatchTable(
            spark, f"{folder}/lines", f"file_name string, {schemas.CLEAN_LINES}"
        )
        self.malformed = BatchTable(
            spark, f"{folder}/malformed", schemas.MALFORMED_RECORDS
        )
        self.receipts = BatchTable(
            spark,
            f"{folder}/receipts",
            "file_name string, n_records bigint, n_malformed bigint, n_clean bigint, amount decimal(38,4)",
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return with_cleaning_outcome(
            exports.without_parsed_text(stream)
        ).writeStream.foreachBatch(self._save)

    def result(self) -> DataFrame:
        """Return each export file's total, malformed and clean record counts, and the amount of its clean lines."""
        counts = [
            F.sum(name).alias(name) for name in ("n_records", "n_malformed", "n_clean")
        ]
        return (
            self.receipts.read()
            .groupBy("file_name")
            .agg(*counts, to_report_amount(F.sum("amount")).alias("amount"))
        )

    def _save(self, records: DataFrame, batch_id: int) -> None:
        records = exports.checked_batch(materialize(records))
        is_clean = ~col("malformed") & (col("outcome") == OUTCOME_KEPT)
        file_stats = records.groupBy("file_name").agg(
            count("*").alias("n_records"),
            count_if("malformed").alias("n_malformed"),
            count_if(is_clean).alias("n_clean"),
            F.sum(when(is_clean, col("total_amount"))).alias("amount"),
        )
        run_concurrently(
            self.spark,
            [
                lambda: self.lines.append(
                    batch_id,
                    records.filter(is_clean).drop("record", "malformed", "outcome"),
                ),
                lambda: self.malformed.append(batch_id, exports.malformed(records)),
                lambda: self.receipts.append(batch_id, file_stats),
            ],
        )
