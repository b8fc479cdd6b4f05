"""UTF-8 CSV staging tables for downstream jobs, and CSV reports for spreadsheets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillwise.scratch import MAX_SMALL_ROWS, materialize
from tillwise.sources import storage

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Values may contain line breaks, so files are not splittable and each is read by a single task.
ROWS_PER_FILE = 250_000

# Spark's defaults would alter descriptions: they trim whitespace, treat a backslash as an escape and drop NULs.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_stage(df: DataFrame, folder: str) -> None:
    """Overwrite ``folder`` with CSV files with headers. All values round-trip, except that empty strings become null."""
    storage.build_overwrite_writer(df, folder).options(
        **CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE
    ).csv(folder)


def read_csv_stage(
    spark: SparkSession, folder: str, schema: str | StructType
) -> DataFrame:
    """Read a committed CSV table, failing on any header or value that does not match ``schema``."""
    storage.require_write_complete(spark, folder)
    reader = spark.read.schema(schema).options(**CSV_OPTIONS)
    return reader.csv(folder, multiLine=True, mode="FAILFAST", enforceSchema=False)


def write_spreadsheet(report: DataFrame, folder: str) -> None:
    """Write a small report as a single CSV file, sorted by its first column.

    The file starts with a byte-order mark (BOM) so that spreadsheets detect UTF-8. ``read_csv_stage`` skips the BOM.
    """
    report = materialize(report)
    if report.count() > MAX_SMALL_ROWS:
        raise ValueError(
            f"A single-file report holds at most {MAX_SMALL_ROWS} rows; use write_stage instead"
        )
    first_column = report.columns[0]
    sorted_df = report.coalesce(1).sortWithinPartitions(first_column)
    write_stage(
        sorted_df.withColumnRenamed(first_column, BYTE_ORDER_MARK + first_column),
        folder,
    )
