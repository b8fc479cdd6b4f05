"""Readers for the input tables in a data directory, each a Parquet file or directory named ``<name>.parquet``."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tillwise import schemas
from tillwise.sources import storage

TABLE_SCHEMAS = {
    "invoice_lines": schemas.INVOICE_LINES,
    "invoice_exports": schemas.INVOICE_EXPORTS,
    "invoice_feed": schemas.INVOICE_FEED,
    "product_catalog": schemas.PRODUCT_CATALOG,
    "segment_centres": schemas.SEGMENT_CENTRES,
    "strategy_rules": schemas.STRATEGY_RULES,
}

FEED_FILES_PER_BATCH = 256
# A Parquet table up to this size may be a single row group, which cannot be split across tasks.
SMALL_TABLE_BYTES = 16 * 2**20


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        get_table_path(data_dir, name)
    )


def read_table_repartitioned(
    spark: SparkSession, data_dir: str, name: str, key: str
) -> DataFrame:
    """Read a table for expensive per-row work. Small tables are repartitioned by the unique ``key`` to use all cores."""
    df = read_table(spark, data_dir, name)
    if (
        storage.get_size_in_bytes(spark, get_table_path(data_dir, name))
        > SMALL_TABLE_BYTES
    ):
        return df
    return df.repartition(spark.sparkContext.defaultParallelism, key)


def build_file_stream_reader(
    spark: SparkSession, files_per_batch: int
) -> DataStreamReader:
    """Return a reader that processes every file once. By default Spark skips files a week older than the newest."""
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


def stream_feed(
    spark: SparkSession, path: str, files_per_batch: int = FEED_FILES_PER_BATCH
) -> DataFrame:
    """Stream the point-of-sale (POS) feed from Parquet files arriving at ``path``."""
    # The file stream source accepts a single file only when its path is a glob pattern.
    parent, separator, name = path.rstrip("/").rpartition("/")
    return (
        build_file_stream_reader(spark, files_per_batch)
        .schema(schemas.INVOICE_FEED)
        .parquet(f"{parent}{separator}{{{name}}}")
    )


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a local relation from a few in-memory rows, such as model weights. Reading it launches no tasks."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)
