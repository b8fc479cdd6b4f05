"""Helpers for directories and ``_SUCCESS`` commit markers on any Hadoop-compatible file system."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

SUCCESS_MARKER = "_SUCCESS"
VERSION_MARKER_PREFIX = "_VERSION-"

# Expected entries in a table directory: part files, partition and staging directories, markers and checksums.
TABLE_ENTRY_PATTERN = re.compile(
    r"part-.+|\w+=.*|_SUCCESS|_VERSION-\w+|_temporary|\.spark-staging-.+|\..+\.crc"
)


class MissingInputError(FileNotFoundError):
    """An input does not exist, or the job that writes it has not finished."""


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.exists(hadoop_path)


def get_size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of a directory's contents."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def list_directory(spark: SparkSession, folder: str) -> list[str]:
    """The sorted names in a folder; none if it does not exist."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def is_write_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` contains a ``_SUCCESS`` marker."""
    return exists(spark, f"{folder}/{SUCCESS_MARKER}")


def write_version_marker(spark: SparkSession, folder: str, version: str) -> None:
    """Write a version marker for the table in ``folder``. Overwriting the table also removes the marker."""
    file_system, hadoop_path = _get_filesystem_and_path(
        spark, f"{folder}/{VERSION_MARKER_PREFIX}{version}"
    )
    file_system.create(hadoop_path).close()


def read_version_marker(spark: SparkSession, folder: str) -> str | None:
    """Return the version recorded in ``folder`` by ``write_version_marker``, or ``None`` if there is none."""
    markers = (
        name
        for name in list_directory(spark, folder)
        if name.startswith(VERSION_MARKER_PREFIX)
    )
    return next((name.removeprefix(VERSION_MARKER_PREFIX) for name in markers), None)


def require_path_exists(spark: SparkSession, path: str) -> None:
    """Raise ``MissingInputError`` if ``path`` does not exist."""
    if not exists(spark, path):
        raise MissingInputError(f"{path} does not exist")


def require_write_complete(spark: SparkSession, folder: str) -> None:
    """Raise ``MissingInputError`` unless ``folder`` contains a committed table."""
    if not is_write_complete(spark, folder):
        require_path_exists(spark, folder)
        raise MissingInputError(
            f"{folder} is only partly written; run the job that makes it again"
        )


def build_overwrite_writer(df: DataFrame, folder: str) -> DataFrameWriter:
    """Return an overwrite-mode writer that writes a ``_SUCCESS`` marker even if the cluster disables markers.

    Raises ``FileExistsError`` if ``folder`` contains anything but table files, so a mistyped path cannot delete
    unrelated data.
    """
    for name in list_directory(df.sparkSession, folder):
        if not TABLE_ENTRY_PATTERN.fullmatch(name):
            raise FileExistsError(
                f"Not replacing {folder}: {name} is not part of a table"
            )
    return df.write.mode("overwrite").option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    )


def write_parquet(df: DataFrame, folder: str, partition_by: Sequence[str] = ()) -> None:
    """Overwrite a Parquet table."""
    build_overwrite_writer(df, folder).partitionBy(*partition_by).parquet(folder)


def read_parquet(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read a table committed by ``write_parquet``."""
    require_write_complete(spark, folder)
    return spark.read.schema(schema).parquet(folder)
