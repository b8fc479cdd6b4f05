"""The shared output folder that jobs use to exchange tables, and helpers for job reports."""

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import StructType

from tillwise import schemas
from tillwise.scratch import small_rows
from tillwise.session import run_concurrently
from tillwise.sources import storage
from tillwise.sources.stages import read_csv_stage, write_spreadsheet, write_stage

logger = logging.getLogger(__name__)

TABLE_SCHEMAS = {
    "malformed_records": schemas.MALFORMED_RECORDS,
    "clean_lines": schemas.CLEAN_LINES,
    "customer_features": schemas.CUSTOMER_FEATURES,
    "product_features": schemas.PRODUCT_FEATURES,
    "frequent_itemsets": schemas.ITEMSET_FILE,
    "customer_segments": schemas.CUSTOMER_SEGMENTS,
    "segment_strategies": schemas.SEGMENT_STRATEGIES,
    "predictions": schemas.PREDICTIONS,
}
SPREADSHEET_TABLES = {"segment_strategies"}

Reports = dict[str, list[Row]]


class Workspace:
    """A folder with one CSV table for each name in ``TABLE_SCHEMAS``.

    With ``keep_finished``, ``save`` skips fully written tables, which lets a restarted run resume.
    With ``versions``, tables are saved with a version marker; one with a different or missing marker is stale and
    never used. ``written`` holds the names of the tables saved by this instance.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keep_finished: bool = False,
        versions: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.keep_finished = keep_finished
        self.versions = versions
        self.written: set[str] = set()

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return f"{self.folder}/{name}"

    def has(self, name: str) -> bool:
        """Return whether a table is fully written and not stale."""
        return storage.is_write_complete(
            self.spark, self.path(name)
        ) and not self._is_stale(name)

    def load(self, name: str) -> DataFrame:
        """Read a table with its declared schema. Raise an error naming it if it is missing, incomplete or stale."""
        df = read_csv_stage(self.spark, self.path(name), TABLE_SCHEMAS[name])
        if self._is_stale(name):
            raise storage.MissingInputError(
                f"{self.path(name)} was made with other settings; run its job again"
            )
        return df

    def save(self, name: str, df: DataFrame) -> None:
        """Write a table's declared columns, overwriting any previous version."""
        if self.keep_finished and self.has(name):
            logger.info("Keeping %s", self.path(name))
            return
        write = write_spreadsheet if name in SPREADSHEET_TABLES else write_stage
        write(
            df.select(*StructType.fromDDL(TABLE_SCHEMAS[name]).names), self.path(name)
        )
        if self.versions:
            storage.write_version_marker(
                self.spark, self.path(name), self.versions[name]
            )
        self.written.add(name)
        logger.info("Wrote %s", self.path(name))

    def report(self, tables: Mapping[str, DataFrame]) -> Reports:
        """Collect small report tables, log them and return their rows keyed by title."""
        collect_tasks = (
            partial(small_rows, df, f"rows of {title}") for title, df in tables.items()
        )
        reports = dict(zip(tables, run_concurrently(self.spark, collect_tasks)))
        for title, rows in reports.items():
            logger.info("%s\n%s", title, format_rows(rows))
        return reports

    def _is_stale(self, name: str) -> bool:
        return (
            bool(self.versions)
            and storage.read_version_marker(self.spark, self.path(name))
            != self.versions[name]
        )


def format_rows(rows: list[Row]) -> str:
    """Format report rows as an aligned text table."""
    if not rows:
        return "(none)"
    lines = [list(rows[0].asDict()), *([str(value) for value in row] for row in rows)]
    widths = [max(map(len, column)) for column in zip(*lines)]
    return "\n".join(
        "  ".join(cell.ljust(width) for cell, width in zip(line, widths)).rstrip()
        for line in lines
    )
