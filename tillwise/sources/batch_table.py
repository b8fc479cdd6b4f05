"""Log-structured Parquet tables that are written in numbered batches and stay readable during writes."""

import re
from collections.abc import Sequence
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from tillwise.sources import storage
from tillwise.sources.tables import create_literal_df

# Number of segments of a similar tier that are compacted into one.
MERGE_FACTOR = 4
# Segments are sharded into subdirectories by batch ID, so finding the active ones does not list every segment.
BATCHES_PER_SHELF = 32

_FOLDER_NAME = re.compile(r"(\d+)-(\d+)")


class BatchSegment(NamedTuple):
    """A directory holding the output of batches ``first`` through ``last``, inclusive."""

    first: int
    last: int

    @property
    def tier(self) -> int:
        """The compaction level, derived from the number of batches in the segment."""
        n_batches, tier = self.last - self.first + 1, 0
        while n_batches := n_batches // MERGE_FACTOR:
            tier += 1
        return tier


class BatchTable:
    """A table stored as segments that each cover a range of batches.

    Each batch writes one segment, which readers ignore until it is committed, so a failed batch leaves the previous
    table state intact. It must be retried before the next batch; retries are idempotent. Periodically a batch
    compacts the latest segments into its own, so both read and write amplification grow only logarithmically with
    the number of batches. Cleanup of superseded segments is left to the storage retention policy.

    Rows are sorted by ``sorted_by``, so range filters on that column benefit from data skipping.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        key: Sequence[str] = (),
        sorted_by: str | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.key = list(key)
        self.sorted_by = sorted_by

    def append(self, batch_id: int, df: DataFrame) -> None:
        """Append ``df`` as this batch. If the table has a key, the rows are upserted by that key."""
        remaining, to_compact, segment = (
            self.live_parts(batch_id),
            [],
            BatchSegment(batch_id, batch_id),
        )
        n_peers = MERGE_FACTOR - 1
        while len(remaining) >= n_peers and all(
            peer.tier <= segment.tier for peer in remaining[-n_peers:]
        ):
            to_compact, remaining = (
                remaining[-n_peers:] + to_compact,
                remaining[:-n_peers],
            )
            segment = BatchSegment(to_compact[0].first, batch_id)
        if to_compact:
            df = self._newest(
                self._scan(to_compact).unionByName(
                    df.withColumn("batch", lit(batch_id))
                )
            )
            df = df.repartitionByRange(self.sorted_by) if self.sorted_by else df
        self._write(segment, df)

    def replace(self, batch_id: int, df: DataFrame) -> None:
        """Overwrite the whole table with ``df`` as of this batch."""
        self._write(BatchSegment(0, batch_id), df)

    def read(self, before: int | None = None, where: Column | None = None) -> DataFrame:
        """Read the latest snapshot, or the one preceding batch ``before``.

        In a keyed table, ``where`` must filter only on the key, because it is applied before deduplication.
        """
        segments = self.live_parts(before)
        if not segments:
            return create_literal_df(self.spark, [], self.schema)
        df = (
            self._scan(segments)
            if where is None
            else self._scan(segments).filter(where)
        )
        return self._newest(df) if len(segments) > 1 else df.drop("batch")

    def last_batch(self) -> int | None:
        """Return the ID of the latest committed batch, or ``None`` if there is none."""
        return max((segment.last for segment in self.live_parts()), default=None)

    def live_parts(self, before: int | None = None) -> list[BatchSegment]:
        """Return the active segments that make up the table, oldest first."""
        shards = sorted(
            int(name)
            for name in storage.list_directory(self.spark, self.folder)
            if name.isdigit()
        )

        @cache
        def list_segments(shard: int) -> list[BatchSegment]:
            matches = map(
                _FOLDER_NAME.fullmatch,
                storage.list_directory(self.spark, f"{self.folder}/{shard}"),
            )
            return sorted(
                (BatchSegment(*map(int, match.groups())) for match in matches if match),
                key=lambda s: -s.last,
            )

        def find_latest_committed(limit: float) -> BatchSegment | None:
            candidates = (
                s
                for shard in shards[::-1]
                if shard * BATCHES_PER_SHELF < limit
                for s in list_segments(shard)
            )
            return next(
                (
                    s
                    for s in candidates
                    if s.last < limit
                    and storage.is_write_complete(self.spark, self.path(s))
                ),
                None,
            )

        active, limit = [], float("inf") if before is None else before
        while segment := find_latest_committed(limit):
            active, limit = [segment, *active], segment.first
        return active

    def path(self, segment: BatchSegment) -> str:
        """Return the directory path of a segment."""
        return f"{self.folder}/{segment.last // BATCHES_PER_SHELF}/{segment.first}-{segment.last}"

    def _write(self, segment: BatchSegment, df: DataFrame) -> None:
        df = df.sortWithinPartitions(self.sorted_by) if self.sorted_by else df
        storage.write_parquet(
            df.withColumn("batch", lit(segment.last).cast("bigint")), self.path(segment)
        )

    def _scan(self, segments: Sequence[BatchSegment]) -> DataFrame:
        return self.spark.read.schema(f"{self.schema}, batch bigint").parquet(
            *map(self.path, segments)
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        if self.key:
            row_number = F.row_number().over(
                Window.partitionBy(*self.key).orderBy(desc("batch"))
            )
            df = df.withColumn("batch", row_number).filter(col("batch") == 1)
        return df.drop("batch")
