"""Deduplicate batch or streaming DataFrames without shuffling every copy of a row to one task."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate(df: DataFrame, key: Sequence[str] | None = None) -> DataFrame:
    """Drop duplicate rows. If ``key`` determines the whole row, pass it so that streaming state stores only the key."""
    if not df.isStreaming:
        return df.distinct()
    # Unlike distinct, streaming dropDuplicates has no map-side aggregation, so deduplicate each Arrow batch first.
    return df.mapInArrow(_distinct_per_batch, df.schema.toNullable()).dropDuplicates(
        list(key or df.columns)
    )


def _distinct_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from pa.table(batch).group_by(
            batch.schema.names, use_threads=False
        ).aggregate([]).to_batches()
