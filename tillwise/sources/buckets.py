"""Key-range filters that prune reads of a sorted table to the keys in a batch."""

import os
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, left, length, lit

# Keys share a bucket if they differ only in this many trailing characters.
BUCKET_SUFFIX_LENGTH = 3
MAX_BUCKETS = 10_000
MAX_RANGES = 16


def build_key_range_filter(batch_df: DataFrame, key: str) -> Column:
    """Build a range predicate covering every ``key`` in a materialized batch, so Parquet can skip other pages.

    Invoice and message numbers increase over time, so a batch mostly hits the latest buckets, and a late-arriving
    line adds only its own bucket. If there are too many buckets, the closest ranges are merged, which scans more
    data but never drops a matching row.
    """
    key_str = col(key).cast("string")
    bounds = [F.min(key), F.max(key)]
    buckets = (
        batch_df.filter(key_str.isNotNull())
        .groupBy(left(key_str, length(key_str) - BUCKET_SUFFIX_LENGTH))
        .agg(*bounds)
    )
    ranges = sorted((low, high) for _, low, high in buckets.take(MAX_BUCKETS + 1))
    if len(ranges) > MAX_BUCKETS:
        ranges = [tuple(batch_df.agg(*bounds).first())]

    def common_prefix_length(index: int) -> int:
        return len(
            os.path.commonprefix([str(ranges[index - 1][1]), str(ranges[index][0])])
        )

    split_points = sorted(
        sorted(range(1, len(ranges)), key=common_prefix_length)[: MAX_RANGES - 1]
    )
    groups = filter(
        None,
        (ranges[start:end] for start, end in pairwise([0, *split_points, len(ranges)])),
    )
    return reduce(
        or_,
        (
            col(key).between(group[0][0], max(high for _, high in group))
            for group in groups
        ),
        lit(False),
    )
