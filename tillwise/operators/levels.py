"""Level-wise candidate generation and support counting for integer-encoded itemsets over chunks of baskets.

Each itemset is a row containing the group code, the group's minimum support count, and the item codes in ascending
order. A *level* is a sorted matrix of itemsets of the same size.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillwise.functions.columns import explode_buckets, hash_bucket
from tillwise.operators.bitsets import ItemBitsets, count_bits
from tillwise.session import get_shuffle_partitions

GROUP, NEEDED, FIRST_ITEM = 0, 1, 2

WORDS_PER_STEP = 2**15
MIN_CANDIDATES_PER_SLICE = 2**15


def group_into_levels(rows: pa.ChunkedArray) -> list[np.ndarray]:
    """Group encoded itemsets by length into one sorted matrix per level."""
    itemsets = rows.combine_chunks()
    lengths = itemsets.value_lengths().to_numpy()
    matrices = (
        itemsets.filter(lengths == n).flatten().to_numpy().reshape(-1, n)
        for n in np.unique(lengths)
    )
    return [matrix[np.lexsort(matrix.T[::-1])] for matrix in matrices]


def n_items(level: np.ndarray) -> int:
    """Return the number of items per itemset in a level."""
    return level.shape[1] - FIRST_ITEM


def count_candidates(level: np.ndarray) -> int:
    """Return the total number of candidates that ``generate_candidates`` yields."""
    return int(_count_later_siblings(level).sum())


def generate_candidates(level: np.ndarray, batch_size: int) -> Iterator[np.ndarray]:
    """Yield batches of next-level candidates by joining pairs of itemsets that differ only in their last item.

    Candidates that extend the same itemset are never split across batches.
    """
    n_extensions = _count_later_siblings(level)
    parents = np.flatnonzero(n_extensions)
    batch_ids = (np.cumsum(n_extensions[parents]) - 1) // batch_size
    for batch_parents in (
        np.split(parents, np.flatnonzero(np.diff(batch_ids)) + 1)
        if len(parents)
        else ()
    ):
        left_idx = np.repeat(batch_parents, n_extensions[batch_parents])
        right_idx = (
            left_idx
            + 1
            + np.arange(len(left_idx))
            - np.searchsorted(left_idx, left_idx)
        )
        yield np.column_stack([level[left_idx], level[right_idx, -1]])


def build_basket_bitmaps(encoded_df: DataFrame) -> DataFrame:
    """Return one row per chunk of baskets, containing its item-by-basket bit matrix.

    ``encoded_df`` must have the columns ``group``, ``invoice_no``, ``item`` and ``n_chunks``.
    """

    def build_bitmap(lines: pa.Table) -> pa.Table:
        bitsets = ItemBitsets(lines)
        order = np.argsort(bitsets.items)
        bits = bitsets.bits[[*order, -1]].tobytes()
        return pa.table(
            {
                "group": lines["group"][:1],
                "items": [np.sort(bitsets.items)],
                "bits": [bits],
            }
        )

    chunk_id = hash_bucket(col("n_chunks"), "invoice_no").alias("chunk")
    chunks = encoded_df.select("group", chunk_id, "invoice_no", "item").groupBy(
        "group", "chunk"
    )
    return chunks.applyInArrow(
        build_bitmap, "group bigint, items array<bigint>, bits binary"
    )


def count_levels(chunks: DataFrame, levels: Sequence[np.ndarray]) -> DataFrame:
    """Return each itemset ``row`` that occurs in at least one basket, with its support count ``freq``.

    ``levels`` is sent to every task.
    """
    return (
        count_levels_per_task(chunks, levels)
        .groupBy("row")
        .agg(F.sum("freq").alias("freq"))
    )


def count_levels_per_task(chunks: DataFrame, levels: Sequence[np.ndarray]) -> DataFrame:
    """Return the per-task partial support counts that ``count_levels`` sums.

    With many candidates and few chunks, such as the item pairs of one large basket, the candidates are split into
    slices to increase parallelism.
    """
    n_slices = _choose_slice_count(chunks, sum(map(len, levels)))
    sliced_df = chunks.withColumn("slice", explode_buckets(n_slices))
    if n_slices > 1:
        sliced_df = sliced_df.repartition(get_shuffle_partitions(chunks.sparkSession))

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts_by_level = [np.zeros(len(level), np.int64) for level in levels]
        for batch in batches:
            for group, items, bits, slice_id in zip(*batch.columns, strict=True):
                item_codes = items.values.to_numpy()
                bitmap = np.frombuffer(bits.as_buffer(), np.uint64).reshape(
                    len(item_codes) + 1, -1
                )
                for level, counts in zip(levels, counts_by_level, strict=True):
                    row_idx = np.flatnonzero(level[:, GROUP] == group.as_py())[
                        slice_id.as_py() :: n_slices
                    ]
                    counts[row_idx] += _count_in_chunk(
                        level[row_idx, FIRST_ITEM:], item_codes, bitmap
                    )
        for level, counts in zip(levels, counts_by_level, strict=True):
            seen = level[counts > 0]
            rows = pa.ListArray.from_arrays(
                np.arange(len(seen) + 1, dtype=np.int32) * level.shape[1], seen.ravel()
            )
            yield pa.record_batch({"row": rows, "freq": counts[counts > 0]})

    return sliced_df.mapInArrow(count_partition, "row array<bigint>, freq bigint")


def _choose_slice_count(chunks: DataFrame, n_candidates: int) -> int:
    max_slices = n_candidates // MIN_CANDIDATES_PER_SLICE
    if max_slices < 2:
        return 1
    return min(
        max_slices,
        math.ceil(get_shuffle_partitions(chunks.sparkSession) / max(chunks.count(), 1)),
    )


def _count_in_chunk(
    itemsets: np.ndarray, item_codes: np.ndarray, bitmap: np.ndarray
) -> np.ndarray:
    item_idx = item_codes.searchsorted(itemsets)
    item_idx[item_codes.take(item_idx, mode="clip") != itemsets] = len(item_codes)
    batches = np.array_split(
        item_idx, len(item_idx) * bitmap.shape[1] // WORDS_PER_STEP + 1
    )
    return np.concatenate(
        [count_bits(np.bitwise_and.reduce(bitmap[batch.T])) for batch in batches]
    )


def _count_later_siblings(level: np.ndarray) -> np.ndarray:
    prefix_ids = np.append(0, (level[1:, :-1] != level[:-1, :-1]).any(axis=1).cumsum())
    return np.searchsorted(prefix_ids, prefix_ids, "right") - np.arange(len(level)) - 1
