"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) and vantage-point trees.

A shallow tree partitions the distinct fingerprints into shards. Each shard indexes its fingerprints with a deeper tree,
and is also queried by fingerprints from other shards whose search radius crosses its boundary, so no pair is missed.
"""

import math
from collections.abc import Iterator
from itertools import batched, groupby, islice, pairwise, repeat
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, isnull, lower, lpad, struct, xxhash64

from tillwise.llm import frames
from tillwise.llm.vantage import (
    BIT_POSITIONS,
    VantagePointIndex,
    VantageTree,
    compute_tree_depth,
)
from tillwise.operators.components import connected_components
from tillwise.operators.joins import lookup, with_join_hint
from tillwise.scratch import materialize
from tillwise.session import get_shuffle_partitions

SHINGLE_SEED = 42
MIN_SHARD_SIZE, MAX_SHARD_SIZE = 2**10, 2**20
SAMPLES_PER_SHARD = 256
# The sample only affects shard balance. Capping it also bounds the size of the tree sent to every task.
MAX_SAMPLES = 2**22


def simhash(shingle_words: int = 3) -> Column:
    """Return the 64-bit SimHash of ``text``. A bit is set if it is set in over half of the word shingle hashes.

    Only ASCII letters are lowercased. A text with fewer than ``shingle_words`` words is a single shingle, and a null
    text or one without words hashes to 0.
    """

    def compute_fingerprint(text: bytes) -> int:
        words = text.lower().split()
        shingles = zip(
            *(
                islice(words, skip, None)
                for skip in range(min(shingle_words, len(words)))
            ),
            strict=False,
        )
        bit_votes = np.zeros(64, np.int64)
        for digests in batched(
            map(xxhash.xxh64_digest, map(b" ".join, shingles), repeat(SHINGLE_SEED)),
            2**14,
        ):
            bits = np.unpackbits(np.frombuffer(b"".join(digests), np.uint8)).reshape(
                -1, 64
            )
            bit_votes += 2 * bits.sum(axis=0, dtype=np.uint16)
            bit_votes -= len(digests)
        return int.from_bytes(np.packbits(bit_votes > 0).tobytes(), signed=True)

    return frames.apply_per_document(compute_fingerprint, "bigint", frames.text_bytes())


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each row's ``doc_id``, hex ``fingerprint`` and ``component_id``, the smallest id in its group.

    Groups are the connected components of fingerprints within Hamming distance ``max_distance``. Null and empty texts
    have fingerprint 0 and are matched like any other. Duplicate input rows each produce an output row. Rows with a null
    id are matched too, but ``component_id`` is null only if every id in the group is null. Texts are never truncated.
    """
    grouped = _assign_groups(*frames.with_row_key(docs), shingle_words, max_distance)
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return grouped.select(
        "doc_id",
        fingerprint_hex.alias("fingerprint"),
        F.col("first.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Deduplicate ``docs``, keeping exactly one row with the smallest ``doc_id`` per near-duplicate group."""
    keyed_df, key = frames.with_row_key(docs)
    grouped = _assign_groups(keyed_df, key, shingle_words, max_distance)
    duplicates = materialize(
        grouped.filter(F.col("row") != F.col("first.row")).select(
            F.col("row").alias(key)
        )
    )
    return keyed_df.join(with_join_hint(duplicates), key, "left_anti").drop(key)


def find_near_pairs(
    fingerprints: DataFrame, max_distance: int, shard_size: int | None = None
) -> DataFrame:
    """Return each pair (``a``, ``b``) within Hamming distance ``max_distance`` exactly once.

    ``fingerprints`` must be materialized and have distinct ``fingerprint`` values.
    """
    fingerprints = fingerprints.select("fingerprint")
    n = fingerprints.count()
    n_partitions = get_shuffle_partitions(fingerprints.sparkSession)
    shard_size = shard_size or min(
        max(n / n_partitions, MIN_SHARD_SIZE), MAX_SHARD_SIZE
    )
    depth = math.ceil(math.log2(min(max(n / shard_size, 1), MAX_SAMPLES)))
    n_samples = min(SAMPLES_PER_SHARD * 2**depth, MAX_SAMPLES)
    sample = fingerprints.filter(
        xxhash64("fingerprint") % max(1, n // n_samples) == 0
    ).limit(2 * n_samples)
    n_top_bits = len(BIT_POSITIONS) * depth // max(compute_tree_depth(n), depth, 1)
    shard_tree = VantageTree.fit(
        sample.toArrow()["fingerprint"].to_numpy(), depth, BIT_POSITIONS[:n_top_bits]
    )

    def route_to_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = batch["fingerprint"].to_numpy()
            index, shard, used_distance = shard_tree.reachable_leaves(
                points, max_distance
            )
            own_shard = shard_tree.leaves(points)[index]
            # Matching fingerprints reach each other's shards, so probe in one direction only. Parity balances the load.
            should_route = (shard == own_shard) | (
                (shard < own_shard) == ((shard + own_shard) % 2 == 0)
            )
            routes = {
                "shard": shard,
                "visits": shard != own_shard,
                "fingerprint": points[index],
                "spent": used_distance,
            }
            yield pa.record_batch(routes).filter(should_route)

    def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        indexed_shard = index = None
        for (shard, is_cross_shard), segments in groupby(
            _iter_shard_segments(batches), itemgetter(0)
        ):
            arrays = map(itemgetter(1), segments)
            if not is_cross_shard:
                arrays = list(arrays)
                shard_points = np.concatenate([points for points, _ in arrays])
                indexed_shard, index = shard, VantagePointIndex(
                    shard_points, BIT_POSITIONS[n_top_bits:]
                )
            if shard == indexed_shard:
                for a, b in (
                    pairs
                    for queries in arrays
                    for pairs in index.search(*queries, max_distance)
                ):
                    if (should_emit := (a < b) | is_cross_shard).any():
                        yield pa.record_batch(
                            {"a": a[should_emit], "b": b[should_emit]}
                        )

    routed = fingerprints.mapInArrow(
        route_to_shards,
        "shard bigint, visits boolean, fingerprint bigint, spent smallint",
    )
    by_shard = routed.repartition(n_partitions, "shard").sortWithinPartitions(
        "shard", "visits"
    )
    return by_shard.mapInArrow(search_shards, "a bigint, b bigint")


def _iter_shard_segments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, bool], tuple[np.ndarray, np.ndarray]]]:
    for batch in batches:
        shard, is_cross_shard, points, used_distance = (
            col.to_numpy(zero_copy_only=False) for col in batch.columns
        )
        starts = np.flatnonzero(np.diff(2 * shard + is_cross_shard, prepend=-1))
        for start, end in pairwise([*starts, len(points)]):
            yield (shard[start], is_cross_shard[start]), (
                points[start:end],
                used_distance[start:end],
            )


def _assign_groups(
    keyed_df: DataFrame, key: str, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's key, id and fingerprint, with the key and id of its group's canonical row as ``first``."""
    if shingle_words < 1 or not 0 <= max_distance <= 64:
        raise ValueError(
            "shingle_words must be positive, and max_distance between 0 and 64"
        )
    rows = materialize(
        keyed_df.select(
            F.col(key).alias("row"),
            "doc_id",
            simhash(shingle_words).alias("fingerprint"),
        )
    )
    sort_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", "row")
    uniques = materialize(
        rows.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), count("*").alias("n_rows")
        )
    )

    components = connected_components(
        find_near_pairs(uniques, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    # Most documents have a unique fingerprint and no near duplicate, so leave them out of the lookup table.
    duplicates = materialize(
        uniques.join(components, "fingerprint", "left")
        .filter(F.col("component").isNotNull() | (F.col("n_rows") > 1))
        .withColumn("component", coalesce("component", "fingerprint"))
    )
    canonical = duplicates.groupBy("component").agg(
        F.min("first").alias("first"), count("*").alias("n_classes")
    )
    mapping = lookup(
        duplicates.drop("first"), canonical, ["component"], facts_per_key="n_classes"
    ).drop("component")
    grouped = lookup(rows, mapping, ["fingerprint"], "left", facts_per_key="n_rows")
    return grouped.withColumn("first", coalesce("first", sort_key))
