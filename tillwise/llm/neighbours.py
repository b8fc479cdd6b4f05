"""Approximate nearest neighbour search by query-aware collision counting (Huang et al., QALSH, 2015).

Vectors are projected onto random lines, and each projection is stored as a sorted array. A vector *collides* with a
query if its projection falls in a window centred on the query's projection. Vectors with enough collisions become
candidates and are scored exactly. If too few are near the query, the windows widen, which simulates rehashing with
larger buckets (*virtual rehashing*).

Vectors are partitioned into shards and queries into blocks, both of bounded size. Each task searches one shard for one
block. Shards are searched in batches of increasing size, and the top k results are merged after each batch. A query's
current k-th result is its score threshold (``floor``): later batches start at the corresponding radius and return only
results that outrank it. Each query therefore gets a small multiple of k rows per batch, instead of k rows per shard.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    sequence,
    size,
)

from tillwise.functions.columns import explode_buckets, hash_bucket
from tillwise.llm.batches import unpack_columns
from tillwise.operators.ranking import top_k_per_group
from tillwise.scratch import materialize

# Windows are aligned to pages of the sorted arrays so that their members can be looked up as bitsets.
PAGES_PER_PROJECTION = 128
QUERY_BATCH_SIZE = 128
MIN_RADIUS = 0.01
SHARD_BATCH_GROWTH = 4

_RESULT_SCHEMA = "query_id bigint, vec_id bigint, score double"


@dataclass(frozen=True)
class SearchSettings:
    """QALSH parameters. The false negative rate is about ``miss_chance`` at the search radius, and lower inside it."""

    n_lines: int = 256
    window_width: float = 2.7
    miss_chance: float = 0.03
    first_radius: float = 0.5
    growth: float = 1.25
    rows_per_shard: int = 2**13
    queries_per_block: int = 2**14
    first_wave_shards: int = 8
    seed: int = 42

    @property
    def collision_threshold(self) -> int:
        """The minimum number of collisions for a vector to become a candidate."""
        prob = 2 * NormalDist().cdf(self.window_width / 2) - 1
        collision_dist = NormalDist(
            self.n_lines * prob, math.sqrt(self.n_lines * prob * (1 - prob))
        )
        return min(
            max(1, math.floor(collision_dist.inv_cdf(self.miss_chance))), self.n_lines
        )


def nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 20,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Return the approximate top ``k`` vectors by inner product for each query, excluding the query's own id.

    Both inputs need an integer ``vec_id`` and an array ``embedding``. Returns ``query_id``, a 1-based ``rank``,
    ``vec_id`` and the exact ``score``; ties go to the smaller id. Rows are ignored if the id is null, or the vector is
    null, empty, zero, or has a null or non-finite component. Duplicate ids are deduplicated by keeping the
    lexicographically smallest vector. Only vectors of the same dimension are compared.
    """
    if (
        min(k, settings.first_radius, settings.first_wave_shards) <= 0
        or settings.growth <= 1
    ):
        raise ValueError(
            "k, first_radius and first_wave_shards must be positive, and growth above 1"
        )
    queries = _prepare_vectors(queries)
    vectors = _prepare_vectors(vectors)
    n_blocks = max(1, math.ceil(queries.count() / settings.queries_per_block))
    n_shards = max(1, math.ceil(vectors.count() / settings.rows_per_shard))
    dimension = size("embedding")
    blocks = queries.withColumns(
        {"length": dimension, "block": hash_bucket(n_blocks, "vec_id")}
    )
    shards = vectors.withColumns(
        {"length": dimension, "shard": hash_bucket(n_shards, "vec_id")}
    )

    def search_shards(query_df: DataFrame, batch: range) -> DataFrame:
        keys = ["length", "block", "shard"]
        query_df = query_df.withColumn(
            "shard", explode(sequence(lit(batch[0]).cast("bigint"), lit(batch[-1])))
        )
        vec_df = shards.filter(col("shard").between(batch[0], batch[-1])).withColumn(
            "block", explode_buckets(n_blocks)
        )
        cogrouped = query_df.groupBy(*keys).cogroup(vec_df.groupBy(*keys))
        return cogrouped.applyInArrow(
            lambda block, shard: _search_shard(block, shard, k, settings),
            _RESULT_SCHEMA,
        )

    def keep_top_k(candidates: DataFrame) -> DataFrame:
        return top_k_per_group(candidates, k, [desc("score"), "vec_id"], ["query_id"])

    first_batch, *later_batches = _iter_shard_batches(
        n_shards, settings.first_wave_shards
    )
    top_k = keep_top_k(
        search_shards(
            blocks.withColumns({"floor_id": lit(0), "floor": lit(-math.inf)}),
            first_batch,
        )
    )
    for batch in later_batches:
        top_k = materialize(top_k)
        thresholds = (
            top_k.filter(col("position") == k)
            .drop("position")
            .toDF("vec_id", "floor_id", "floor")
        )
        top_k = keep_top_k(
            search_shards(blocks.join(thresholds, "vec_id", "left"), batch).union(
                top_k.drop("position")
            )
        )
    return top_k.select("query_id", col("position").alias("rank"), "vec_id", "score")


def _iter_shard_batches(n_shards: int, first_batch_size: int) -> Iterator[range]:
    start, end = 0, first_batch_size
    while start < n_shards:
        yield range(start, min(end, n_shards))
        start, end = end, end * SHARD_BATCH_GROWTH


def _search_shard(
    block: pa.Table, shard: pa.Table, k: int, settings: SearchSettings
) -> pa.Table:
    """Return the matches in a shard that outrank each query's threshold. A query with under ``k`` results has none."""
    results = [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)]
    if len(block) and len(shard):
        block = block.sort_by("vec_id")
        ids, queries = _to_ids_and_matrix(block)
        min_scores = block["floor"].fill_null(-math.inf).to_numpy()
        kth_ids = block["floor_id"].fill_null(0).to_numpy()
        index = _CollisionIndex(*_to_ids_and_matrix(shard.sort_by("vec_id")), settings)
        query_id, vec_id, score = index.search(ids, queries, k, min_scores)
        query_idx = ids.searchsorted(query_id)
        loses_tie = (
            (score == min_scores[query_idx])
            & (vec_id > kth_ids[query_idx])
            & (score > -math.inf)
        )
        results = [
            column[~((score < min_scores[query_idx]) | loses_tie)]
            for column in (query_id, vec_id, score)
        ]
    return pa.table(results, ["query_id", "vec_id", "score"])


def _prepare_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    valid_df = vectors.filter(
        col("vec_id").isNotNull() & is_finite & exists("embedding", lambda x: x != 0)
    )
    by_id = valid_df.groupBy(col("vec_id").cast("bigint").alias("vec_id"))
    return materialize(by_id.agg(F.min("embedding").alias("embedding")))


def _to_ids_and_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return table["vec_id"].to_numpy(), unpack_columns(table, "embedding")[0].astype(
        np.float64
    ).reshape(len(table), -1)


class _CollisionIndex:
    """QALSH index over the sorted projections of one shard. The input vectors must be sorted by id."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, settings: SearchSettings):
        self._ids = ids
        self._vectors = vectors
        self._settings = settings
        # An extra coordinate maps all vectors onto the unit sphere, where a larger inner product is a smaller distance.
        norms = np.hypot.reduce(vectors, axis=1, initial=0.0)
        self._scale = norms.max()
        unit_vectors = np.column_stack(
            [vectors / self._scale, np.sqrt(1 - (norms / self._scale) ** 2)]
        )
        self._lines = np.random.default_rng(settings.seed).standard_normal(
            (settings.n_lines, unit_vectors.shape[1])
        )

        page_size = math.ceil(len(ids) / PAGES_PER_PROJECTION)
        page_starts = np.arange(0, len(ids), page_size)
        page_of_rank = np.arange(len(ids)) // page_size
        self._pages = []
        for projected in self._lines @ unit_vectors.T:
            order = np.argsort(projected)
            bitsets = np.zeros((len(page_starts) + 1, math.ceil(len(ids) / 64)), "<u8")
            np.add.at(
                bitsets,
                (page_of_rank + 1, order // 64),
                np.uint64(1) << (order % 64).astype(np.uint64),
            )
            mins = projected[order[page_starts]]
            maxes = np.maximum.reduceat(projected[order], page_starts)
            self._pages.append((mins, maxes, bitsets.cumsum(axis=0)))

    def search(
        self,
        ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        min_scores: np.ndarray | float = -math.inf,
    ) -> list[np.ndarray]:
        """Return query id, vector id and score for up to ``k`` results per query. ``min_scores`` bounds the radius."""
        results, radius, min_scores = (
            [],
            self._settings.first_radius,
            np.broadcast_to(min_scores, len(ids)),
        )
        for start in range(0, len(ids), QUERY_BATCH_SIZE):
            batch = slice(start, start + QUERY_BATCH_SIZE)
            top_k, distances = self._search_some(
                ids[batch], queries[batch], min_scores[batch], k, radius
            )
            results += (
                (np.full(len(idx), qid), self._ids[idx], scores)
                for qid, (idx, scores) in zip(ids[batch], top_k)
            )
            # Skip radii that were too small for most of this batch. A larger initial radius cannot reduce recall.
            radius = max(float(np.median(distances)), MIN_RADIUS)
        return [np.concatenate(column) for column in zip(*results, strict=True)]

    def _search_some(
        self,
        ids: np.ndarray,
        queries: np.ndarray,
        min_scores: np.ndarray,
        k: int,
        initial_radius: float,
    ) -> tuple[list, np.ndarray]:
        """Return the indices and scores of each query's top ``k`` vectors, and the search radius it required."""
        norms = np.hypot.reduce(queries, axis=1, initial=0.0)
        projected = self._lines[:, :-1] @ (queries / norms[:, None]).T
        unseen = ids[:, None] != self._ids
        top_k = [(np.empty(0, np.intp), np.empty(0))] * len(ids)
        kth_distance = self._distance(min_scores / norms)

        active = np.arange(len(ids))
        radius = np.where(
            np.isfinite(kth_distance),
            np.maximum(kth_distance, MIN_RADIUS),
            initial_radius,
        )
        while len(active):
            for query, is_candidate in zip(
                active, self._frequent(projected[:, active], radius), strict=True
            ):
                if len(candidates := np.flatnonzero(is_candidate & unseen[query])):
                    unseen[query, candidates] = False
                    _, scores = top_k[query] = self._verify(
                        queries[query], candidates, top_k[query], k
                    )
                    if len(scores) == k:
                        kth_distance[query] = min(
                            kth_distance[query],
                            self._distance(scores[-1] / norms[query]),
                        )

            # The candidate count grows quickly after the first hit, so widen the windows by half steps from then on.
            growth = self._settings.growth ** np.array(
                [0.5 if len(top_k[query][0]) else 1 for query in active]
            )
            unfinished = (kth_distance[active] > radius) & unseen[active].any(axis=1)
            active, radius = (
                active[unfinished],
                np.minimum(radius * growth, kth_distance[active])[unfinished],
            )
        return top_k, kth_distance

    def _distance(self, score: np.ndarray) -> np.ndarray:
        """Convert an inner product with a unit-length query to the Euclidean distance between points on the sphere."""
        return np.sqrt(np.maximum(2 - 2 * score / self._scale, 0))

    def _frequent(self, projected: np.ndarray, radius: np.ndarray) -> np.ndarray:
        """Return a query-by-vector mask of the pairs that reach the collision threshold at the query's radius."""
        half_width = self._settings.window_width * radius / 2
        windows = (
            cumulative[mins.searchsorted(centre + half_width, "right")]
            ^ cumulative[maxes.searchsorted(centre - half_width)]
            for (mins, maxes, cumulative), centre in zip(
                self._pages, projected, strict=True
            )
        )
        packed_mask = _bits_set_in_at_least(self._settings.collision_threshold, windows)
        return np.unpackbits(
            packed_mask.view(np.uint8), axis=1, count=len(self._ids), bitorder="little"
        ).view(bool)

    def _verify(
        self, query: np.ndarray, candidates: np.ndarray, top_k: tuple, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Score the candidates exactly and merge them into the current ``top_k``."""
        indices = np.concatenate([top_k[0], candidates])
        scores = np.concatenate(
            [top_k[1], np.vecdot(self._vectors.take(candidates, axis=0), query)]
        )
        if len(scores) > k:
            below_kth = scores < np.partition(scores, -k)[-k]
            indices = indices[~below_kth]
            scores = scores[~below_kth]
        order = np.lexsort((indices, -scores))[:k]
        return indices[order], scores[order]


def _bits_set_in_at_least(threshold: int, bitsets: Iterable[np.ndarray]) -> np.ndarray:
    """Return the bits set in at least ``threshold`` of the bitsets, counted 64 at a time by carry-save addition."""
    bit_planes: list[list[np.ndarray]] = []

    def add(bits: np.ndarray, level: int) -> None:
        if level == len(bit_planes):
            bit_planes.append([])
        bit_planes[level].append(bits)
        if len(bit_planes[level]) == 3:
            a, b, c = bit_planes[level]
            partial_sum = a ^ b
            bit_planes[level] = [partial_sum ^ c]
            add((a & b) | (partial_sum & c), level + 1)

    for bits in bitsets:
        add(bits, 0)
    zeros = np.zeros_like(bit_planes[0][0])
    mask = ~zeros
    for level, pending in enumerate(bit_planes):
        if len(pending) == 2:
            add(zeros, level)
        mask = (
            mask & bit_planes[level][0]
            if threshold >> level & 1
            else mask | bit_planes[level][0]
        )
    return mask
