"""Join helpers that broadcast based on measured size and fall back to salting skewed keys."""

import math
import re
import weakref
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    desc,
    lit,
    octet_length,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StringType, StructType

from tillwise.functions.columns import explode_buckets, hash_bucket
from tillwise.scratch import is_materialized, materialize
from tillwise.session import get_shuffle_partitions

# Salting this many of the most frequent keys covers every key with at least 0.2% of the rows.
N_HOT_KEYS = 500
MAX_SALTS = 512
# A single task selects the keys to broadcast, so cap their number even when the threshold is very high.
MAX_COMMON_KEYS = 100_000

BYTES_PER_FIELD = 8
SLICE_BYTES = 16 * 2**20

# The Bloom filter's false positive rate is about 2% up to four million keys. Beyond that, the filter size is capped
# and the rate increases.
KEYS_PER_WORD = 4
MAX_FILTER_WORDS = 2**20

_size_cache: weakref.WeakKeyDictionary[DataFrame, int] = weakref.WeakKeyDictionary()


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's broadcast threshold in bytes, which is negative if broadcasting is disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)


def measure_size_bytes(table: DataFrame) -> int:
    """Measure the size of ``table`` in bytes by scanning it, so it should be cheap to read.

    Spark's own estimate can be very inaccurate after filters and aggregations.
    """
    if table in _size_cache:
        return _size_cache[table]
    row_bytes = lit(BYTES_PER_FIELD * (len(table.columns) + 1)).cast("bigint")
    for field in table.schema:
        if isinstance(field.dataType, StringType | ArrayType | StructType):
            row_bytes += coalesce(octet_length(col(field.name).cast("string")), lit(0))
    size_bytes = table.agg(F.sum(row_bytes)).first()[0] or 0
    if is_materialized(table):
        _size_cache[table] = size_bytes
    return size_bytes


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether the table's measured size is within the session's broadcast threshold."""
    threshold = get_broadcast_threshold(table.sparkSession)
    return threshold >= 0 and measure_size_bytes(table) <= threshold


def collect_in_slices(
    table: DataFrame, columns: Sequence[Column | str], key: Column
) -> Iterator[pa.Table]:
    """Collect a model table, such as association rules, in Arrow slices that can be sent to tasks.

    The number of slices depends on the measured size. Rows with the same ``key`` are always in the same slice.
    """
    table = materialize(table)
    n_slices = math.ceil(measure_size_bytes(table) / SLICE_BYTES) or 1
    for slice_id in range(n_slices):
        yield table.filter(hash_bucket(n_slices, key) == slice_id).select(
            *columns
        ).toArrow()


def with_join_hint(table: DataFrame) -> DataFrame:
    """Add a broadcast hint if the measured size allows, else a sort-merge hint. ``table`` should be cheap to read."""
    return broadcast(table) if fits_broadcast(table) else table.hint("merge")


def lookup(
    facts: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    facts_per_key: str | None = None,
) -> DataFrame:
    """Join potentially skewed ``facts`` to a lookup ``table`` with few rows per join key.

    ``how`` must be inner, left, left_semi or left_anti. ``facts_per_key`` optionally names a column of ``table`` with
    the fact row count for each key, which avoids an extra scan of ``facts`` to find the hot keys.
    """
    materialized_df = materialize(table)
    table = materialized_df.drop(facts_per_key) if facts_per_key else materialized_df
    if fits_broadcast(materialized_df):
        return facts.join(broadcast(table), list(on), how)

    key_hash = xxhash64(
        *(col(name).try_cast(facts.schema[name].dataType) for name in on)
    )
    if facts_per_key:
        hot_keys = [
            row[0]
            for row in materialized_df.orderBy(desc(facts_per_key))
            .select(key_hash)
            .take(N_HOT_KEYS)
        ]
    else:
        hot_keys = (
            facts.select(key_hash.alias("key"))
            .freqItems(["key"], 1 / N_HOT_KEYS)
            .first()[0]
        )
    n_salts = when(
        key_hash.isin(hot_keys),
        min(get_shuffle_partitions(facts.sparkSession), MAX_SALTS),
    ).otherwise(1)
    # Duplicate rows get the same salt; adaptive query execution splits any resulting skewed partition.
    salted_df = facts.withColumn("_salt", hash_bucket(n_salts, *facts.columns))
    replicated_df = table.withColumn("_salt", explode_buckets(n_salts))
    return salted_df.join(replicated_df.hint("merge"), [*on, "_salt"], how).drop(
        "_salt"
    )


def skewed_lookup(
    facts: DataFrame, table: DataFrame, on: Sequence[str], facts_per_key: str
) -> DataFrame:
    """Run an inner ``lookup`` for ``facts`` that are cheaper to scan than to shuffle.

    ``table`` must have one row per key. If the hot keys that fit in a broadcast cover most fact rows, those rows use a
    broadcast join. The remaining rows are read in a second scan and are the only ones shuffled.
    """
    table = materialize(table)
    hot_lookup_df = (
        None if fits_broadcast(table) else _find_hot_keys(table, on, facts_per_key)
    )
    if hot_lookup_df is None:
        return lookup(facts, table, on, facts_per_key=facts_per_key)
    hot_keys_df = broadcast(hot_lookup_df.select(*on))
    cold_facts_df, cold_lookup_df = (
        df.join(hot_keys_df, list(on), "left_anti") for df in (facts, table)
    )
    hot_joined_df = lookup(facts, hot_lookup_df, on, facts_per_key=facts_per_key)
    return hot_joined_df.unionByName(
        lookup(cold_facts_df, cold_lookup_df, on, facts_per_key=facts_per_key)
    )


def flag_possible_matches(facts: DataFrame, keys_df: DataFrame, name: str) -> DataFrame:
    """Add a boolean column ``name`` that is true for all ``facts`` matching ``keys_df``, plus some false positives.

    Uses a Bloom filter of bounded size, so ``facts`` is not shuffled regardless of the number of keys.
    """
    key_hash = xxhash64(
        *(
            col(column).try_cast(facts.schema[column].dataType)
            for column in keys_df.columns
        )
    )
    hashes_df = materialize(keys_df.select(key_hash.alias("_hash")))
    n_words = min(hashes_df.count() // KEYS_PER_WORD + 1, MAX_FILTER_WORDS)
    word_idx = hash_bucket(n_words, "_hash")
    one = lit(1).cast("bigint")
    bit_a, bit_b = (
        call_function("shiftleft", one, hash_bucket(64, "_hash", lit(n)).cast("int"))
        for n in (1, 2)
    )
    mask = bit_a.bitwiseOR(bit_b)
    bloom_df = materialize(
        hashes_df.groupBy(word_idx.alias("_word")).agg(bit_or(mask).alias("_bits"))
    )
    probed_df = (
        facts.withColumn("_hash", key_hash)
        .withColumn("_word", word_idx)
        .join(broadcast(bloom_df), "_word", "left")
    )
    return probed_df.select(
        *facts.columns, col("_bits").bitwiseAND(mask).eqNullSafe(mask).alias(name)
    )


def with_group_totals(
    df: DataFrame, totals_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Add the columns of an aggregate grouped by ``by``. A global aggregate has one row and needs no join."""
    if by:
        return lookup(df, totals_df, by, "left")
    return df.withColumns(
        {name: totals_df.select(name).scalar() for name in totals_df.columns}
    )


def _find_hot_keys(
    table: DataFrame, on: Sequence[str], facts_per_key: str
) -> DataFrame | None:
    """Return the rows for the most frequent keys that fit in a broadcast, or None unless they cover most fact rows."""
    n_keys, n_facts = table.agg(count("*"), F.sum(facts_per_key)).first()
    n_hot = min(
        n_keys
        * get_broadcast_threshold(table.sparkSession)
        // max(measure_size_bytes(table), 1),
        MAX_COMMON_KEYS,
    )
    while n_hot > 0:
        hot_df = materialize(table.orderBy(desc(facts_per_key), *on).limit(n_hot))
        if fits_broadcast(hot_df):
            return (
                hot_df
                if 2 * hot_df.agg(F.sum(facts_per_key)).first()[0] > n_facts
                else None
            )
        n_hot = n_hot * 3 // 4
    return None
