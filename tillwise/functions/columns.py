"""General column helpers."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, lit, pmod, sequence, xxhash64


def evaluate_once(expression: Column) -> Column:
    """Wrap an expensive expression in a generator so predicate pushdown does not re-evaluate it in later filters."""
    return explode(array(expression))


def hash_bucket(n_buckets: Column | int, *keys: Column | str) -> Column:
    """Hash the keys to a bucket in ``[0, n_buckets)``. The result is deterministic, so task retries are safe."""
    return pmod(xxhash64(*keys), lit(n_buckets))


def explode_buckets(n_buckets: Column | int) -> Column:
    """Replicate a row once for each bucket that ``hash_bucket`` can return."""
    return explode(sequence(lit(0).cast("bigint"), lit(n_buckets).cast("bigint") - 1))
