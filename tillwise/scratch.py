"""Materialize intermediate results on shared storage so that they survive executor loss."""

import atexit
import shutil
import tempfile
import threading
import uuid
import weakref

from pyspark.sql import DataFrame, Row, SparkSession

from tillwise.session import is_local

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MAX_SMALL_ROWS = 10_000

_setup_lock = threading.Lock()
_materialized: weakref.WeakSet[DataFrame] = weakref.WeakSet()


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a local session may fall back on a temporary one."""
    context = spark.sparkContext
    with _setup_lock:
        root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
        if root is None:
            if not is_local(spark):
                raise RuntimeError(
                    f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
                )
            root = tempfile.mkdtemp(prefix="tillwise-")
            atexit.register(shutil.rmtree, root, ignore_errors=True)
        if context.getCheckpointDir() is None:
            context.setCheckpointDir(root)
    return root.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a reliable checkpoint. A DataFrame already materialized here is returned unchanged."""
    if is_materialized(df):
        return df
    get_scratch_root(df.sparkSession)
    checkpointed_df = df.checkpoint()
    _materialized.add(checkpointed_df)
    return checkpointed_df


def materialize_as_parquet(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` to Parquet and read it back. Suits large tables: smaller than a checkpoint, and supports pruning."""
    path = new_scratch_path(df.sparkSession, "table")
    df.write.parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def is_materialized(df: DataFrame) -> bool:
    """Return whether ``df`` was produced by ``materialize``, which means its rows can no longer change."""
    return df in _materialized


def small_rows(df: DataFrame, what: str, limit: int = MAX_SMALL_ROWS) -> list[Row]:
    """Collect a config table or report to the driver, raising ``ValueError`` if it exceeds ``limit`` rows."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(f"Expected at most {limit} {what}")
    return rows
