"""Shared DataFrame helpers for corpus operators: collision-free column names, row keys and Arrow UDF wrappers."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    octet_length,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, IntegralType

from tillwise.llm.batches import SPARSE_CELLS_SCHEMA, release_memory, to_sparse_cells
from tillwise.scratch import materialize

# Words are delimited by ASCII whitespace, matching the behaviour of ``bytes.split``.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SLICE_BYTES = 2 * 2**20


def text_or_empty(column: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 replaced by U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def text_bytes() -> Column:
    """Return ``text_or_empty`` as UTF-8 bytes."""
    return text_or_empty().cast("binary")


def total_bytes(df: DataFrame, column: str) -> int:
    """Return the total size in bytes of a string or binary column."""
    return df.agg(F.sum(octet_length(column))).first()[0] or 0


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns."""
    temp_col = unique_column_name(df, "record")
    struct_df = df.withColumn(temp_col, struct)
    return struct_df.withColumns(
        {
            field: col(temp_col)[field]
            for field in struct_df.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def with_row_key(docs: DataFrame) -> tuple[DataFrame, str]:
    """Add a unique row key that is stable across retries, and return the DataFrame and the key column name.

    Reuses ``doc_id`` if it is a unique, non-null integer. Otherwise generates a surrogate key and checkpoints the rows.
    """
    key_col = unique_column_name(docs, "row")
    is_integer = isinstance(docs.schema["doc_id"].dataType, IntegralType)
    if is_integer and docs.agg(count("*") == count_distinct("doc_id")).first()[0]:
        return (
            docs.withColumn(key_col, coalesce(col("doc_id").cast("bigint"), lit(0))),
            key_col,
        )
    return materialize(docs.withColumn(key_col, monotonically_increasing_id())), key_col


def apply_per_slice(
    func: Callable,
    result_type: str,
    *columns: Column | str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to Arrow batch slices of about ``slice_bytes`` each. It must return one value per row."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows_per_slice = max(1, len(batch) * slice_bytes // max(batch.nbytes, 1))
            for start in range(0, len(batch), rows_per_slice):
                yield pa.array(
                    func(*batch.slice(start, rows_per_slice).flatten()), arrow_type
                )
        release_memory()

    return arrow_udf(apply, result_type)(F.struct(*columns))


def apply_per_document(
    func: Callable, result_type: str, *columns: Column | str
) -> Column:
    """Like ``apply_per_slice``, but call ``func`` once per document with Python values."""
    return apply_per_slice(
        lambda *arrays: list(map(func, *(a.to_pylist() for a in arrays))),
        result_type,
        *columns,
    )


def sum_sparse_cells(cells_df: DataFrame, shape: tuple[int, ...]) -> np.ndarray:
    """Sum arrays encoded by ``to_sparse_cells``. Only the total, bounded by ``shape``, is collected to the driver."""
    totals = cells_df.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    result = np.zeros(shape)
    result.flat[totals["cell"].to_numpy()] = totals["value"].to_numpy()
    return result


def sum_over_partitions(
    df: DataFrame, accumulate: Callable, shape: tuple[int, ...]
) -> np.ndarray:
    """Call ``accumulate(batches, array)`` to update a zeroed array in each partition, and return the arrays' sum."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(shape)
        accumulate(batches, totals)
        yield to_sparse_cells(totals)

    return sum_sparse_cells(
        df.mapInArrow(aggregate_partition, SPARSE_CELLS_SCHEMA), shape
    )
