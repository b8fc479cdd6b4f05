"""Basket operators in long format (one row per ``invoice_no`` and ``item``), so no step depends on basket size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, sort_array

from tillwise.operators.dealing import Transform, apply_per_key
from tillwise.operators.joins import lookup
from tillwise.operators.ranking import with_row_index
from tillwise.scratch import materialize


def select_basket_lines(
    clean_df: DataFrame, item_col: str = "description", keep: Sequence[str] = ()
) -> DataFrame:
    """Select the ``keep`` columns, ``invoice_no`` and ``item``, and drop rows with nulls. Duplicates are kept."""
    lines = clean_df.select(*keep, "invoice_no", col(item_col).alias("item"))
    for col_name in lines.columns:
        lines = lines.filter(col(col_name).isNotNull())
    return lines


def basket_items(
    clean_df: DataFrame,
    item_col: str = "description",
    then: Transform = lambda items: items,
) -> DataFrame:
    """Return the distinct items of each invoice, by exact match. Invoices that fit in a task share one partition each.

    ``then`` is an additional per-invoice transform, such as ``basket_arrays``, that runs in the same bounded-size
    tasks. Applying it to the result instead would reshuffle all invoices whenever one is too large for a task.
    """
    return apply_per_key(
        select_basket_lines(clean_df, item_col),
        ["invoice_no"],
        lambda lines: then(lines.distinct()),
    )


def basket_arrays(items: DataFrame) -> DataFrame:
    """Return one row per invoice with a sorted ``items`` array. For display only; mining uses the long format."""
    return items.groupBy("invoice_no").agg(
        sort_array(collect_list("item")).alias("items")
    )


def incidence_matrix(items: DataFrame) -> DataFrame:
    """Return the nonzero entries of the invoice-by-item matrix, with items indexed from 0 in code point order."""
    items = materialize(items)
    vocabulary = with_row_index(
        items.groupBy("item").count(), "item_index", order=["item"]
    )
    return lookup(items, vocabulary, ["item"], facts_per_key="count").select(
        "invoice_no", "item_index", "item"
    )
