"""Column expressions for itemsets, which are stored as arrays sorted by code point."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    call_function,
    concat,
    getbit,
    left,
    length,
    lit,
    size,
    transform,
    when,
)

TABLE_SEPARATOR = " | "
REPORT_SEPARATOR = ", "
ELLIPSIS = "..."


def format_itemset(items: Column | str, separator: str = TABLE_SEPARATOR) -> Column:
    """Join the items into a single delimited string."""
    return array_join(items, separator)


def itemset_label(text: Column, width: int = 20) -> Column:
    """Format a chart label as the first ``width`` characters, always followed by an ellipsis."""
    return concat(left(text, lit(width)), lit(ELLIPSIS))


def rule_side_label(text: Column, width: int = 30) -> Column:
    """Format a report cell, truncating and adding an ellipsis only if it exceeds ``width`` characters."""
    return when(length(text) > width, itemset_label(text, width)).otherwise(text)


def full_mask(items: Column | str) -> Column:
    """Return the bitmask that selects every item. All smaller masks select proper subsets."""
    return _bit_mask(size(items)) - 1


def single_item_masks(items: Column | str) -> Column:
    """Return an array with one single-bit mask per item."""
    return transform(items, lambda _, index: _bit_mask(index))


def select_by_mask(items: Column | str, mask: Column) -> Column:
    """Return the items whose bit is set in ``mask``, preserving their order."""
    return F.filter(items, lambda _, index: getbit(mask, index) == 1)


def _bit_mask(index: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("bigint"), index)
