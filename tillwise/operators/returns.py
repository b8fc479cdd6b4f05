"""Match returns to the sales they reverse in first-in, first-out (FIFO) order.

Each returned unit cancels the earliest uncancelled unit of the same product that the customer had already bought.
Units are not tracked individually. The unmatched quantity is the running maximum shortfall of cumulative sales against
cumulative returns, and the remaining returned units cancel the earliest units sold. Running totals are therefore
sufficient, however large the quantities are.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    when,
)

from tillwise.functions.numbers import to_report_amount
from tillwise.operators.cleaning import drop_anonymous, parse_invoice_time
from tillwise.operators.dealing import apply_per_key
from tillwise.operators.joins import flag_possible_matches, lookup
from tillwise.operators.ranking import with_prefix_sums
from tillwise.scratch import materialize_as_parquet

MATCH_KEY = ["customer_id", "stock_code"]


def filter_sales_and_returns(lines: DataFrame) -> DataFrame:
    """Keep raw lines that pass the cleaning rules, plus those that fail only because of a negative quantity."""
    return parse_invoice_time(
        drop_anonymous(lines).filter((col("quantity") != 0) & (col("unit_price") > 0))
    )


def match_returns(movements_df: DataFrame) -> DataFrame:
    """Add ``open_units``, the unmatched quantity of each sale or return.

    Sales with the same timestamp are cancelled in ascending price order. Lines with a null stock code never match.
    Only lines whose (customer, product) key may have a return are shuffled.
    """
    return_keys_df = movements_df.filter(col("quantity") < 0).select(*MATCH_KEY)
    flagged_df = flag_possible_matches(
        movements_df, return_keys_df, "_may_have_returns"
    )
    may_match = (
        col("_may_have_returns")
        & col("customer_id").isNotNull()
        & col("stock_code").isNotNull()
    )
    _, units, _ = _movement_exprs()
    unaffected_df = _with_open_units(
        flagged_df.filter(~may_match), movements_df.columns, units
    )
    affected_df = materialize_as_parquet(
        flagged_df.filter(may_match).select(*movements_df.columns)
    )
    return unaffected_df.union(
        materialize_as_parquet(
            apply_per_key(affected_df, MATCH_KEY, _match_in_windows, _match_in_ranges)
        )
    )


def compute_net_spend(matched_df: DataFrame) -> DataFrame:
    """Compute each customer's gross and net spend, and their matched and unmatched returned units."""
    quantity = col("quantity").cast("bigint")
    open_units = col("open_units")
    price = col("unit_price")
    return matched_df.groupBy("customer_id").agg(
        to_report_amount(F.sum(when(quantity > 0, quantity * price))).alias("monetary"),
        to_report_amount(F.sum(when(quantity > 0, open_units * price))).alias(
            "net_monetary"
        ),
        F.sum(when(quantity < 0, -quantity - open_units).otherwise(0)).alias(
            "matched_units"
        ),
        F.sum(when(quantity < 0, open_units).otherwise(0)).alias("unmatched_units"),
    )


def _match_in_windows(lines: DataFrame) -> DataFrame:
    """Match returns using window functions and a single sort. Each key's rows must fit in one task."""
    quantity, units, is_return = _movement_exprs()
    window = Window.partitionBy(*MATCH_KEY).orderBy(*_get_match_sort_columns(lines))
    running_window, preceding_window, full_window = (
        window.rowsBetween(Window.unboundedPreceding, end)
        for end in (0, -1, Window.unboundedFollowing)
    )
    totals = {
        "sold": F.sum(greatest(quantity, lit(0))).over(running_window),
        "shortfall": -F.sum(quantity).over(running_window),
    }
    history_df = lines.withColumn("is_return", is_return).withColumns(totals)

    max_shortfall = F.max(greatest("shortfall", lit(0)))
    cancelled = F.sum(when(is_return, units).otherwise(0)).over(
        full_window
    ) - max_shortfall.over(full_window)
    prior_unmatched = coalesce(max_shortfall.over(preceding_window), lit(0))
    unmatched = when(is_return, col("shortfall") - prior_unmatched).otherwise(
        col("sold") - cancelled
    )
    return _with_open_units(history_df, lines.columns, unmatched)


def _match_in_ranges(lines: DataFrame) -> DataFrame:
    """Match returns for keys of any size by range-partitioning each key's rows across tasks."""
    quantity, units, is_return = _movement_exprs()
    indexed_df = materialize_as_parquet(
        lines.withColumns(
            {"is_return": is_return, "copy": monotonically_increasing_id()}
        )
    )
    weights = {"sold_before": greatest(quantity, lit(0)), "held_before": quantity}
    history_df = materialize_as_parquet(
        with_prefix_sums(
            indexed_df, weights, [*_get_match_sort_columns(lines), "copy"], MATCH_KEY
        )
    )

    shortfall = -col("held_before") - quantity
    cancelled = F.sum(when(is_return, units).otherwise(0)) - greatest(
        F.max(shortfall), lit(0)
    )
    sales_df = lookup(
        history_df.filter(~is_return),
        history_df.groupBy(*MATCH_KEY).agg(cancelled.alias("cancelled")),
        MATCH_KEY,
    )
    sales_df = _with_open_units(
        sales_df, lines.columns, col("sold_before") + units - col("cancelled")
    )

    # Aggregate to one row per timestamp with a shortfall, so the time span bounds the size of each key's window.
    ts_key = [*MATCH_KEY, "invoice_ts"]
    preceding_window = (
        Window.partitionBy(*MATCH_KEY)
        .orderBy("invoice_ts")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    shortfalls_df = (
        history_df.filter(is_return & (shortfall > 0))
        .groupBy(*ts_key)
        .agg(F.max(shortfall).alias("deepest"))
    )
    prior_unmatched_df = shortfalls_df.select(
        *ts_key, F.max("deepest").over(preceding_window).alias("written_off")
    )
    returns_df = lookup(
        history_df.filter(is_return), prior_unmatched_df, ts_key, "left"
    )
    return sales_df.union(
        _with_open_units(
            returns_df, lines.columns, shortfall - coalesce("written_off", lit(0))
        )
    )


def _movement_exprs() -> tuple[Column, Column, Column]:
    """Return expressions for a line's signed quantity, absolute quantity and return flag."""
    quantity = col("quantity").cast("bigint")
    return quantity, F.abs(quantity), quantity < 0


def _get_match_sort_columns(lines: DataFrame) -> list[str]:
    return list(
        dict.fromkeys(
            ["invoice_ts", "is_return", "unit_price", *lines.drop(*MATCH_KEY).columns]
        )
    )


def _with_open_units(
    lines: DataFrame, columns: list[str], unmatched: Column
) -> DataFrame:
    _, units, _ = _movement_exprs()
    return lines.select(
        *columns, least(greatest(unmatched, lit(0)), units).alias("open_units")
    )
