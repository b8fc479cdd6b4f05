"""Estimates from mergeable sketches, which shuffle a few kilobytes per group instead of every distinct value."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lead,
    lit,
    percentile_approx,
    posexplode,
    sequence,
    when,
    xxhash64,
)

from tillwise.operators.customers import LABEL_WINDOW_DAYS, RFM_COLUMNS
from tillwise.scratch import materialize

# HyperLogLog precision: 2^13 registers give a standard error of 1.1%, 2^14 of 0.8%.
PRODUCT_HLL_PRECISION = 13
DAILY_HLL_PRECISION = 14

PERCENTILES = (1, 20, 40, 50, 60, 80, 99)


def estimate_product_reach(clean_lines: DataFrame) -> DataFrame:
    """Return the exact line count and approximate distinct invoice and customer counts for each stock code.

    These HLL sketches use only a few bytes for each of the many rare products, whereas ``approx_count_distinct``
    would allocate a full-size buffer for each.
    """

    def estimate_distinct(column: Column) -> Column:
        return hll_sketch_estimate(hll_sketch_agg(column, PRODUCT_HLL_PRECISION))

    # Hash the invoice number because the sketch ignores empty strings.
    invoice_hash = when(col("invoice_no").isNotNull(), xxhash64("invoice_no"))
    return (
        clean_lines.filter(col("stock_code").isNotNull())
        .groupBy("stock_code")
        .agg(
            count("*").alias("n_lines"),
            estimate_distinct(invoice_hash).alias("approx_invoices"),
            estimate_distinct(col("customer_id")).alias("approx_customers"),
        )
    )


def estimate_active_customers(
    clean_lines: DataFrame, window_days: int = LABEL_WINDOW_DAYS
) -> DataFrame:
    """Return each calendar day's exact line count and approximate trailing-window and cumulative distinct buyers."""
    # Aggregate to one row per day with sales; later steps read only these sketches.
    daily_sketches = materialize(
        clean_lines.groupBy(col("invoice_ts").cast("date").alias("day")).agg(
            count("*").alias("n_lines"),
            hll_sketch_agg("customer_id", DAILY_HLL_PRECISION).alias("buyers"),
        )
    )
    day = col("day")
    day_window = Window.orderBy("day")
    active_counts = (
        daily_sketches.select(
            explode(sequence(day, date_add(day, window_days - 1))).alias("sale_date"),
            "buyers",
        )
        .groupBy("sale_date")
        .agg(hll_sketch_estimate(hll_union_agg("buyers")).alias("approx_active"))
    )
    calendar = daily_sketches.select(
        "day",
        "n_lines",
        hll_sketch_estimate(hll_union_agg("buyers").over(day_window)).alias(
            "approx_known"
        ),
        coalesce(date_sub(lead(day).over(day_window), 1), day).alias("last_quiet_day"),
    ).withColumn("sale_date", explode(sequence(day, "last_quiet_day")))
    return calendar.join(active_counts, "sale_date", "left").select(
        "sale_date",
        when(col("sale_date") == day, col("n_lines")).otherwise(0).alias("n_lines"),
        coalesce("approx_active", lit(0)).alias("approx_active"),
        "approx_known",
    )


def estimate_feature_quantiles(
    customers: DataFrame,
    features: Sequence[str] = RFM_COLUMNS,
    percentiles: Sequence[int] = PERCENTILES,
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate each feature's percentiles as observed values, with relative rank error at most 1 / ``accuracy``."""
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles = customers.agg(
        *(
            percentile_approx(col(name).cast("double"), probabilities, accuracy).alias(
                name
            )
            for name in features
        )
    )
    exploded = quantiles.unpivot([], list(features), "feature", "cuts").select(
        "feature", posexplode("cuts")
    )
    return exploded.select(
        "feature",
        lit(list(percentiles))[col("pos")].alias("percentile"),
        col("col").alias("cut_point"),
    )
