"""Point-in-time customer snapshots, all computed in a single pass over the invoice lines."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lead,
    lit,
    sequence,
    sort_array,
)

from tillwise.functions.numbers import to_report_amount
from tillwise.functions.times import from_month_index, to_month_index
from tillwise.operators.customers import (
    LINE_COUNT_COLUMNS,
    RFM_COLUMNS,
    line_count_exprs,
    with_daypart_ratios,
    with_rfm,
)
from tillwise.scratch import materialize
from tillwise.sources.tables import create_literal_df


def build_customer_snapshots(
    clean_lines: DataFrame, period: Column, quiet_periods: bool = False
) -> DataFrame:
    """Compute each customer's features as of the end of every period since their first purchase.

    ``period`` must index calendar periods with consecutive integers. A snapshot covers the lines up to and including
    its period, and measures recency from their latest timestamp. ``buys_next`` indicates whether the customer has
    a line in the following period. Periods with no sales get a snapshot only if ``quiet_periods`` is set.
    """
    totals = materialize(_compute_running_totals(clean_lines, period))
    # Safe to collect: there is one row per period with sales, regardless of the number of lines.
    latest_by_period = dict(
        sorted(totals.groupBy("period").agg(F.max("last_purchase_ts")).collect())
    )
    if quiet_periods and latest_by_period:
        all_periods = range(min(latest_by_period), max(latest_by_period) + 1)
        latest_by_period = dict(
            zip(
                all_periods,
                accumulate(
                    map(latest_by_period.get, all_periods),
                    lambda prev_ts, ts: ts or prev_ts,
                ),
            )
        )
    calendar = create_literal_df(
        clean_lines.sparkSession,
        list(latest_by_period.items()),
        "period int, latest_ts timestamp_ntz",
    )

    periods = calendar.agg(sort_array(collect_list("period"))).scalar()
    start_pos = array_position(periods, col("period"))
    end_pos = coalesce(
        array_position(periods, col("next_period")), lit(len(latest_by_period) + 1)
    )
    snapshot_period = explode(
        F.slice(periods, start_pos.cast("int"), (end_pos - start_pos).cast("int"))
    )
    snapshots = totals.withColumn("period", snapshot_period).join(
        broadcast(calendar), "period"
    )
    features = with_daypart_ratios(with_rfm(snapshots, col("latest_ts")))
    return features.withColumn(
        "buys_next", col("next_period").eqNullSafe(col("period") + 1)
    )


def monthly_rfm(clean_lines: DataFrame) -> DataFrame:
    """Compute recency, frequency and monetary value as of the end of each calendar month with sales."""
    snapshots = build_customer_snapshots(clean_lines, to_month_index(col("invoice_ts")))
    return snapshots.select(
        from_month_index(col("period")).alias("month"), "customer_id", *RFM_COLUMNS
    )


def compute_cohort_repurchase(clean_lines: DataFrame) -> DataFrame:
    """Compute monthly buyer counts, repurchase rates and spend for each cohort, defined by month of first purchase."""
    activity = clean_lines.groupBy(
        "customer_id", to_month_index(col("invoice_ts")).alias("month")
    ).agg(F.sum("total_amount").alias("amount"))
    cohort_totals = materialize(
        activity.withColumn(
            "cohort", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy("cohort", "month")
        .agg(count("*").alias("n_buyers"), F.sum("amount").alias("amount"))
    )
    last_month = lit(cohort_totals.agg(F.max("month")).first()[0]).cast("int")
    month_spine = cohort_totals.filter(col("cohort") == col("month")).select(
        "cohort",
        col("n_buyers").alias("cohort_size"),
        explode(sequence("cohort", last_month)).alias("month"),
    )
    return (
        month_spine.join(cohort_totals, ["cohort", "month"], "left")
        .fillna(0, ["n_buyers"])
        .select(
            from_month_index(col("cohort")).alias("cohort_month"),
            (col("month") - col("cohort")).alias("months_since"),
            "cohort_size",
            "n_buyers",
            (col("n_buyers") / col("cohort_size")).alias("repurchase_rate"),
            to_report_amount(col("amount")).alias("amount"),
        )
    )


def _compute_running_totals(clean_lines: DataFrame, period: Column) -> DataFrame:
    """Compute running totals per customer and purchase period. Window partitions have at most one row per period."""
    sum_columns = ("spend", *LINE_COUNT_COLUMNS)
    invoices = clean_lines.groupBy(
        "customer_id", "invoice_no", period.cast("int").alias("period")
    ).agg(
        F.max("invoice_ts").alias("last_purchase_ts"),
        F.sum("total_amount").alias("spend"),
        *line_count_exprs(),
    )
    first_period = F.min("period").over(Window.partitionBy("customer_id", "invoice_no"))
    period_totals = (
        invoices.withColumn(
            "is_new", col("invoice_no").isNotNull() & (col("period") == first_period)
        )
        .groupBy("customer_id", "period")
        .agg(
            F.max("last_purchase_ts").alias("last_purchase_ts"),
            count_if("is_new").alias("frequency"),
            *(F.sum(name).alias(name) for name in sum_columns),
        )
    )
    customer_window = Window.partitionBy("customer_id").orderBy("period")
    running_totals = {
        name: F.sum(name).over(customer_window) for name in ("frequency", *sum_columns)
    }
    return period_totals.withColumns(
        {**running_totals, "next_period": lead("period").over(customer_window)}
    )
