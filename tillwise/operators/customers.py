"""Customer-level features (recency, frequency, monetary value, time of day) and the repurchase label.

All are derived from a single aggregation by customer. Spark counts distinct invoices by first grouping on customer
and invoice, so even a heavily skewed customer reaches the final stage as a few partial aggregates.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    greatest,
    lit,
    when,
)

from tillwise.functions.numbers import floor_div
from tillwise.functions.times import (
    MORNING_HOURS,
    NIGHT_HOURS,
    is_in_hour_range,
    shift_days,
    timestamp_ntz_literal,
    elapsed_days,
)
from tillwise.operators.ranking import with_prefix_sum
from tillwise.scratch import materialize

RFM_COLUMNS = ("recency", "frequency", "monetary")
FEATURE_COLUMNS = (*RFM_COLUMNS, "morning_ratio", "night_ratio")
LINE_COUNT_COLUMNS = ("morning_lines", "night_lines", "total_lines")

LABEL_WINDOW_DAYS = 30


def get_max_timestamp(df: DataFrame, column: str = "invoice_ts") -> datetime | None:
    """Return the maximum timestamp in ``column``, used as the reference time for recency and labels."""
    return df.agg(F.max(column)).first()[0]


def label_cutoff(latest: Column, window_days: int = LABEL_WINDOW_DAYS) -> Column:
    """Return the start of the label window, in which a purchase counts as a repurchase."""
    return shift_days(latest, -window_days)


def recency(latest: Column) -> Column:
    """Return the number of whole days from the last purchase to one day after ``latest`` (at least 1)."""
    return elapsed_days(col("last_purchase_ts"), latest) + 1


def purchase_agg_exprs() -> list[Column]:
    """Return the aggregate expressions for recency, frequency and monetary. ``spend`` stays an exact decimal."""
    return [
        F.max("invoice_ts").alias("last_purchase_ts"),
        count_distinct("invoice_no").alias("frequency"),
        F.sum("total_amount").alias("spend"),
    ]


def line_count_exprs(
    morning_hours: tuple[int, int] = MORNING_HOURS,
    night_hours: tuple[int, int] = NIGHT_HOURS,
) -> list[Column]:
    """Return the aggregate expressions for the daypart ratios. They count lines, not invoices."""
    invoice_ts = col("invoice_ts")
    return [
        count_if(is_in_hour_range(invoice_ts, morning_hours)).alias("morning_lines"),
        count_if(is_in_hour_range(invoice_ts, night_hours)).alias("night_lines"),
        count(invoice_ts).alias("total_lines"),
    ]


def aggregate_customer_totals(clean_df: DataFrame) -> DataFrame:
    """Compute the per-customer aggregates from which all ``FEATURE_COLUMNS`` are derived."""
    return clean_df.groupBy("customer_id").agg(
        *purchase_agg_exprs(), *line_count_exprs()
    )


def with_daypart_ratios(line_counts: DataFrame) -> DataFrame:
    """Add the fractions of lines purchased in the morning and at night."""
    denominator = greatest("total_lines", lit(1))
    return line_counts.withColumns(
        {
            "morning_ratio": col("morning_lines") / denominator,
            "night_ratio": col("night_lines") / denominator,
        }
    )


def with_rfm(totals: DataFrame, latest: Column) -> DataFrame:
    """Add ``recency`` as of ``latest``, and ``monetary``."""
    return totals.withColumns(
        {"recency": recency(latest), "monetary": col("spend").cast("double")}
    )


def with_features(totals: DataFrame) -> DataFrame:
    """Add all ``FEATURE_COLUMNS`` to the customer totals, as of the latest purchase in ``totals``."""
    totals, latest = _with_max_timestamp(totals)
    return with_daypart_ratios(with_rfm(totals, latest))


def compute_customer_rfm(
    clean_df: DataFrame, window_days: int = LABEL_WINDOW_DAYS
) -> DataFrame:
    """Compute ``RFM_COLUMNS``, ``last_purchase_ts``, exact ``spend`` and the repurchase ``label`` per customer."""
    totals, latest = _with_max_timestamp(
        clean_df.groupBy("customer_id").agg(*purchase_agg_exprs())
    )
    return _with_label(with_rfm(totals, latest), latest, window_days)


def compute_customer_dayparts(
    clean_df: DataFrame,
    morning_hours: tuple[int, int] = MORNING_HOURS,
    night_hours: tuple[int, int] = NIGHT_HOURS,
) -> DataFrame:
    """Compute morning, night and total line counts and the two daypart ratios per customer."""
    return with_daypart_ratios(
        clean_df.groupBy("customer_id").agg(
            *line_count_exprs(morning_hours, night_hours)
        )
    )


def customer_features(
    clean_df: DataFrame, totals: DataFrame | None = None
) -> DataFrame:
    """Compute ``FEATURE_COLUMNS`` per customer. Pass ``totals`` from ``aggregate_customer_totals`` to avoid a scan."""
    return with_features(
        aggregate_customer_totals(clean_df) if totals is None else totals
    ).select("customer_id", *FEATURE_COLUMNS)


def compute_repurchase_labels(
    clean_df: DataFrame, window_days: int = LABEL_WINDOW_DAYS
) -> DataFrame:
    """Set ``label`` to 1 for customers whose last purchase is at or after the cutoff, even if it is their first."""
    last_purchases, latest = _with_max_timestamp(
        clean_df.groupBy("customer_id").agg(
            F.max("invoice_ts").alias("last_purchase_ts")
        )
    )
    return _with_label(last_purchases, latest, window_days)


def build_labelled_customers(
    clean_df: DataFrame, window_days: int = LABEL_WINDOW_DAYS
) -> DataFrame:
    """Compute customer totals, features and the label from the full history.

    Recency and the label are derived from the same last purchase, so this table has target leakage: a model fitted
    on it is descriptive, not predictive. Use ``labelled_history`` for forecasting.
    """
    totals, latest = _with_max_timestamp(aggregate_customer_totals(clean_df))
    return _with_label(
        with_daypart_ratios(with_rfm(totals, latest)), latest, window_days
    )


def labelled_history(
    clean_df: DataFrame,
    window_days: int = LABEL_WINDOW_DAYS,
    latest: datetime | None = None,
) -> DataFrame:
    """Compute totals and features from the lines before the cutoff, and the label from those at or after it.

    If the maximum timestamp of the clean lines is already known, pass it as ``latest`` to avoid a scan.
    """
    is_before_cutoff = col("invoice_ts") < label_cutoff(
        timestamp_ntz_literal(latest or get_max_timestamp(clean_df)), window_days
    )
    pre_cutoff_cols = [
        when(is_before_cutoff, col(name)).alias(name)
        for name in ("invoice_ts", "invoice_no", "total_amount")
    ]
    totals = (
        clean_df.select(
            "customer_id",
            *pre_cutoff_cols,
            (~is_before_cutoff).cast("int").alias("label")
        )
        .groupBy("customer_id")
        .agg(*purchase_agg_exprs(), *line_count_exprs(), F.max("label").alias("label"))
    )
    return with_features(totals.filter(col("total_lines") > 0))


def compute_rfm_scores(customers: DataFrame, n_quantiles: int = 5) -> DataFrame:
    """Score customers from 1 to ``n_quantiles`` on each RFM metric, by the fraction of customers ranked strictly lower.

    Only distinct values are ranked, and only the lower bound of each quantile is collected to the driver. Customers
    are then scored against these thresholds, which avoids the skew of shuffling many tied customers to one task.
    """
    metrics = {
        "r_score": -col("recency"),
        "f_score": col("frequency"),
        "m_score": col("spend"),
    }
    metrics_df = customers.withColumns(
        {name: metric.cast("decimal(38,4)") for name, metric in metrics.items()}
    )
    value_counts = (
        metrics_df.unpivot([], list(metrics), "score", "merit")
        .groupBy("score", "merit")
        .count()
    )
    ranked_df = with_prefix_sum(
        value_counts, col("count"), "n_worse", order=["merit"], by=["score"]
    )
    quantile = floor_div(col("n_worse") * n_quantiles, max(customers.count(), 1)) + 1
    thresholds = (
        ranked_df.groupBy("score", quantile.alias("grade"))
        .agg(F.min("merit").alias("merit"))
        .collect()
    )

    def score_expr(name: str) -> Column:
        eligible_scores = [
            when(col(name) >= row.merit, row.grade)
            for row in thresholds
            if row.score == name
        ]
        return array_max(array(lit(1), *eligible_scores)).alias(name)

    return metrics_df.select("customer_id", *map(score_expr, metrics)).withColumn(
        "rfm_code", concat_ws("", *metrics)
    )


def _with_max_timestamp(totals: DataFrame) -> tuple[DataFrame, Column]:
    """Materialize ``totals`` and return it with its latest purchase time, so the lines are scanned only once."""
    totals = materialize(totals)
    return totals, timestamp_ntz_literal(get_max_timestamp(totals, "last_purchase_ts"))


def _with_label(totals: DataFrame, latest: Column, window_days: int) -> DataFrame:
    return totals.withColumn(
        "label",
        (col("last_purchase_ts") >= label_cutoff(latest, window_days)).cast("int"),
    )
