"""Training data and validation for the repurchase model: naive baseline, label leakage audit and backtesting."""

from datetime import datetime, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct, when

from tillwise.functions.times import shift_days, timestamp_ntz_literal
from tillwise.operators.classifiers import LOGISTIC_REGRESSION, fit_classifier, predict
from tillwise.operators.customers import (
    FEATURE_COLUMNS,
    LABEL_WINDOW_DAYS,
    label_cutoff,
    build_labelled_customers,
    labelled_history,
    get_max_timestamp,
)
from tillwise.operators.metrics import compute_roc_auc
from tillwise.operators.segments import SEGMENT_FLAG_COLUMNS, with_segment_flags
from tillwise.operators.snapshots import build_customer_snapshots
from tillwise.scratch import materialize
from tillwise.session import run_concurrently
from tillwise.sources.tables import create_literal_df

MODEL_FEATURES = (*FEATURE_COLUMNS, *SEGMENT_FLAG_COLUMNS)


def build_model_table(
    features_df: DataFrame, segments_df: DataFrame, labels_df: DataFrame
) -> DataFrame:
    """Join customer features, segments and labels into one table with ``MODEL_FEATURES``, the segment and ``label``."""
    joined_df = features_df.join(
        segments_df.select("customer_id", "cluster_id", "segment"), "customer_id"
    )
    return with_segment_flags(
        joined_df.join(
            labels_df.select("customer_id", "label").hint("merge"), "customer_id"
        )
    )


def predict_naive_baseline(
    clean_df: DataFrame, window_days: int = LABEL_WINDOW_DAYS
) -> DataFrame:
    """Predict that customers who purchased in the previous window will purchase again in the label window.

    Returns ``label`` and ``prediction`` for each customer with a purchase before the cutoff.
    """
    ts = col("invoice_ts")
    cutoff = label_cutoff(
        timestamp_ntz_literal(get_max_timestamp(clean_df)), window_days
    )
    customers_df = clean_df.groupBy("customer_id").agg(
        (F.max(ts) >= cutoff).cast("int").alias("label"),
        (F.max(when(ts < cutoff, ts)) >= shift_days(cutoff, -window_days))
        .cast("int")
        .alias("prediction"),
    )
    return customers_df.filter(col("prediction").isNotNull())


def audit_label_leakage(clean_df: DataFrame) -> DataFrame:
    """Compute each feature's univariate ROC AUC with the label window included (full) and excluded (history).

    An ``auc`` near 0 or 1 that appears only in the full setup indicates label leakage.
    """
    full_df = build_labelled_customers(clean_df)
    setups = {
        "full": full_df,
        "history": labelled_history(
            clean_df, latest=get_max_timestamp(full_df, "last_purchase_ts")
        ),
    }
    # Rank spend by an additional exact decimal column, because distinct large sums can round to the same double.
    feature_structs = [
        struct(
            lit(name).alias("feature"),
            col(name).cast("double").alias("value"),
            (col("spend") if name == "monetary" else lit(0))
            .cast("decimal(38,4)")
            .alias("exact_value"),
        )
        for name in FEATURE_COLUMNS
    ]
    unpivot_expr = inline(array(*feature_structs))
    long_dfs = [
        df.select(lit(setup).alias("setup"), "label", unpivot_expr)
        for setup, df in setups.items()
    ]
    auc_df = compute_roc_auc(
        reduce(DataFrame.unionByName, long_dfs),
        ["value", "exact_value"],
        ["setup", "feature"],
    )
    rows = [(setup, feature) for setup in setups for feature in FEATURE_COLUMNS]
    grid_df = create_literal_df(
        clean_df.sparkSession, rows, "setup string, feature string"
    )
    return grid_df.join(auc_df, ["setup", "feature"], "left")


def backtest(
    clean_df: DataFrame,
    n_periods: int = 6,
    window_days: int = LABEL_WINDOW_DAYS,
    model: str = LOGISTIC_REGRESSION,
) -> DataFrame:
    """Evaluate each of the last ``n_periods`` windows with a model trained on the preceding window.

    Periods are numbered backwards, so period 1 is the most recent.
    """
    spark = clean_df.sparkSession
    max_ts = get_max_timestamp(clean_df)
    starts = {
        period: max_ts and max_ts - timedelta(days=period * window_days)
        for period in range(n_periods + 2)
    }
    examples_df = materialize(_build_period_examples(clean_df, starts))
    count_rows = examples_df.groupBy("period").agg(count("*"), F.sum("label")).collect()
    counts = dict.fromkeys(starts, (0, 0)) | {
        period: (n_total, n_positive) for period, n_total, n_positive in count_rows
    }

    def has_both_classes(period: int) -> bool:
        n_total, n_positive = counts[period]
        return 0 < n_positive < n_total

    def compute_period_auc(period: int) -> float | None:
        if not (has_both_classes(period) and has_both_classes(period + 1)):
            return None
        fitted = fit_classifier(
            examples_df.filter(col("period") == period + 1), FEATURE_COLUMNS, model
        )
        return (
            compute_roc_auc(
                predict(fitted, examples_df.filter(col("period") == period)),
                ["probability"],
            )
            .first()
            .auc
        )

    periods = range(1, n_periods + 1)
    auc_scores = run_concurrently(
        spark, (partial(compute_period_auc, period) for period in periods)
    )
    return create_literal_df(
        spark,
        [
            (period, starts[period], *counts[period], auc)
            for period, auc in zip(periods, auc_scores)
        ],
        "period int, start_ts timestamp_ntz, n_customers bigint, n_repurchased bigint, auc double",
    )


def with_actual_purchase(
    forecast_df: DataFrame,
    later_lines_df: DataFrame,
    as_of: datetime | None,
    window_days: int = LABEL_WINDOW_DAYS,
) -> DataFrame:
    """Add ``bought``: 1 if the customer has a cleaned invoice line in the window after ``as_of``, otherwise 0."""
    ts = col("invoice_ts")
    start_ts = timestamp_ntz_literal(as_of)
    in_window_df = later_lines_df.filter(
        (ts > start_ts) & (ts <= shift_days(start_ts, window_days))
    )
    buyers_df = (
        in_window_df.select("customer_id").distinct().withColumn("bought", lit(1))
    )
    return forecast_df.join(buyers_df.hint("merge"), "customer_id", "left").fillna(
        0, ["bought"]
    )


def _build_period_examples(
    clean_df: DataFrame, starts: dict[int, datetime | None]
) -> DataFrame:
    """Build a labelled example for each existing customer in each period, starting at period 1.

    Features are computed as of the period start, and the label indicates a purchase during the period.
    """
    period_idx = sum(
        (col("invoice_ts") >= timestamp_ntz_literal(start)).cast("int")
        for start in starts.values()
    )
    snapshots_df = build_customer_snapshots(clean_df, period_idx, quiet_periods=True)
    # Snapshots are numbered chronologically; map each to the reverse-chronological number of the following period.
    examples_df = snapshots_df.withColumns(
        {"period": max(starts) - col("period"), "label": col("buys_next").cast("int")}
    )
    return examples_df.filter(col("period") >= 1).select(
        "period", "customer_id", *FEATURE_COLUMNS, "label"
    )
