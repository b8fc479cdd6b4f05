"""Evaluation metrics for repurchase predictions. Label 1 (repurchase) is always the positive class."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    desc,
    inline,
    lit,
    row_number,
    struct,
    try_divide,
)

from tillwise.functions.numbers import floor_div, ratio_or_zero
from tillwise.operators.ranking import with_row_index, with_prefix_sum
from tillwise.scratch import materialize

# Maps each confusion matrix cell to its (label, prediction) pair.
CONFUSION_CELLS = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}


def f1(tp: Column, fp: Column, fn: Column) -> Column:
    """Return the F1 score of the positive class, or 0 if it is undefined."""
    return ratio_or_zero(2 * tp, 2 * tp + fp + fn)


def confusion_agg_exprs(prediction_col: str = "prediction") -> list[Column]:
    """Return the aggregate expressions ``tp``, ``fp``, ``fn``, ``tn`` and ``f1`` for a prediction column."""
    counts = {
        name: count_if((col("label") == label) & (col(prediction_col) == predicted))
        for name, (label, predicted) in CONFUSION_CELLS.items()
    }
    metrics = {**counts, "f1": f1(counts["tp"], counts["fp"], counts["fn"])}
    return [metric.alias(name) for name, metric in metrics.items()]


def compute_confusion_matrix(predictions_df: DataFrame) -> DataFrame:
    """Return a single row with the metrics from ``confusion_agg_exprs``."""
    return predictions_df.agg(*confusion_agg_exprs())


def confusion_matrix(predictions_df: DataFrame) -> DataFrame:
    """Return one row per confusion matrix cell, including zero counts, each with the overall ``f1``."""
    cells = [
        struct(
            lit(label).alias("label"),
            lit(prediction).alias("prediction"),
            col(name).alias("n_customers"),
        )
        for name, (label, prediction) in sorted(
            CONFUSION_CELLS.items(), key=lambda cell: cell[1]
        )
    ]
    return compute_confusion_matrix(predictions_df).select(inline(array(*cells)), "f1")


def compute_roc_auc(
    scored_df: DataFrame, score_cols: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the exact ROC ``auc``, or null if either class is missing.

    This is the fraction of positive-negative pairs in which the positive ranks higher, with ties counting as half.
    Rows are ordered by ``score_cols``. Only distinct scores are sorted, so a frequent score adds just one row.
    """
    counts_df = scored_df.groupBy(*by, *score_cols).agg(
        count_if(col("label") == 1).alias("positives"),
        count_if(col("label") == 0).alias("negatives"),
    )
    ranked_df = with_prefix_sum(
        counts_df, col("negatives"), "negatives_below", score_cols, by
    )
    u_statistic = F.sum(
        col("positives") * (col("negatives_below") + col("negatives") / 2)
    )
    n_pairs = F.sum("positives").cast("double") * F.sum("negatives")
    return ranked_df.groupBy(*by).agg(try_divide(u_statistic, n_pairs).alias("auc"))


def build_gains_table(scored_df: DataFrame, n_bands: int = 10) -> DataFrame:
    """Split customers into equal-sized bands by descending ``probability`` and compare predicted and actual rates.

    ``cumulative_gain`` is the fraction of all repurchasers captured by this band and the preceding ones.
    """
    scored_df = materialize(
        scored_df.select(
            "customer_id", "label", "probability", (-col("probability")).alias("doubt")
        )
    )
    ranked_df = with_row_index(scored_df, "place", order=["doubt", "customer_id"])
    band = (floor_div(col("place") * n_bands, max(scored_df.count(), 1)) + 1).cast(
        "int"
    )
    bands_df = ranked_df.groupBy(band.alias("band")).agg(
        count("*").alias("n_customers"),
        F.sum("label").alias("n_repurchased"),
        avg("probability").alias("mean_probability"),
        avg("label").alias("repurchase_rate"),
    )
    running_window = Window.orderBy("band")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    gain = try_divide(
        F.sum("n_repurchased").over(running_window),
        F.sum("n_repurchased").over(full_window),
    )
    return bands_df.withColumn("cumulative_gain", gain)


def evaluate_recency_thresholds(labelled_df: DataFrame) -> DataFrame:
    """Evaluate the rule ``recency <= threshold`` at every observed recency and flag the threshold with the best F1."""
    # This aggregation leaves at most one row per day of history, regardless of the number of customers.
    counts_df = labelled_df.groupBy(col("recency").alias("threshold")).agg(
        count_if(col("label") == 1).alias("positives"),
        count_if(col("label") == 0).alias("negatives"),
    )
    running_window = Window.orderBy("threshold")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    tp = F.sum("positives").over(running_window)
    fp = F.sum("negatives").over(running_window)
    metrics_df = counts_df.select(
        "threshold",
        tp.alias("tp"),
        fp.alias("fp"),
        (F.sum("positives").over(full_window) - tp).alias("fn"),
        (F.sum("negatives").over(full_window) - fp).alias("tn"),
    ).withColumn("f1", f1(col("tp"), col("fp"), col("fn")))
    return metrics_df.withColumn(
        "is_best", row_number().over(Window.orderBy(desc("f1"), "threshold")) == 1
    )
