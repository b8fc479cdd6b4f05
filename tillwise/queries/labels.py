"""Queries for repurchase labels, training datasets and baseline models."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import customers, metrics, repurchase, sampling
from tillwise.operators.customers import (
    FEATURE_COLUMNS,
    build_labelled_customers,
    labelled_history,
)
from tillwise.operators.segments import with_segment_flags
from tillwise.queries import _sql as sql
from tillwise.queries._inputs import assign_predefined_segments, history


def repurchase_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each customer by whether they made a purchase in the last 30 days."""
    return customers.compute_repurchase_labels(history(spark, data_dir))


REPURCHASE_LABELS_SQL = f"WITH {sql.CUSTOMERS_CTE} SELECT customer_id, last_purchase_ts, label FROM customers"


def repurchase_model_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build full-history features, segment flags and labels in one aggregation, avoiding a three-way join."""
    segments_df = assign_predefined_segments(
        spark, data_dir, build_labelled_customers(history(spark, data_dir))
    )
    return with_segment_flags(segments_df).select(
        "customer_id", *repurchase.MODEL_FEATURES, "label"
    )


REPURCHASE_MODEL_TABLE_SQL = f"""
WITH {sql.SEGMENTS_CTE}
SELECT customer_id, recency, frequency, monetary, morning_ratio, night_ratio,
    (segment = 'high_value_active')::INT AS is_high_value_active,
    (segment = 'high_churn_risk')::INT AS is_high_churn_risk, label
FROM segments
"""


def history_model_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build leakage-free model input, with labels from the last 30 days and features from before that window."""
    return labelled_history(history(spark, data_dir)).select(
        "customer_id", *FEATURE_COLUMNS, "label"
    )


HISTORY_MODEL_TABLE_SQL = f"""
WITH {sql.CLEAN_CTE}, {sql.LABELLED_HISTORY_CTE}
SELECT customer_id, recency, frequency, monetary, morning_ratio, night_ratio, label FROM labelled_history
"""


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a deterministic 80/20 customer split, exactly stratified by label, with five training folds."""
    return sampling.stratified_split(
        repurchase_labels(spark, data_dir).select("customer_id", "label")
    )


def baseline_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix and F1 of a naive baseline that predicts last month's buyers will repurchase."""
    return metrics.confusion_matrix(
        repurchase.predict_naive_baseline(history(spark, data_dir))
    )


BASELINE_CONFUSION_MATRIX_SQL = f"""
WITH {sql.CLEAN_CTE}, {sql.LABELLED_HISTORY_CTE}, forecast AS (
    SELECT label, (last_purchase_ts >= {sql.CUTOFF_SUBQUERY} - INTERVAL 30 DAY)::INT AS prediction FROM labelled_history)
SELECT cell.label, cell.prediction, count(f.label) AS n_customers,
    (SELECT coalesce(2 * sum(label * prediction) / nullif(sum(label + prediction), 0), 0) FROM forecast) AS f1
FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) cell(label, prediction)
LEFT JOIN forecast f ON f.label = cell.label AND f.prediction = cell.prediction
GROUP BY cell.label, cell.prediction
"""


def recency_threshold_scoreboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each recency threshold as a repurchase classifier and flag the one with the highest F1."""
    return metrics.evaluate_recency_thresholds(history_model_table(spark, data_dir))


RECENCY_THRESHOLD_SCOREBOARD_SQL = f"""
WITH {sql.CLEAN_CTE}, {sql.LABELLED_HISTORY_CTE}, scored AS (
    SELECT threshold,
        count(*) FILTER (recency <= threshold AND label = 1) AS tp,
        count(*) FILTER (recency <= threshold AND label = 0) AS fp,
        count(*) FILTER (recency > threshold AND label = 1) AS fn,
        count(*) FILTER (recency > threshold AND label = 0) AS tn,
        2 * tp / (2 * tp + fp + fn) AS f1
    FROM (SELECT DISTINCT recency AS threshold FROM labelled_history), labelled_history GROUP BY threshold)
SELECT *, row_number() OVER (ORDER BY f1 DESC, threshold) = 1 AS is_best FROM scored
"""


def label_leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for label leakage by computing each feature's AUC with and without data from the label window."""
    return repurchase.audit_label_leakage(history(spark, data_dir))


LABEL_LEAKAGE_AUDIT_SQL = f"WITH {sql.CUSTOMERS_CTE}, {sql.LABELLED_HISTORY_CTE}" + " UNION ALL ".join(
    f"""
    SELECT '{setup}' AS setup, '{feature}' AS feature, avg((sign(p.{feature} - n.{feature}) + 1) / 2) AS auc
    FROM {table} p, {table} n WHERE p.label = 1 AND n.label = 0"""
    for setup, table in (("full", "customers"), ("history", "labelled_history"))
    for feature in FEATURE_COLUMNS
)
