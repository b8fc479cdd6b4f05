"""Queries that train, evaluate and apply repurchase models."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillwise.operators import classifiers, metrics, repurchase
from tillwise.operators.classifiers import (
    DECISION_TREE,
    LOGISTIC_REGRESSION,
    RANDOM_FOREST,
)
from tillwise.operators.cleaning import clean_lines
from tillwise.operators.customers import (
    FEATURE_COLUMNS,
    build_labelled_customers,
    labelled_history,
    get_max_timestamp,
)
from tillwise.operators.repurchase import MODEL_FEATURES
from tillwise.operators.sampling import stratified_split
from tillwise.plans import forecast
from tillwise.queries._inputs import history
from tillwise.queries.labels import history_model_table, repurchase_model_table
from tillwise.scratch import new_scratch_path
from tillwise.session import run_concurrently
from tillwise.sources.tables import read_table


def decision_tree_repurchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all customers with a decision tree fitted on leakage-free features from the 80% training split."""
    return _score_with_model(spark, data_dir, DECISION_TREE)


def random_forest_repurchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all customers with a 100-tree random forest fitted on leakage-free features from the 80% training split."""
    return _score_with_model(spark, data_dir, RANDOM_FOREST)


def logistic_repurchase_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logistic regression coefficient (effect on repurchase log-odds) of each leakage-free feature."""
    return classifiers.fit_logistic_coefficients(
        history_model_table(spark, data_dir), FEATURE_COLUMNS
    )


def model_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare decision tree, random forest and logistic regression by five-fold CV F1 on leakage-free features."""
    return classifiers.cross_validate(
        stratified_split(history_model_table(spark, data_dir)), FEATURE_COLUMNS
    )


def best_model_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the best cross-validated model on leakage-free features and return its holdout confusion matrix."""
    split_df = stratified_split(history_model_table(spark, data_dir))
    best_model = classifiers.select_best_model(
        classifiers.cross_validate(split_df, FEATURE_COLUMNS)
    )
    holdout_df = classifiers.fit_and_predict(
        split_df, FEATURE_COLUMNS, best_model
    ).filter("held_out")
    return metrics.confusion_matrix(holdout_df).select(
        lit(best_model).alias("model"), "*"
    )


def repurchase_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a holdout gains table by predicted probability decile, for calibration checks and campaign sizing."""
    return metrics.build_gains_table(
        _score_with_model(spark, data_dir, LOGISTIC_REGRESSION).filter("held_out")
    )


def feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the seven full-history features by Gini importance for the decision tree and the random forest."""
    train_df = stratified_split(repurchase_model_table(spark, data_dir)).filter(
        ~col("held_out")
    )

    def rank_features(model_name: str) -> DataFrame:
        model = classifiers.fit_classifier(train_df, MODEL_FEATURES, model_name)
        return classifiers.feature_importances(spark, model, MODEL_FEATURES).select(
            lit(model_name).alias("model"), "*"
        )

    tree_df, forest_df = run_concurrently(
        spark,
        [partial(rank_features, DECISION_TREE), partial(rank_features, RANDOM_FOREST)],
    )
    return tree_df.unionByName(forest_df)


def repurchase_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's next-30-day purchase probability with a saved model and add actuals from the feed."""
    output_dir = new_scratch_path(spark, "forecast")
    clean_df = history(spark, data_dir)
    customers_df = build_labelled_customers(clean_df)
    latest_ts = get_max_timestamp(customers_df, "last_purchase_ts")
    forecast.train_model(
        labelled_history(clean_df, latest=latest_ts), f"{output_dir}/model"
    )
    scores_df = forecast.score_customers(
        customers_df, f"{output_dir}/model", f"{output_dir}/scores"
    )
    return repurchase.with_actual_purchase(
        scores_df, clean_lines(read_table(spark, data_dir, "invoice_feed")), latest_ts
    )


def repurchase_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest logistic regression AUC on each of the last six 30-day periods, training on the preceding period."""
    return repurchase.backtest(history(spark, data_dir))


def _score_with_model(spark: SparkSession, data_dir: str, model_name: str) -> DataFrame:
    scored_df = classifiers.fit_and_predict(
        stratified_split(history_model_table(spark, data_dir)),
        FEATURE_COLUMNS,
        model_name,
    )
    return scored_df.select(
        "customer_id", "label", "held_out", "prediction", "probability"
    )
