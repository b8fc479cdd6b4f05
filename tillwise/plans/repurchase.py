"""The repurchase job: label customers, select a classifier, and save predictions and segment strategies."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillwise.functions.numbers import round_metric
from tillwise.operators import classifiers
from tillwise.operators.classifiers import DEFAULT_SETTINGS, ModelSettings
from tillwise.operators.customers import labelled_history, compute_repurchase_labels
from tillwise.operators.metrics import confusion_matrix
from tillwise.operators.repurchase import MODEL_FEATURES, build_model_table
from tillwise.operators.sampling import N_FOLDS, summarize_split, stratified_split
from tillwise.operators.segments import fit_segments, with_segment_flags
from tillwise.operators.strategies import (
    build_default_strategy_rules,
    segment_strategies,
)
from tillwise.plans.settings import USUAL_SETTINGS, AnalysisSettings
from tillwise.plans.workspace import Reports, Workspace
from tillwise.scratch import materialize

INPUTS = ("clean_lines", "customer_features", "customer_segments")
OUTPUTS = ("segment_strategies", "predictions")


def run_repurchase(
    workspace: Workspace,
    strategy_rules: DataFrame | None = None,
    settings: AnalysisSettings = USUAL_SETTINGS,
    model_settings: ModelSettings = DEFAULT_SETTINGS,
) -> Reports:
    """Run the job on the saved clean lines, features and segments.

    The saved features include the label window, so recency leaks the label and scores are near perfect. To avoid
    this target leakage, ``history_only`` rebuilds features and segments from the lines before that window.
    """
    return predict_and_save(
        workspace, load_split(workspace, settings), strategy_rules, model_settings
    )


def load_split(
    workspace: Workspace, settings: AnalysisSettings = USUAL_SETTINGS
) -> DataFrame:
    """Return the model table for all customers, with the ``held_out`` and ``fold`` split columns."""
    clean_df, features, segments = map(workspace.load, INPUTS)
    if settings.history_only:
        model_df = with_segment_flags(
            fit_segments(labelled_history(clean_df, settings.label_window_days))
        )
    else:
        model_df = build_model_table(
            features,
            segments,
            compute_repurchase_labels(clean_df, settings.label_window_days),
        )
    labelled_df = materialize(
        model_df.select(
            "customer_id", "cluster_id", "segment", *MODEL_FEATURES, "label"
        )
    )
    return stratified_split(labelled_df, settings.held_out_share)


def predict_and_save(
    workspace: Workspace,
    split_df: DataFrame,
    strategy_rules: DataFrame | None = None,
    model_settings: ModelSettings = DEFAULT_SETTINGS,
) -> Reports:
    """Cross-validate the three models, refit the best, and save its holdout predictions and the segment strategies."""
    spark = workspace.spark
    training_set = classifiers.TrainingSet(
        split_df.filter(~col("held_out")), MODEL_FEATURES, N_FOLDS
    )
    fold_scores = training_set.cross_validate(settings=model_settings)
    model = training_set.fit(classifiers.select_best_model(fold_scores), model_settings)
    predictions = classifiers.predict(model, split_df.filter("held_out"))

    rules = (
        build_default_strategy_rules(spark)
        if strategy_rules is None
        else strategy_rules
    )
    workspace.save("segment_strategies", segment_strategies(split_df, rules))
    workspace.save(
        "predictions",
        predictions.withColumn("probability", round_metric(col("probability"), 4)),
    )
    return workspace.report(
        {
            "split": summarize_split(split_df),
            "model_scores": classifiers.summarize_cv_scores(fold_scores),
            "confusion_matrix": confusion_matrix(workspace.load("predictions")),
            "feature_importances": classifiers.feature_importances(
                spark, model, MODEL_FEATURES
            ),
            "segment_strategies": workspace.load("segment_strategies"),
        }
    )
