import math
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.support import (
    brute_force_auc,
    clean,
    connect_duckdb,
    make_line,
    logistic_objective,
    fit_logistic_newton,
    rows,
)
from tillwise.operators import classifiers, metrics, repurchase, sampling
from tillwise.operators.classifiers import ModelSettings
from tillwise.operators.customers import FEATURE_COLUMNS
from tillwise.queries import _sql as sql
from tillwise.queries import labels, models
from tillwise.sources.tables import create_literal_df


def query_to_pandas(data_dir, statement):
    with connect_duckdb(data_dir) as connection:
        return connection.sql(statement).df()


@pytest.fixture(scope="module")
def history(medium_data):
    return query_to_pandas(medium_data, labels.HISTORY_MODEL_TABLE_SQL)


@pytest.fixture(scope="module")
def separable(spark):
    data = [(n, n % 2 * 10.0 + n / 100, n % 7 * 1.0, n % 2) for n in range(60)]
    schema = "customer_id bigint, signal double, noise double, label int"
    return sampling.stratified_split(create_literal_df(spark, data, schema), n_folds=2)


@pytest.mark.parametrize(
    ("sizes", "quotas"),
    [
        ({0: 8, 1: 3}, {0: 2, 1: 1}),
        ({0: 6, 1: 6}, {0: 2, 1: 1}),
        ({1: 15}, {1: 3}),
        ({0: 1, 1: 99}, {0: 0, 1: 20}),
    ],
)
def test_holdout_counts_use_largest_remainder_method(sizes, quotas):
    assert sampling.allocate_holdout_counts(sizes) == quotas


def test_stratified_split_is_exact_balanced_and_independent_of_ids(spark, medium_data):
    split = labels.stratified_split(spark, medium_data).toPandas()
    assert (
        split.held_out.sum() == math.ceil(len(split) / 5)
        and split.customer_id.is_unique
    )
    assert split.groupby(
        "label"
    ).held_out.sum().to_dict() == sampling.allocate_holdout_counts(
        dict(split.label.value_counts())
    )
    assert (split.fold.isna() == split.held_out).all()
    for subset in (split, split[split.label == 0], split[split.label == 1]):
        fold_sizes = subset.fold.value_counts()
        assert (
            sorted(fold_sizes.index) == list(range(5))
            and fold_sizes.max() - fold_sizes.min() <= 1
        )
    assert brute_force_auc(split.customer_id, split.held_out) == pytest.approx(
        0.5, abs=0.07
    )


@pytest.mark.usefixtures("as_at_scale")
def test_split_and_random_forest_do_not_depend_on_partitioning(spark):
    df = spark.range(300).select(
        col("id").alias("customer_id"),
        F.hash("id").alias("x"),
        (col("id") % 3 == 0).cast("int").alias("label"),
    )

    def collect_predictions(partitioned_df):
        split_df = sampling.stratified_split(partitioned_df)
        return rows(
            classifiers.fit_and_predict(
                split_df, ["x"], "random_forest", ModelSettings(forest_trees=5)
            )
        )

    assert collect_predictions(df.coalesce(1)) == collect_predictions(
        df.orderBy("x").repartition(5)
    )


def test_confusion_matrix_reports_positive_class_f1_and_includes_empty_cells(spark):
    schema = "label int, prediction int"
    mixed_df = create_literal_df(
        spark, [(1, 1), (0, 1), (1, 0), (0, 0), (0, 0), (0, 0)], schema
    )
    assert rows(metrics.compute_confusion_matrix(mixed_df)) == [(1, 1, 1, 3, 0.5)]
    negatives_only_df = metrics.confusion_matrix(
        create_literal_df(spark, [(0, 0)], schema)
    )
    assert rows(negatives_only_df) == [
        (0, 0, 1, 0.0),
        (0, 1, 0, 0.0),
        (1, 0, 0, 0.0),
        (1, 1, 0, 0.0),
    ]


def test_model_selection_prefers_decision_tree_on_ties(separable):
    fold_scores = classifiers.cross_validate(separable, ["signal", "noise"], n_folds=2)
    assert {
        row.mean_f1 for row in classifiers.summarize_cv_scores(fold_scores).collect()
    } == {1.0}
    assert classifiers.select_best_model(fold_scores) == "decision_tree"


def test_logistic_regression_has_no_feature_importances(spark, separable):
    fitted_model = classifiers.fit_classifier(
        separable, ["signal"], "logistic_regression"
    )
    assert rows(classifiers.feature_importances(spark, fitted_model, ["signal"])) == []


@pytest.mark.parametrize("model", classifiers.MODELS)
@pytest.mark.parametrize("label", [0, 1])
def test_model_trained_on_single_class_always_predicts_that_class(
    separable, model, label
):
    fitted_model = classifiers.fit_classifier(
        separable.where(col("label") == label), ["signal"], model
    )
    assert set(
        rows(
            classifiers.predict(fitted_model, separable).select(
                "probability", "prediction"
            )
        )
    ) == {(label, label)}


def test_logistic_coefficients_are_empty_for_single_class(separable):
    assert (
        rows(
            classifiers.fit_logistic_coefficients(
                separable.where("label = 1"), ["signal"]
            )
        )
        == []
    )


def test_decision_tree_predicts_leaf_positive_rates_and_matches_or_beats_best_threshold(
    spark, medium_data, history
):
    scored = (
        models.decision_tree_repurchase(spark, medium_data).toPandas().merge(history)
    )
    assert (
        len(scored) == len(history)
        and (scored.prediction == (scored.probability > 0.5)).all()
    )
    training = scored[~scored.held_out]
    positive_rates = training.groupby("probability").label.mean()
    assert positive_rates.to_numpy() == pytest.approx(positive_rates.index.to_numpy())
    baseline_accuracy = max(
        ((training.recency <= days) == training.label).mean()
        for days in set(training.recency)
    )
    assert (training.prediction == training.label).mean() >= baseline_accuracy


def test_random_forest_holdout_auc_is_comparable_to_recency_baseline(
    spark, medium_data, history
):
    scored = (
        models.random_forest_repurchase(spark, medium_data).toPandas().merge(history)
    )
    assert len(scored) == len(history) and scored.probability.between(0, 1).all()
    holdout = scored[scored.held_out]
    assert (
        brute_force_auc(holdout.probability, holdout.label)
        >= brute_force_auc(-holdout.recency, holdout.label) - 0.03
    )


def test_logistic_weights_minimize_regularized_loss(spark, medium_data, history):
    weights = dict(models.logistic_repurchase_weights(spark, medium_data).collect())
    assert list(weights) == ["intercept", *FEATURE_COLUMNS]
    examples = (
        history[list(FEATURE_COLUMNS)].to_numpy(float),
        history.label.to_numpy(),
    )
    min_loss = logistic_objective(fit_logistic_newton(*examples), *examples)
    assert logistic_objective(
        np.array(list(weights.values())), *examples
    ) == pytest.approx(min_loss, rel=1e-4)


def test_cross_validation_uses_same_folds_for_all_models_and_beats_random_baseline(
    spark, medium_data, history
):
    scores = models.model_cross_validation(spark, medium_data).toPandas()
    scores = scores.assign(
        positives=scores.tp + scores.fn, negatives=scores.fp + scores.tn
    )
    assert (
        len(scores) == 15
        and len(scores[["fold", "positives", "negatives"]].drop_duplicates()) == 5
    )
    assert (scores.positives + scores.negatives).sum() == 3 * (
        len(history) - math.ceil(len(history) / 5)
    )
    assert scores.mean_f1.to_numpy() == pytest.approx(
        scores.groupby("model").f1.transform("mean").to_numpy()
    )
    assert (scores.is_best == (scores.mean_f1 == scores.mean_f1.max())).all()
    assert scores.mean_f1.min() > history.label.mean()


def test_best_model_is_evaluated_on_holdout_and_beats_random_baseline(
    spark, medium_data, history
):
    matrix = models.best_model_confusion_matrix(spark, medium_data).toPandas()
    assert (
        len(matrix) == 4
        and matrix.model.nunique() == 1
        and matrix.f1.min() > history.label.mean()
    )
    label_counts = matrix.groupby("label").n_customers.sum().to_dict()
    assert label_counts == sampling.allocate_holdout_counts(
        dict(history.label.value_counts())
    )


def test_gains_table_matches_hand_computed_values(spark):
    scored = [
        (1, 0, 0.25),
        (2, 1, 0.5),
        (3, 0, 0.5),
        (4, 1, 1.0),
        (5, 1, 0.0),
        (6, 1, 0.75),
    ]
    gains = metrics.build_gains_table(
        create_literal_df(
            spark, scored, "customer_id int, label int, probability double"
        ),
        2,
    )
    assert rows(gains) == [(1, 3, 3, 0.75, 1.0, 0.75), (2, 3, 1, 0.25, 1 / 3, 1.0)]


def test_cumulative_gain_of_top_deciles_beats_random_baseline(
    spark, medium_data, history
):
    gains = models.repurchase_gains(spark, medium_data).toPandas().set_index("band")
    assert (
        gains.n_customers.sum() == math.ceil(len(history) / 5)
        and np.ptp(gains.n_customers) <= 1
    )
    assert gains.cumulative_gain[3] > 0.4 and gains.cumulative_gain[10] == 1


def test_recency_is_most_important_full_history_feature(spark, small_data):
    importances = models.feature_importances(spark, small_data).toPandas()
    assert sorted(set(importances.model)) == ["decision_tree", "random_forest"]
    for _, ranked in importances.sort_values("position").groupby("model"):
        assert (
            set(ranked.feature) == set(repurchase.MODEL_FEATURES)
            and ranked.feature.iloc[0] == "recency"
        )
        assert (
            ranked.importance.is_monotonic_decreasing
            and ranked.importance.sum() == pytest.approx(1)
        )


def test_next_month_forecast_auc_is_comparable_to_recency_baseline(spark, medium_data):
    ground_truth = query_to_pandas(
        medium_data,
        f"""WITH {sql.CUSTOMERS_CTE}, {sql.FEED_CTE}, now AS (SELECT max(invoice_ts) AS ts FROM clean)
        SELECT customer_id, recency, (customer_id IN (
            SELECT customer_id FROM feed, now WHERE invoice_ts > ts AND invoice_ts <= ts + INTERVAL 30 DAY
        ))::INT AS bought FROM customers""",
    )
    scored = (
        models.repurchase_forecast(spark, medium_data).toPandas().merge(ground_truth)
    )
    assert (
        len(scored) == len(ground_truth)
        and (scored.probability == scored.probability.round(4)).all()
    )
    assert (
        brute_force_auc(scored.probability, scored.bought)
        >= brute_force_auc(-scored.recency, scored.bought) - 0.01
    )


def test_backtest_matches_reference_fit_per_period(spark, medium_data):
    latest_ts = query_to_pandas(
        medium_data, f"WITH {sql.CLEAN_CTE} SELECT max(invoice_ts) AS ts FROM clean"
    ).ts[0]

    def load_examples(period):
        start = latest_ts - timedelta(days=30 * period)
        data = query_to_pandas(
            medium_data,
            f"""WITH {sql.CLEAN_CTE}, seen AS (FROM clean WHERE invoice_ts < '{start}'), {sql.customers("known", "seen")}
            SELECT {", ".join(FEATURE_COLUMNS)}, customer_id IN (
                SELECT customer_id FROM clean WHERE invoice_ts >= '{start}' AND invoice_ts < '{start + timedelta(30)}'
            ) FROM known""",
        ).to_numpy(float)
        return data[:, :-1], data[:, -1]

    result = rows(models.repurchase_backtest(spark, medium_data))
    assert [row[0] for row in result] == [1, 2, 3, 4, 5, 6]
    for period, start, n_customers, n_repurchased, auc in result:
        features, y_true = load_examples(period)
        assert (start, n_customers, n_repurchased) == (
            latest_ts - timedelta(days=30 * period),
            len(y_true),
            y_true.sum(),
        )
        assert auc == pytest.approx(
            brute_force_auc(
                features @ fit_logistic_newton(*load_examples(period + 1))[1:], y_true
            ),
            abs=0.003,
        )


def test_backtest_includes_periods_without_sales(spark):
    lines = [
        make_line(date="1/1/2024 0:00"),
        make_line(date="1/1/2024 0:00", customer=2),
        make_line(date="4/10/2024 0:00"),
    ]
    result = repurchase.backtest(clean(spark, lines), n_periods=4).drop("start_ts")
    assert rows(result) == [
        (1, 2, 0, None),
        (2, 2, 0, None),
        (3, 2, 0, None),
        (4, 0, 0, None),
    ]
