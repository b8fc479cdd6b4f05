"""Three MLlib repurchase classifiers, with model selection by cross-validation."""

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct

from tillwise.operators.metrics import confusion_agg_exprs
from tillwise.operators.sampling import N_FOLDS
from tillwise.scratch import materialize, small_rows
from tillwise.session import run_concurrently
from tillwise.sources.tables import create_literal_df

DECISION_TREE = "decision_tree"
RANDOM_FOREST = "random_forest"
LOGISTIC_REGRESSION = "logistic_regression"
# Listed in tie-break order: the earlier model wins when scores are equal.
MODELS = (DECISION_TREE, RANDOM_FOREST, LOGISTIC_REGRESSION)

# Declare both classes so that a model trained on a single class still outputs a probability for label 1.
BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}

FOLD_SCORES_SCHEMA = "model string, fold int, tp bigint, fp bigint, fn bigint, tn bigint, f1 double, mean_f1 double, is_best boolean"

NO_FOLD = -1
ROWS_PER_PARTITION = 200_000
MIN_ROWS_PER_PARTITION = 4_000
SMALL_TABLE_PARTITIONS = 8


@dataclass(frozen=True)
class ModelSettings:
    """Hyperparameters of the three models."""

    seed: int = 42
    tree_depth: int = 10
    # MLlib splits on binned values; this is enough for one bin per recency value over a year of history.
    tree_bins: int = 512
    forest_trees: int = 100
    forest_depth: int = 8
    forest_bins: int = 64
    # L2 regularisation strength: objective = summed log loss + 0.5 * penalty * sum of squared feature weights.
    logistic_penalty: float = 1.0
    logistic_iterations: int = 1000

    def estimator(self, model_name: str, n_rows: int) -> Estimator:
        """Build the estimator for ``model_name``, configured for a training set of ``n_rows`` rows."""
        if model_name == DECISION_TREE:
            return DecisionTreeClassifier(
                maxDepth=self.tree_depth,
                maxBins=self.tree_bins,
                cacheNodeIds=True,
                seed=self.seed,
            )
        if model_name == RANDOM_FOREST:
            return RandomForestClassifier(
                numTrees=self.forest_trees,
                maxDepth=self.forest_depth,
                maxBins=self.forest_bins,
                featureSubsetStrategy="sqrt",
                cacheNodeIds=True,
                seed=self.seed,
            )
        if model_name == LOGISTIC_REGRESSION:
            # MLlib averages the loss and, by default, regularises the weights of standardised features.
            return LogisticRegression(
                regParam=self.logistic_penalty / n_rows,
                standardization=False,
                maxIter=self.logistic_iterations,
            )
        raise ValueError(
            f"Unknown model {model_name!r}; choose from {', '.join(MODELS)}"
        )


DEFAULT_SETTINGS = ModelSettings()


class TrainingSet:
    """Labelled customers as MLlib examples, partitioned and materialized once for reuse across fits.

    Features are not scaled. If the input has a ``fold`` column, one fold can be excluded from each fit.
    """

    def __init__(
        self, customers: DataFrame, features: Sequence[str], n_concurrent_fits: int = 1
    ):
        input_fold = col("fold") if "fold" in customers.columns else lit(None)
        fold = coalesce(input_fold, lit(NO_FOLD)).alias("fold")
        self._counts = small_rows(
            customers.groupBy(fold, "label").count(), "folds and labels"
        )
        self.assembler = VectorAssembler(inputCols=list(features), outputCol="features")

        # MLlib samples by partition and row position. Deriving both from the data alone makes fits reproducible.
        n_rows = self.label_counts().total()
        # Every partition sends statistics for every tree node, so split a small table only enough to use idle cores.
        min_partitions = min(
            math.ceil(n_rows / MIN_ROWS_PER_PARTITION),
            SMALL_TABLE_PARTITIONS // n_concurrent_fits,
        )
        n_partitions = max(n_rows // ROWS_PER_PARTITION + 1, min_partitions)
        partitioned_df = customers.repartition(
            n_partitions, "customer_id"
        ).sortWithinPartitions("customer_id")
        label = col("label").alias("label", metadata=BINARY_LABEL_METADATA)
        self.examples = materialize(
            self.assembler.transform(partitioned_df).select("features", label, fold)
        )

    def label_counts(self, exclude_fold: int | None = None) -> Counter[int]:
        """Return the number of examples for each label present."""
        return sum(
            (
                Counter({label: n})
                for fold, label, n in self._counts
                if fold != exclude_fold
            ),
            Counter(),
        )

    def fit(
        self,
        model_name: str,
        settings: ModelSettings = DEFAULT_SETTINGS,
        exclude_fold: int | None = None,
    ) -> PipelineModel | None:
        """Fit one of ``MODELS``, or return None if there are no training rows."""
        counts = self.label_counts(exclude_fold)
        if not counts:
            return None
        if model_name == LOGISTIC_REGRESSION and len(counts) == 1:
            # A single class has no finite solution, and MLlib would always predict 1. A tree predicts the right class.
            model_name = DECISION_TREE
        examples = (
            self.examples
            if exclude_fold is None
            else self.examples.filter(col("fold") != exclude_fold)
        )
        return PipelineModel(
            [
                self.assembler,
                settings.estimator(model_name, counts.total()).fit(examples),
            ]
        )

    def cross_validate(
        self,
        model_names: Sequence[str] = MODELS,
        n_folds: int = N_FOLDS,
        settings: ModelSettings = DEFAULT_SETTINGS,
    ) -> DataFrame:
        """Return confusion counts and F1 per model and fold, with each model's ``mean_f1`` and an ``is_best`` flag.

        All fits run concurrently. MLlib's CrossValidator would run the folds sequentially and also refit the models
        that are not selected.
        """
        spark = self.examples.sparkSession
        folds = range(n_folds)
        scores = run_concurrently(
            spark,
            (partial(self._score_fold, fold, model_names, settings) for fold in folds),
        )
        mean_f1 = {
            name: math.fsum(score[name].f1 for score in scores) / n_folds
            for name in model_names
        }
        best_name = max(model_names, key=mean_f1.__getitem__)
        rows = [
            (name, fold, *scores[fold][name], mean_f1[name], name == best_name)
            for name in model_names
            for fold in folds
        ]
        return create_literal_df(spark, rows, FOLD_SCORES_SCHEMA)

    def _score_fold(
        self, fold: int, model_names: Sequence[str], settings: ModelSettings
    ) -> Row:
        """Fit each model on the other folds, then compute all confusion counts in a single pass over ``fold``."""
        scored_df = self.examples.filter(col("fold") == fold)
        models = run_concurrently(
            scored_df.sparkSession,
            (partial(self.fit, name, settings, fold) for name in model_names),
        )
        for name, model in zip(model_names, models, strict=True):
            scored_df = (
                predict(model and model.stages[-1], scored_df)
                .drop("probability")
                .withColumnRenamed("prediction", name)
            )
        return scored_df.agg(
            *(struct(*confusion_agg_exprs(name)).alias(name) for name in model_names)
        ).first()


def fit_classifier(
    train_df: DataFrame,
    features: Sequence[str],
    model_name: str,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> PipelineModel | None:
    """Fit one of ``MODELS`` to predict ``label``."""
    return TrainingSet(train_df, features).fit(model_name, settings)


def predict(model: Model | None, customers: DataFrame) -> DataFrame:
    """Add the ``probability`` of label 1 and the ``prediction``. Both are 0 if ``model`` is None."""
    if model is None:
        scored_df = customers.withColumn("probability", lit(0.0))
    else:
        positive_prob = vector_to_array("probability")[1]
        scored_df = model.transform(customers).select(
            *customers.columns, positive_prob.alias("probability")
        )
    return scored_df.withColumn("prediction", (col("probability") > 0.5).cast("int"))


def fit_and_predict(
    split_df: DataFrame,
    features: Sequence[str],
    model_name: str,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Fit on the customers that are not ``held_out``, then score all customers."""
    return predict(
        fit_classifier(
            split_df.filter(~col("held_out")), features, model_name, settings
        ),
        split_df,
    )


def cross_validate(
    split_df: DataFrame,
    features: Sequence[str],
    model_names: Sequence[str] = MODELS,
    n_folds: int = N_FOLDS,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Run ``TrainingSet.cross_validate`` on the customers with a non-null ``fold``."""
    training_set = TrainingSet(
        split_df.filter(col("fold").isNotNull()), features, n_folds
    )
    return training_set.cross_validate(model_names, n_folds, settings)


def summarize_cv_scores(fold_scores: DataFrame) -> DataFrame:
    """Return one summary row per cross-validated model."""
    return fold_scores.filter(col("fold") == 0).select("model", "mean_f1", "is_best")


def select_best_model(fold_scores: DataFrame) -> str:
    """Return the name of the model with the best cross-validation score."""
    return fold_scores.filter("is_best").first().model


def feature_importances(
    spark: SparkSession, model: PipelineModel | None, features: Sequence[str]
) -> DataFrame:
    """Return each feature's Gini ``importance`` and rank (``position``). Empty for logistic regression."""
    if model is None:
        importances = [0.0] * len(features)
    elif hasattr(model.stages[-1], "featureImportances"):
        importances = model.stages[-1].featureImportances.toArray().tolist()
    else:
        importances = []
    ranked = sorted(zip(features, importances), key=lambda pair: (-pair[1], pair[0]))
    rows = [
        (feature, importance, position)
        for position, (feature, importance) in enumerate(ranked, start=1)
    ]
    return create_literal_df(
        spark, rows, "feature string, importance double, position int"
    )


def fit_logistic_coefficients(
    labelled_df: DataFrame,
    features: Sequence[str],
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Fit a logistic regression and return its intercept and coefficients.

    Coefficients are in log-odds of label 1, on unscaled features. The result is empty unless both labels are present.
    """
    training_set = TrainingSet(labelled_df, features)
    rows = []
    if len(training_set.label_counts()) == 2:
        model = training_set.fit(LOGISTIC_REGRESSION, settings).stages[-1]
        rows = [
            ("intercept", model.intercept),
            *zip(features, model.coefficients.toArray().tolist()),
        ]
    return create_literal_df(
        labelled_df.sparkSession, rows, "term string, weight double"
    )
