"""Train and save a repurchase model, and score all customers for the next window."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillwise import schemas
from tillwise.functions.numbers import round_metric
from tillwise.operators.classifiers import LOGISTIC_REGRESSION, fit_classifier, predict
from tillwise.operators.customers import FEATURE_COLUMNS
from tillwise.sources import storage


def train_model(
    training_df: DataFrame, model_folder: str, model_name: str = LOGISTIC_REGRESSION
) -> None:
    """Fit a model on the output of ``labelled_history`` and save it to a new folder."""
    model = fit_classifier(training_df, FEATURE_COLUMNS, model_name)
    if model is None:
        raise ValueError(
            "There is nothing to train on: no customer bought before the label window"
        )
    model.save(model_folder)


def score_customers(
    features: DataFrame, model_folder: str, scores_folder: str
) -> DataFrame:
    """Score current features with the saved model, then save and return ``probability`` rounded to 4 decimals."""
    spark = features.sparkSession
    storage.require_path_exists(spark, model_folder)
    predictions = predict(PipelineModel.load(model_folder), features)
    scores = predictions.select(
        "customer_id", round_metric(col("probability"), 4).alias("probability")
    )
    storage.write_parquet(scores, scores_folder)
    return storage.read_parquet(spark, scores_folder, schemas.FORECAST)
