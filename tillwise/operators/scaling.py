"""Z-score standardisation, so that recency, frequency and spend contribute equally to distances."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, log1p, stddev_pop, when

from tillwise.operators.customers import RFM_COLUMNS

RFM_Z_COLUMNS = tuple(f"{name}_z" for name in RFM_COLUMNS)
RFM_SCALER_SCHEMA = ", ".join(
    f"{name}_mean double, {name}_deviation double" for name in RFM_COLUMNS
)


def fit_scaler(df: DataFrame, columns: Sequence[str] = RFM_COLUMNS) -> DataFrame:
    """Return one row with each column's mean and population standard deviation (1 for a constant column).

    MLlib's StandardScaler is not used because it computes the sample standard deviation.
    """
    agg_exprs = []
    for name in columns:
        has_variance = F.max(name) > F.min(name)
        agg_exprs.append(
            when(has_variance, avg(name))
            .otherwise(F.min(name))
            .cast("double")
            .alias(f"{name}_mean")
        )
        agg_exprs.append(
            when(has_variance, stddev_pop(name))
            .otherwise(1.0)
            .alias(f"{name}_deviation")
        )
    return df.agg(*agg_exprs)


def apply_scaler(
    df: DataFrame, scaler: Row, columns: Sequence[str] = RFM_COLUMNS
) -> DataFrame:
    """Add ``<column>_z`` for each column using ``scaler``, which may have been fitted on other data."""
    return df.withColumns(
        {
            f"{name}_z": (col(name) - (scaler[f"{name}_mean"] or 0.0))
            / scaler[f"{name}_deviation"]
            for name in columns
        }
    )


def standardize(df: DataFrame, columns: Sequence[str] = RFM_COLUMNS) -> DataFrame:
    """Fit a scaler on ``df`` and add ``<column>_z`` for each column."""
    return apply_scaler(df, fit_scaler(df, columns).first(), columns)


def log_standardize(df: DataFrame, columns: Sequence[str] = RFM_COLUMNS) -> DataFrame:
    """Replace each column with ln(1 + value) to reduce the influence of outliers, then standardise it."""
    return standardize(df.withColumns({name: log1p(name) for name in columns}), columns)
