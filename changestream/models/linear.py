"""Fit a linear model with MLlib and apply it as a plain column expression."""

from collections.abc import Sequence

from pyspark.ml import Estimator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Summation order across tasks is nondeterministic. Rounding weights to this many decimals keeps results stable.
_WEIGHT_DECIMALS = 6


def with_feature_vector(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Add the ``features`` vector column that MLlib expects."""
    return VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(df)


def fit_linear_predictor(
    estimator: Estimator, training_df: DataFrame, feature_cols: Sequence[str]
) -> Column:
    """Fit ``estimator`` and return an expression for its intercept plus the weighted sum of ``feature_cols``."""
    model = estimator.fit(with_feature_vector(training_df, feature_cols))
    terms = [
        F.col(name) * round(float(weight), _WEIGHT_DECIMALS)
        for name, weight in zip(feature_cols, model.coefficients)
    ]
    return sum(terms, F.lit(round(model.intercept, _WEIGHT_DECIMALS)))
