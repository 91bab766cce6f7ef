"""Shared model utilities: the time-based train/test split and a binary classifier."""

from collections.abc import Sequence
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from celltally.storage.workspace import cached

# Models are trained on UTC dates before the cutoff and evaluated on dates on or after it.
DEFAULT_CUTOFF = date(2022, 10, 24)
HORIZON_DAYS = 7

_REGULARISATION = 0.01


def fit_logistic_regression(
    examples: DataFrame, features: Sequence[Column], label_col: str
) -> Column:
    """Fit a logistic regression and return the predicted probability as a column expression.

    If the data is empty or has only one class, return the Laplace-smoothed positive rate instead.
    """
    features = [feature.cast("double") for feature in features]
    vector = array_to_vector(F.array(*features))
    label = F.col(label_col).cast("double")
    with cached(
        examples.select(vector.alias("features"), label.alias("label"))
    ) as train_df:
        num_rows, num_positive = train_df.agg(
            F.count("*"), F.count_if(F.col("label") == 1)
        ).first()
        if num_positive in (0, num_rows):
            return F.lit((num_positive + 1) / (num_rows + 2))
        model = LogisticRegression(regParam=_REGULARISATION, tol=1e-4).fit(train_df)
    terms = (
        feature * float(weight) for feature, weight in zip(features, model.coefficients)
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
