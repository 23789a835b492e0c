"""Predict which customers will return, using logistic regression on their transaction history."""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.learning.training import (
    DECIMALS,
    to_feature_vector,
    order_deterministically,
)
from tillstar.sources.scratch import materialize

_FEATURES = (
    "recency_days / 365",
    "ln(1 + recency_days)",
    "ln(1 + tenure_days)",
    "ln(1 + transactions)",
    "ln(1 + last_quarter)",
    "ln(1 + last_year)",
)


def predict_return_probability(
    headers: DataFrame, accounts: DataFrame, cutoff: date, horizon_days: int
) -> DataFrame:
    """Predict each known customer's ``probability`` of returning within ``horizon_days``.

    The horizon starts after ``cutoff``. The model is trained with a cutoff ``horizon_days``
    earlier, so no data after ``cutoff`` leaks in. ``returned`` is the actual outcome, for evaluation.
    """
    visits = materialize(
        headers.filter("tdate IS NOT NULL")
        .groupBy("customerid", "tdate")
        .agg(F.count("*").alias("visits"))
        .join(accounts.select("customerid").distinct(), "customerid")
    )
    probability = _fit(
        materialize(
            _build_customer_features(
                visits, cutoff - timedelta(days=horizon_days), horizon_days
            )
        )
    )
    return _build_customer_features(visits, cutoff, horizon_days).select(
        "customerid",
        "transactions",
        "recency_days",
        "returned",
        probability.alias("probability"),
    )


def _build_customer_features(
    visits: DataFrame, cutoff: date, horizon_days: int
) -> DataFrame:
    """Build customer features as of ``cutoff`` and the ``returned`` label for the horizon."""
    return (
        visits.withColumn("age", F.datediff(F.lit(cutoff), "tdate"))
        .groupBy("customerid")
        .agg(
            F.expr("sum(visits) FILTER (WHERE age >= 0) AS transactions"),
            F.expr("min(age) FILTER (WHERE age >= 0) AS recency_days"),
            F.expr("max(age) AS tenure_days"),
            F.expr("sum(IF(age BETWEEN 0 AND 90, visits, 0)) AS last_quarter"),
            F.expr("sum(IF(age BETWEEN 0 AND 364, visits, 0)) AS last_year"),
            F.expr(f"bool_or(age BETWEEN -{horizon_days} AND -1) AS returned"),
        )
        .filter("transactions > 0")
    )


def _fit(examples: DataFrame) -> Column:
    """Fit the model and return a probability expression over ``_build_customer_features`` output."""
    row_count, positive_count = examples.agg(
        F.count("*"), F.count_if("returned")
    ).first()
    if positive_count in (0, row_count):
        # A classifier cannot be trained on a single class, so fall back to ranking by recency.
        return F.expr("1 / (1 + recency_days / 365)")
    features = [F.expr(feature) for feature in _FEATURES]
    training_df = order_deterministically(examples, "customerid", row_count).select(
        to_feature_vector(features), F.col("returned").cast("double").alias("label")
    )
    model = LogisticRegression(regParam=0.01, maxIter=50, tol=1e-5).fit(training_df)
    logit = F.lit(round(model.intercept, DECIMALS))
    for feature, weight in zip(
        features, model.coefficients.toArray().tolist(), strict=True
    ):
        logit += feature * round(weight, DECIMALS)
    return 1 / (1 + F.exp(-logit))
