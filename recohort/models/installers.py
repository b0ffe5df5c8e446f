"""Predictions for new installers, based on their early activity."""

from __future__ import annotations

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recohort.functions.money import decimals_to_doubles, total
from recohort.insights.cohorts import with_days_to_return
from recohort.models.training import (
    ModelStore,
    encode_app_and_channel,
    assemble_features,
    in_split,
    observed,
    assign_split,
    with_probability,
)
from recohort.operators.joins import known
from recohort.plans.installs import INSTALL_COLUMNS, aggregate_spend_by_age
from recohort.settings import DEFAULTS, Settings
from recohort.sources.scratch import stage


def _sum_between_ages(
    start_age: int | None, end_age: int, value: Column | str
) -> Column:
    """Sum a daily value over ages in ``[start_age, end_age)``. A None start is unbounded."""
    age = F.col("age")
    in_range = (
        age < end_age if start_age is None else age.between(start_age, end_age - 1)
    )
    return F.sum(F.when(in_range, F.col(value) if isinstance(value, str) else value))


def predict_install_ltv(
    players: DataFrame,
    purchases: DataFrame,
    store: ModelStore,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Predict each installer's 365-day revenue from their first 30 days.

    Revenue for those days is known, so a linear model predicts only the rest of the year, using
    spend and paying days early and late in the month. Residuals grow with spend, so high spenders
    are down-weighted to keep outliers such as resellers from dominating the fit.
    With no trained model, revenue for the rest of the year is assumed to equal the first month's.
    """
    spend_features = {
        "first_week": _sum_between_ages(0, 7, "revenue_usd"),
        "rest_of_month": _sum_between_ages(7, 30, "revenue_usd"),
        "early_paying_days": _sum_between_ages(0, 7, F.lit(1)),
        "late_paying_days": _sum_between_ages(7, 30, F.lit(1)),
        "has_paid": F.signum(_sum_between_ages(None, 30, F.lit(1))),
    }
    measures = {
        **spend_features,
        "month": _sum_between_ages(None, 30, "revenue_usd"),
        "year": _sum_between_ages(None, 365, "revenue_usd"),
    }
    spend = aggregate_spend_by_age(
        players.filter(known("user_id")), purchases, measures
    ).groupBy(*INSTALL_COLUMNS)
    spend = spend.agg(
        *[total(F.col(name) * F.col("weight")).alias(name) for name in measures]
    )
    examples = stage(decimals_to_doubles(spend), "examples").withColumns(
        {
            "split": assign_split(settings.test_installs),
            "features": assemble_features(
                [*map(F.col, spend_features), *encode_app_and_channel(settings)]
            ),
            "label": F.col("year") - F.col("month"),
            "precision": F.pow(10 + F.abs("month"), -2),
        }
    )

    estimator = LinearRegression(weightCol="precision", regParam=0.1)
    model = store.model(
        estimator, LinearRegressionModel, examples.filter(in_split("train"))
    )
    prior = F.col("month")
    scored = (
        model.transform(examples) if model else examples.withColumn("prediction", prior)
    )
    return scored.select(
        "app_short",
        "user_id",
        "split",
        observed("year").alias("actual_365"),
        (F.col("month") + F.greatest("prediction", F.lit(0.0))).alias("predicted_365"),
    )


def predict_return(
    members: DataFrame,
    events: DataFrame,
    purchases: DataFrame,
    store: ModelStore,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Predict each installer's probability of reinstalling on days 7-365 from their first week."""
    labelled = stage(with_days_to_return(members, events, at_least=7), "installers")
    first_week = {
        "purchases": _sum_between_ages(None, 7, "purchase_rows"),
        "spend": _sum_between_ages(None, 7, "revenue_usd"),
    }
    spend_features = [
        known("purchases"),
        F.log1p("purchases"),
        F.log1p(F.greatest("spend", F.lit(0.0))),
    ]
    examples = stage(
        aggregate_spend_by_age(labelled, purchases, first_week), "examples"
    ).withColumns(
        {
            "split": assign_split(settings.test_installs),
            "features": assemble_features(
                [*spend_features, *encode_app_and_channel(settings)]
            ),
            "returned": F.coalesce(F.col("days_to_return") <= 365, F.lit(False)),
        }
    )
    return with_probability(examples, "returned", store).select(
        "app_short", "user_id", "split", observed("returned"), "probability"
    )
