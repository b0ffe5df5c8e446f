"""Predictions for returning users, as of the time they return."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recohort.functions.labels import first_matching_label
from recohort.functions.money import null_to_zero
from recohort.functions.times import days_between
from recohort.models.training import (
    ModelStore,
    encode_app_and_channel,
    assemble_features,
    in_split,
    observed,
    one_hot,
    assign_split,
    with_probability,
)
from recohort.operators.joins import known, splittable_join
from recohort.plans.returns import days_before_return, episode_periods
from recohort.plans.spend import LinkedPurchases
from recohort.settings import DEFAULTS, Settings
from recohort.sources.schemas import USER_DAY_KEYS
from recohort.sources.scratch import stage
from recohort.sources.table import Table

# Longer absences indicate an invalid last_active value, such as 0.
_MAX_ABSENCE_DAYS = 3_650
# Shrinkage strength: at this many returns, a group's median has the same weight as its parent's.
_PRIOR_RETURNS = 30


def predict_return_payer(
    eligible_returns: DataFrame,
    credited_purchases: LinkedPurchases,
    store: ModelStore,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Predict each return's 30-day payment probability from its attributes and user history."""
    lookbacks = {
        f"past_{days}": days_before_return(days) for days in (60, 180, 365, 3_650)
    }
    periods = {**episode_periods("revenue_30"), **lookbacks}
    returns = stage(
        credited_purchases.totals(
            eligible_returns.filter(known("install_date")), periods
        ),
        "examples",
    )

    numeric_columns = [
        F.col(name) for name in (*lookbacks, "days_away", "return_number")
    ]
    numeric_columns.append(days_between("first_install_time", "install_time"))
    features = [
        *map(known, lookbacks),
        *[F.log1p(F.greatest(column, F.lit(0))) for column in numeric_columns],
        *one_hot(F.col("reinstall_type"), ("hidden", "lost")),
        *encode_app_and_channel(settings),
    ]
    examples = returns.withColumns(
        {
            "split": assign_split(settings.test_returns),
            "features": assemble_features(features),
            "paid": null_to_zero("revenue_30") > 0,
        }
    )
    return with_probability(examples, "paid", store).select(
        "app_short", "user_id", "install_date", "split", observed("paid"), "probability"
    )


def fit_absence_medians(train_df: DataFrame) -> DataFrame:
    """Compute median days away overall, by channel, and by channel and app (``depth`` 0, 1, 2)."""
    return train_df.rollup("media_source", "app_short").agg(
        (2 - F.grouping("media_source") - F.grouping("app_short")).alias("depth"),
        F.count("*").alias("returns"),
        F.median("actual_days").alias("median_days"),
    )


def with_predicted_absence(
    df: DataFrame, medians: DataFrame, default_days: int
) -> DataFrame:
    """Add ``predicted_days``: the group median, shrunk toward the parent's for small groups.

    The median minimizes absolute error. Channels and apps not seen in training fall back to the
    parent level.
    """
    global_median = medians.filter(F.col("depth") == 0).select("median_days").scalar()
    df = df.withColumn(
        "predicted_days", F.coalesce(global_median, F.lit(float(default_days)))
    )
    weight = F.col("returns") / (F.col("returns") + _PRIOR_RETURNS)
    prior = F.col("predicted_days")
    smoothed = prior + null_to_zero(weight * (F.col("median_days") - prior))
    for keys in (["media_source"], ["media_source", "app_short"]):
        level_medians = medians.filter(F.col("depth") == len(keys)).select(
            *keys, "returns", "median_days"
        )
        df = splittable_join(df, level_medians, keys, "left", nulls_match=True)
        df = df.withColumn("predicted_days", smoothed).drop("returns", "median_days")
    return df


def impute_lost_absence(
    feed_returns: DataFrame, model_table: Table, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict days away for normal and lost returns, training on the earlier normal returns."""
    is_lost = F.col("reinstall_type") == "lost"
    days_away = F.when(~is_lost, days_between(F.max("last_active"), "install_date"))
    absences = (
        feed_returns.filter(known("install_date"))
        .groupBy(*USER_DAY_KEYS, "media_source", "reinstall_type")
        .agg(days_away.alias("actual_days"))
    )
    is_before_test = F.col("install_date") < settings.test_returns.first
    split = first_matching_label(
        {"score": is_lost, "train": is_before_test}, otherwise="test"
    )
    examples = absences.filter(
        is_lost | F.col("actual_days").between(0, _MAX_ABSENCE_DAYS)
    )
    examples = stage(examples.withColumn("split", split), "examples")

    model_table.overwrite(fit_absence_medians(examples.filter(in_split("train"))))
    return with_predicted_absence(
        examples, model_table.read(), settings.assumed_days_away
    ).select(
        "app_short", "user_id", "install_date", "split", "actual_days", "predicted_days"
    )
