"""Entry points that fit each model on an input folder and save it to scratch storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recohort.functions.money import decimals_to_doubles
from recohort.models import forecast, installers, markov, returners, segments, uplift
from recohort.models.training import ModelStore
from recohort.plans.dataset import Dataset
from recohort.settings import DEFAULTS, Settings
from recohort.sources.scratch import scratch_path, stage
from recohort.sources.table import Table


def _create_model_store(spark: SparkSession) -> ModelStore:
    return ModelStore(spark, scratch_path(spark, "model"))


def predict_install_ltv(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict each installer's 365-day revenue from their first 30 days to value recent cohorts."""
    data = Dataset(spark, folder, settings)
    store = _create_model_store(spark)
    return installers.predict_install_ltv(
        data.install_players, data.purchases, store, settings
    )


def predict_return(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict each new installer's probability of reinstalling within a year."""
    data = Dataset(spark, folder, settings)
    store = _create_model_store(spark)
    members = data.cohort_members
    return installers.predict_return(
        members, data.events, data.purchases, store, settings
    )


def predict_return_payer(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict, as of each return, the probability that the user pays within 30 days."""
    data = Dataset(spark, folder, settings)
    eligible, credited = data.together("eligible_returns", "credited_purchases")
    return returners.predict_return_payer(
        eligible, credited, _create_model_store(spark), settings
    )


def impute_lost_absence(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Impute days away for lost reinstalls from normal ones, replacing the 181-day default."""
    data = Dataset(spark, folder, settings)
    model_table = Table.in_scratch(spark, "absence_medians")
    return returners.impute_lost_absence(data.feed_returns, model_table, settings)


def payer_segments(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cluster payers into five campaign segments by recency, frequency and monetary value."""
    rfm_features = segments.compute_rfm_features(
        Dataset(spark, folder, settings).payments, settings.run_date
    )
    payers = stage(decimals_to_doubles(rfm_features), "payers")
    model_table = Table.in_scratch(spark, "segments")
    model_table.overwrite(segments.fit_segments(payers))
    return segments.assign_segments(payers, model_table.read())


def forecast_daily_returns(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Forecast daily returning users per app a month ahead, as a baseline for campaigns and loads."""
    data = Dataset(spark, folder, settings)
    return forecast.forecast_daily_returns(data.events, settings.forecast_days)


def markov_channel_credit(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the drop in conversion probability when each channel is removed from user paths."""
    data = Dataset(spark, folder, settings)
    return markov.removal_effects(
        markov.count_transitions(data.events, data.linked_payments)
    )


def paid_return_uplift(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate each paid win-back channel's incremental revenue over comparable organic returns."""
    data = Dataset(spark, folder, settings)
    eligible, linked = data.together("eligible_returns", "linked_purchases")
    return uplift.estimate_channel_uplift(
        uplift.stratify_returns(eligible, linked, settings.run_date)
    )
