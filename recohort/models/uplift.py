"""Revenue uplift of paid win-back channels over comparable organic returns.

Campaigns target previous payers, so a naive comparison of paid and organic returns mostly measures
selection bias. Instead, each paid return is compared with the organic returns in its stratum
(coarsened exact matching: Iacus, King and Porro, 2012). This is an observational estimate. It
controls only for differences that the strata capture, and it measures incremental revenue per
return; the data cannot show whether the user would have returned without the campaign.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recohort.functions.money import null_to_zero
from recohort.functions.times import days_between
from recohort.operators.joins import splittable_join
from recohort.plans.returns import days_before_return, episode_periods
from recohort.plans.spend import LinkedPurchases
from recohort.sources.scratch import stage

STRATUM = ("app_short", "return_year", "install_type", "is_lost", "spend_tier")

# Ordered from coarsest to finest. Past spend comes first because campaigns target on it.
_STRATUM_LEVELS = (STRATUM[4:], STRATUM[2:], STRATUM)

# Shrinkage strength: at this many organic returns, a stratum has the same weight as its parent.
_PRIOR_CONTROLS = 5
# Ratio between consecutive tiers of prior-year spend.
_TIER_RATIO = 4.0
_Z_95 = 1.96


def stratify_returns(
    eligible_returns: DataFrame, purchases: LinkedPurchases, run_date: date
) -> DataFrame:
    """Compute the stratum and 30-day ``revenue`` of each mature return that has a channel."""
    is_mature = days_between("install_time", F.lit(run_date)) > 30
    returns = eligible_returns.filter(is_mature & (F.trim("media_source") != ""))
    periods = {**episode_periods("revenue_30"), "last_year": days_before_return(365)}
    tier = F.ceil(F.log(_TIER_RATIO, 1 + F.greatest("last_year", F.lit(0.0))))
    return purchases.totals(returns, periods).select(
        "app_short",
        F.year("install_time").alias("return_year"),
        "install_type",
        (F.col("reinstall_type") == "lost").alias("is_lost"),
        tier.alias("spend_tier"),
        "media_source",
        null_to_zero("revenue_30").cast("double").alias("revenue"),
    )


def _organic_revenue_stats() -> Column:
    n = F.sum("n")
    mean = F.sum(F.col("n") * F.col("mean")) / n
    second_moment = F.sum(F.col("n") * (F.col("spread") + F.col("mean") ** 2)) / n
    return F.struct(
        n.alias("n"), mean.alias("mean"), F.abs(second_moment - mean**2).alias("spread")
    )


def _with_expected_revenue(treated: DataFrame, controls: DataFrame) -> DataFrame:
    """Add each cell's ``expected`` organic revenue and the variance of that estimate (``doubt``).

    Strata with few organic returns are shrunk toward the parent stratum, and those with none fall
    back to it.
    """
    global_stats = controls.agg(_organic_revenue_stats()).scalar()
    estimates = treated.withColumn("own", global_stats).withColumns(
        {"expected": F.col("own.mean"), "doubt": F.col("own.spread") / F.col("own.n")}
    )
    weight = null_to_zero(F.col("own.n") / (F.col("own.n") + _PRIOR_CONTROLS))
    variance_of_mean = null_to_zero(F.col("own.spread") / F.col("own.n"))
    smoothed = {
        "expected": weight * null_to_zero("own.mean")
        + (1 - weight) * F.col("expected"),
        "doubt": weight**2 * variance_of_mean + (1 - weight) ** 2 * F.col("doubt"),
    }
    for keys in _STRATUM_LEVELS:
        level_stats = controls.groupBy(*keys).agg(_organic_revenue_stats().alias("own"))
        estimates = splittable_join(
            estimates.drop("own"), level_stats, keys, "left", nulls_match=True
        )
        estimates = estimates.withColumns(smoothed)
    return estimates


def estimate_channel_uplift(returns: DataFrame) -> DataFrame:
    """Estimate each paid channel's 30-day revenue uplift over comparable organic returns.

    Estimates cover all ``paid_returns`` and are null only if there are no organic returns at all.
    ``matched_returns`` counts those with organic returns in the exact same stratum. The 95%
    confidence interval assumes that returns and strata are independent.
    """
    is_organic = F.lower(F.trim("media_source")) == "organic"
    channel = F.when(~is_organic, F.col("media_source")).alias("media_source")
    cells = returns.groupBy(*STRATUM, channel).agg(
        F.count("*").alias("n"),
        F.avg("revenue").alias("mean"),
        F.var_pop("revenue").alias("spread"),
    )
    cells = stage(cells, "strata")
    is_paid = F.isnotnull("media_source")
    estimates = _with_expected_revenue(cells.filter(is_paid), cells.filter(~is_paid))

    n = F.col("n")
    mean_diff = F.col("mean") - F.col("expected")
    num_paid = F.sum("n")
    uplift = F.sum(n * mean_diff) / num_paid
    paid_sum_squares = (
        F.sum(n * (F.col("spread") + mean_diff * mean_diff))
        - num_paid * uplift * uplift
    )
    std_error = (
        F.sqrt(F.abs(paid_sum_squares) + F.sum(n**2 * F.col("doubt"))) / num_paid
    )
    return estimates.groupBy("media_source").agg(
        num_paid.alias("paid_returns"),
        F.sum(F.when(F.isnotnull("own"), n).otherwise(0)).alias("matched_returns"),
        (F.sum(n * F.col("mean")) / num_paid).alias("revenue_per_return"),
        (F.sum(n * F.col("expected")) / num_paid).alias("organic_per_return"),
        uplift.alias("uplift_per_return"),
        (uplift - _Z_95 * std_error).alias("uplift_low"),
        (uplift + _Z_95 * std_error).alias("uplift_high"),
        F.sum(n * mean_diff).alias("added_revenue"),
    )
