"""Audits of the cohort report: the "Other" bucket, cohort maturity and double counting."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recohort.functions.money import total
from recohort.functions.times import days_between, month_start, run_time
from recohort.operators.groups import summarize_users
from recohort.operators.joins import splittable_join, union_by_name
from recohort.plans.report import is_install
from recohort.settings import HORIZONS, Settings
from recohort.sources.schemas import REPORT_GROUP_KEYS


def other_bucket_breakdown(ledger: DataFrame, settings: Settings) -> DataFrame:
    """Return user counts and revenue for each country and channel in the "Other" bucket.

    This surfaces values such as ``GB``, misspelled channels and the masked install channel, and
    helps decide which values to add to the report's allowlists.
    """
    allowlists = {"country_code": settings.countries, "media_source": settings.channels}
    dimension_structs = [
        F.struct(
            F.lit(name).alias("dimension"),
            F.col(name).alias("value"),
            F.coalesce(F.col(name).isin(list(values)), F.lit(False)).alias("is_listed"),
        )
        for name, values in allowlists.items()
    ]
    return summarize_users(
        ledger.select("*", F.inline(F.array(*dimension_structs))).filter(
            ~F.col("is_listed")
        ),
        ["dimension", "value", "reinstall_type"],
        users={"user_count": F.lit(True)},
        sums={"revenue_all": "revenue_all"},
    )


def horizon_maturity(ledger: DataFrame, run_date: date) -> DataFrame:
    """Return total and mature row counts and revenue per app, month, type and horizon.

    A row is mature once its horizon has elapsed. The report shows revenue to date for immature
    rows, which can look like a decline, so only fully mature cohorts are comparable.
    """
    horizon_structs = [
        F.struct(
            F.lit(days).alias("horizon_days"), F.col(f"revenue_{days}").alias("revenue")
        )
        for days in HORIZONS
    ]
    # The horizon excludes day N for installs and includes it for returns.
    required_days = F.col("horizon_days") + F.when(is_install(), 0).otherwise(1)
    is_mature = days_between("install_date", F.lit(run_date)) >= required_days
    month = month_start("install_date").alias("install_month")
    return (
        ledger.select("*", F.inline(F.array(*horizon_structs)))
        .groupBy("app_short", month, "reinstall_type", "horizon_days")
        .agg(
            F.count("*").alias("ledger_rows"),
            F.count_if(is_mature).alias("mature_rows"),
            total("revenue").alias("revenue"),
            total(F.when(is_mature, F.col("revenue"))).alias("mature_revenue"),
        )
    )


def compute_overcount(report: DataFrame, deduped_report: DataFrame) -> DataFrame:
    """Return each group's payers, revenue and per-metric excess over the deduplicated report."""
    metrics = report.drop(*REPORT_GROUP_KEYS, "installs").columns
    baseline = deduped_report.select(
        *REPORT_GROUP_KEYS, F.struct(*metrics).alias("once")
    )
    diff_cols = [
        (F.col(name) - F.col("once")[name]).alias(f"extra_{name}") for name in metrics
    ]
    joined = splittable_join(report, baseline, REPORT_GROUP_KEYS, nulls_match=True)
    return joined.select(*REPORT_GROUP_KEYS, "payers_all", "revenue_all", *diff_cols)


def published_totals(
    timeline: DataFrame, report: DataFrame, run_date: date
) -> DataFrame:
    """Summarize one run date's timeline and report by app and reinstall type."""
    is_open = (F.col("switch_date") == run_time(run_date)).alias("is_open")
    combined = union_by_name(
        [timeline.select("app_short", "reinstall_type", is_open), report]
    )
    return combined.groupBy(
        F.lit(run_date).alias("run_date"), "app_short", "reinstall_type"
    ).agg(
        F.count("is_open").alias("episodes"),
        F.count_if("is_open").alias("open_episodes"),
        F.count("installs").alias("report_rows"),
        *[
            total(name).alias(name)
            for name in ("installs", "revenue_30", "revenue_all")
        ],
    )
