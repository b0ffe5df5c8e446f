"""Install cohort analyses: revenue, lifetime value and time to return."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recohort.functions.money import decimals_to_doubles, null_to_zero, total
from recohort.functions.times import days_between, month_start
from recohort.operators.groups import summarize_users
from recohort.operators.skew import estimate_num_partitions
from recohort.plans.events import daily_returns
from recohort.plans.report import (
    counts_as_install,
    is_install,
    payer_conditions,
    union_ledger_branches,
    with_first_return_revenue,
)
from recohort.sources.schemas import (
    MINUS_REVENUE_COLUMNS,
    MINUS_HORIZONS,
    PLAYER_KEYS,
    USER_KEYS,
)
from recohort.sources.scratch import stage

COHORT_KEY = ("app_short", "install_month")
RETURN_HORIZONS = (30, 90, 180, 365)

# The bit set in the rolled_up bitmask when a dimension is excluded from the grouping set.
_ROLLUP_BITS = {"app_short": 4, "install_year": 2, "reinstall_type": 1}


def _with_install_month(installs: DataFrame) -> DataFrame:
    return installs.withColumn("install_month", month_start("install_date"))


def net_install_revenue(installs: DataFrame, returns: DataFrame) -> DataFrame:
    """Compute revenue per cohort and channel, net of the revenue from each user's first return.

    A return's horizons start later than the install's, so a net value can be negative.
    """
    entries = with_first_return_revenue(
        union_ledger_branches(installs, returns)
    ).filter(is_install())
    net_revenue = {
        f"net_{horizon}": null_to_zero(f"revenue_{horizon}")
        - null_to_zero(deduction_column)
        for horizon, deduction_column in zip(
            MINUS_HORIZONS, MINUS_REVENUE_COLUMNS, strict=True
        )
    }
    cohorts = _with_install_month(entries).groupBy(*COHORT_KEY, "media_source")
    return cohorts.agg(
        F.count("user_id").alias("installs"),
        F.count_if("has_returned").alias("returned_users"),
        total("revenue_all").alias("gross_all"),
        *[total(amount).alias(name) for name, amount in net_revenue.items()],
    )


def cohort_rollup(ledger: DataFrame) -> DataFrame:
    """Compute subtotals for every grouping set of app, year and type, with distinct user counts.

    A user has at most one ledger row per app and day, so rows are repartitioned by user once and
    their eight exploded copies are aggregated within each partition. A task holds all its copies in
    memory, so the partition count scales with the ledger size.
    """
    revenue_columns = ("revenue_30", "revenue_all")
    entries = stage(
        ledger.select(*USER_KEYS, "install_date", "reinstall_type", *revenue_columns),
        "ledger",
    )
    exploded = entries.repartition(
        estimate_num_partitions(entries), "user_id"
    ).withColumns(
        {
            "install_year": F.year("install_date").cast("long"),
            "installed": counts_as_install(),
            "rolled_up": F.explode(
                F.lit(list(range(2 ** len(_ROLLUP_BITS)))).cast("array<long>")
            ),
        }
    )
    dimensions = {
        name: F.when(F.col("rolled_up").bitwiseAND(bit) == 0, F.col(name))
        for name, bit in _ROLLUP_BITS.items()
    }
    return summarize_users(
        exploded.withColumns(dimensions),
        ["rolled_up", *dimensions],
        users={"installs": F.col("installed"), **payer_conditions(revenue_columns)},
        sums={name: name for name in revenue_columns},
    )


def ltv_curve(members: DataFrame, purchases: DataFrame, last_month: date) -> DataFrame:
    """Compute payers, revenue and cumulative revenue per user by cohort and age in months.

    Members are counted per player and purchases summed per month before the join, which limits each
    player's fan-out to install months times purchase months.
    """
    players = (
        _with_install_month(members)
        .groupBy(*PLAYER_KEYS, "install_month")
        .agg(F.count("*").alias("users"))
    )
    monthly_spend = purchases.groupBy(
        *PLAYER_KEYS, month_start("created").alias("month")
    )
    monthly_spend = monthly_spend.agg(F.sum("revenue_usd").alias("spend"))
    cohort_revenue = players.join(monthly_spend, list(PLAYER_KEYS)).groupBy(
        *COHORT_KEY, "month"
    )
    cohort_revenue = cohort_revenue.agg(
        F.sum(F.when(F.col("spend") > 0, F.col("users"))).alias("payers"),
        F.sum(F.col("spend") * F.col("users")).alias("revenue"),
    )

    max_age = F.months_between(F.lit(last_month), "install_month").cast("long")
    month_spine = (
        players.filter(F.col("install_month") <= last_month)
        .groupBy(*COHORT_KEY)
        .agg(F.sum("users").alias("cohort_users"))
        .withColumn("age_months", F.explode(F.sequence(F.lit(0), max_age)))
        .withColumn(
            "month", F.add_months("install_month", F.col("age_months").cast("int"))
        )
    )
    cumulative_revenue = F.sum("revenue").over(
        Window.partitionBy(*COHORT_KEY).orderBy("age_months")
    )
    curve = (
        month_spine.join(cohort_revenue, [*COHORT_KEY, "month"], "left")
        .withColumns({name: null_to_zero(name) for name in ("payers", "revenue")})
        .select(*COHORT_KEY, "age_months", "cohort_users", "payers", "revenue")
        .withColumn("cumulative_revenue", cumulative_revenue)
    )
    revenue_per_user = F.col("cumulative_revenue") / F.col("cohort_users")
    return decimals_to_doubles(curve).withColumn("revenue_per_user", revenue_per_user)


def fit_ltv_curves(
    curves: DataFrame, months: int = 24, min_points: int = 3
) -> DataFrame:
    """Regress each cohort's revenue per user on ln(1 + age) and project it to ``months`` months."""
    y = F.col("revenue_per_user")
    x = F.log1p("age_months")
    fits = curves.groupBy(*COHORT_KEY, "cohort_users").agg(
        F.count("*").alias("points"),
        F.regr_intercept(y, x).alias("intercept"),
        F.regr_slope(y, x).alias("slope"),
    )
    return (
        fits.filter(F.col("points") >= min_points)
        .withColumn(
            "projected_per_user", F.col("intercept") + F.col("slope") * math.log(months)
        )
        .withColumn(
            "projected_revenue", F.col("projected_per_user") * F.col("cohort_users")
        )
    )


def with_days_to_return(
    members: DataFrame, events: DataFrame, at_least: int = 1
) -> DataFrame:
    """Add ``days_to_return``: days to the first event ``at_least`` or more days after install."""
    return_dates = daily_returns(events).select(
        *USER_KEYS, F.col("install_date").alias("return_date")
    )
    age_days = days_between("install_date", "return_date")
    days_to_return = F.min(F.when(age_days >= at_least, age_days)).alias(
        "days_to_return"
    )
    return (
        members.join(return_dates, list(USER_KEYS), "left")
        .groupBy(*members.columns)
        .agg(days_to_return)
    )


def return_rates(members: DataFrame, events: DataFrame) -> DataFrame:
    """Count the users per cohort and channel who reinstalled within each horizon and overall."""
    days_to_return = F.col("days_to_return")
    cohorts = _with_install_month(with_days_to_return(members, events)).groupBy(
        *COHORT_KEY, "media_source"
    )
    return cohorts.agg(
        F.count("*").alias("cohort_users"),
        *[
            F.count_if(days_to_return <= days).alias(f"returned_{days}")
            for days in RETURN_HORIZONS
        ],
        F.count(days_to_return).alias("returned_ever"),
    )


def return_survival(members: DataFrame, events: DataFrame, last_day: date) -> DataFrame:
    """Estimate the Kaplan-Meier survival curve of days to reinstall for each app.

    Members who have not returned by ``last_day`` are right-censored on that day.
    """
    observed_days = days_between("install_date", F.lit(last_day))
    has_returned = F.coalesce(F.col("days_to_return") <= observed_days, F.lit(False))
    durations = with_days_to_return(members, events).groupBy(
        "app_short", F.least("days_to_return", observed_days).alias("duration_days")
    )
    durations = durations.agg(
        F.count_if(has_returned).alias("returned"),
        F.count_if(~has_returned).alias("censored"),
    )
    app_window = Window.partitionBy("app_short")
    exit_count = F.col("returned") + F.col("censored")
    at_risk = F.sum(exit_count).over(app_window.orderBy(F.desc("duration_days")))
    conditional_survival = 1 - F.col("returned") / F.col("at_risk")
    survival = F.product(conditional_survival).over(app_window.orderBy("duration_days"))
    risk_table = durations.select(
        "app_short", "duration_days", at_risk.alias("at_risk"), "returned", "censored"
    )
    return risk_table.withColumn("survival", survival)
