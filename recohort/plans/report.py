"""The per-user attribution ledger of installs and returns, and the monthly cohort report built on it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recohort.functions.labels import collapse_to_other
from recohort.functions.times import month_start
from recohort.operators.groups import summarize_users
from recohort.operators.joins import union_by_name
from recohort.plans.installs import INSTALL_COLUMNS
from recohort.settings import DEFAULTS, Settings
from recohort.sources.schemas import (
    MINUS_PAYER_COLUMNS,
    MINUS_REVENUE_COLUMNS,
    MINUS_HORIZONS,
    PAYER_COLUMNS,
    REPORT_SCHEMA,
    REPORT_GROUP_KEYS,
    REVENUE_COLUMNS,
    USER_KEYS,
)

LEDGER_DIMENSIONS = (
    "app_short",
    "user_id",
    "install_date",
    "first_install_month",
    "country_code",
    "media_source",
    "install_type",
    "reinstall_type",
)
LEDGER_AMOUNTS = (*REVENUE_COLUMNS, *MINUS_REVENUE_COLUMNS)

_PAYER_COLUMN_BY_AMOUNT = dict(
    zip(LEDGER_AMOUNTS, (*PAYER_COLUMNS, *MINUS_PAYER_COLUMNS), strict=True)
)


def is_install() -> Column:
    return F.col("reinstall_type") == "install"


def counts_as_install() -> Column:
    """Return the install count predicate. Hidden returns count only toward payers and revenue."""
    return F.col("reinstall_type") != "hidden"


def payer_conditions(revenue_columns: Sequence[str]) -> dict[str, Column]:
    """Map the payer count column of each revenue column to the predicate for a paying row."""
    return {_PAYER_COLUMN_BY_AMOUNT[name]: F.col(name) > 0 for name in revenue_columns}


def union_ledger_branches(installs: DataFrame, returns: DataFrame) -> DataFrame:
    """Union install revenue and reinstall revenue. Only return rows have a ``return_number``."""
    install_rows = installs.select(*INSTALL_COLUMNS, *REVENUE_COLUMNS).withColumns(
        {
            "first_install_month": month_start("install_date"),
            "install_type": F.lit("install"),
            "reinstall_type": F.lit("install"),
        }
    )
    return_rows = returns.withColumn(
        "first_install_month", month_start("first_install_time")
    )
    return union_by_name([install_rows, return_rows]).select(
        *LEDGER_DIMENSIONS, *REVENUE_COLUMNS, "return_number"
    )


def with_first_return_revenue(ledger: DataFrame) -> DataFrame:
    """Add the minus columns: the user's first-return revenue on install rows, zero on return rows.

    Also adds a ``has_returned`` flag. A user has one install and at most one return per day, so
    window partitions are small, and the report's aggregation reuses the window's shuffle.
    """
    user_window = Window.partitionBy(*USER_KEYS)
    is_first_return = F.col("return_number") == 1
    new_columns = {"has_returned": F.count("return_number").over(user_window) > 0}
    for name, horizon in zip(MINUS_REVENUE_COLUMNS, MINUS_HORIZONS, strict=True):
        first_return_revenue = F.max(
            F.when(is_first_return, F.col(f"revenue_{horizon}"))
        ).over(user_window)
        new_columns[name] = F.when(is_install(), first_return_revenue).otherwise(0)
    return ledger.withColumns(new_columns)


def build_attribution_ledger(installs: DataFrame, returns: DataFrame) -> DataFrame:
    """Build the ledger, with one row per install and per eligible return.

    Revenue is not netted: a purchase may be attributed to both an install and a return, and the
    minus columns hold the amount that consumers should subtract.
    """
    ledger = with_first_return_revenue(union_ledger_branches(installs, returns))
    return ledger.select(*LEDGER_DIMENSIONS, *LEDGER_AMOUNTS)


def with_report_group(ledger: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the ledger rows with the report's seven grouping dimensions."""
    return ledger.withColumns(
        {
            "install_month": month_start("install_date"),
            "country_code": collapse_to_other(
                F.col("country_code"), settings.countries
            ),
            "media_source": collapse_to_other(F.col("media_source"), settings.channels),
        }
    )


def cohort_report(ledger: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Aggregate installs, payers and revenue by app, month, country, channel, inactivity and return type.

    The counts are distinct users per group and are not additive across groups.
    """
    report = summarize_users(
        with_report_group(ledger, settings),
        REPORT_GROUP_KEYS,
        users={"installs": counts_as_install(), **payer_conditions(LEDGER_AMOUNTS)},
        sums={name: name for name in LEDGER_AMOUNTS},
    )
    return report.select(REPORT_SCHEMA.names)
