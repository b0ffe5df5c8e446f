"""Reconciliation of booked purchases against the revenue credited in the report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recohort.functions.money import null_to_zero, total
from recohort.functions.times import min_timestamp, month_start
from recohort.operators.joins import known, splittable_join, union_by_name
from recohort.operators.ordered import SUM, with_running_aggregates
from recohort.operators.skew import HotKeys
from recohort.plans.returns import episode_periods
from recohort.sources.schemas import PLAYER_KEYS, USER_KEYS
from recohort.sources.scratch import stage


def _claim_count_deltas(
    install_players: DataFrame, eligible_returns: DataFrame, credited_links: DataFrame
) -> DataFrame:
    """Return timestamped deltas to each player's install and return attribution claim counts."""
    weight = F.col("weight")
    period = episode_periods()["revenue_all"]
    install_deltas = install_players.filter(known(*PLAYER_KEYS)).select(
        *PLAYER_KEYS, min_timestamp().alias("at"), weight.alias("installs")
    )
    start_delta = F.struct(period.start.alias("at"), weight.alias("returns"))
    end_delta = F.struct(period.end.alias("at"), (-weight).alias("returns"))
    episodes = splittable_join(
        eligible_returns.filter(period.start < period.end), credited_links, USER_KEYS
    )
    return union_by_name(
        [
            install_deltas,
            episodes.select(*PLAYER_KEYS, F.inline(F.array(start_delta, end_delta))),
        ]
    )


def reconcile_revenue(
    purchases: DataFrame,
    install_players: DataFrame,
    eligible_returns: DataFrame,
    credited_links: DataFrame,
) -> DataFrame:
    """Sum the revenue credited to installs, returns, both and neither, per app and month.

    ``install_players`` maps installs to players, and ``credited_links`` does so for returns. The
    number of attribution claims on a purchase is a running sum of the preceding start and end
    deltas, which avoids a range join between purchases and episodes.
    """
    deltas = stage(
        _claim_count_deltas(install_players, eligible_returns, credited_links),
        "claim_changes",
    )
    purchase_events = purchases.withColumns(
        {"at": F.coalesce("created", min_timestamp()), "is_purchase": F.lit(True)}
    )
    events = union_by_name([purchase_events, deltas])
    aggregates = {"installs": SUM, "returns": SUM}
    with_claims = with_running_aggregates(
        events, PLAYER_KEYS, ["at"], aggregates, HotKeys.find(events, PLAYER_KEYS)
    )

    amount = F.col("revenue_usd")
    has_install = null_to_zero("installs") > 0
    has_return = null_to_zero("returns") > 0
    categories = {
        "install_only": has_install & ~has_return,
        "return_only": has_return & ~has_install,
        "credited_both": has_install & has_return,
        "uncredited": ~has_install & ~has_return,
    }
    return (
        with_claims.filter("is_purchase")
        .groupBy("app_short", month_start("created").alias("purchase_month"))
        .agg(
            F.count("*").alias("purchase_rows"),
            total(amount).alias("booked"),
            *[
                total(F.when(cond, amount)).alias(name)
                for name, cond in categories.items()
            ],
            total(amount * F.col("installs")).alias("install_credit"),
            total(amount * F.col("returns")).alias("return_credit"),
        )
    )
