"""Test join keys that are hot on both sides, where a naive join would produce billions of rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from recohort.insights.last_touch import last_touch_revenue
from recohort.insights.multi_touch import multi_touch_revenue
from recohort.insights.touches import Touches
from recohort.operators.joins import empty_dataframe, union_by_name
from recohort.operators.periods import Period
from recohort.plans.installs import install_revenue
from recohort.plans.spend import LinkedPurchases
from recohort.sources.scratch import stage
from tests.support import assert_same_rows

SIZE = 60_000


@pytest.fixture
def rows(spark):
    """A DataFrame factory. Row n is n minutes into the year; user and player IDs default to n."""

    def make_df(*columns, user=None, player=None):
        time = F.expr("TIMESTAMP_NTZ '2022-01-01' + id * INTERVAL 1 MINUTE")
        exprs = {
            "app_short": F.lit("g0_as"),
            "user_id": F.coalesce(F.lit(user), F.col("id").cast("string")),
            "player_id": F.coalesce(F.lit(player), F.col("id").cast("string")),
            "install_date": time.cast("date"),
            "install_time": time,
            "created": time,
            "country_code": F.lit("US"),
            "media_source": F.when(F.col("id") % 2 == 0, "even").otherwise("odd"),
            "revenue_usd": F.lit(1.0),
            "weight": F.lit(1),
        }
        return stage(
            spark.range(SIZE).withColumns(exprs).select("app_short", *columns), "rows"
        )

    return make_df


def test_revenue_when_all_users_share_one_player_id(rows):
    purchases = rows("player_id", "created", "revenue_usd", player="shared")
    linked = LinkedPurchases(
        rows("user_id", "player_id", "weight", player="shared"), purchases
    )
    episodes = rows("user_id", "install_date", "install_time")
    totals = linked.totals(episodes, {"revenue": Period.following("install_time", 365)})
    expected = [(str(n), float(SIZE - n)) for n in range(SIZE)]
    assert_same_rows(totals.select("user_id", "revenue"), expected)

    install_cols = (
        "user_id",
        "install_date",
        "country_code",
        "media_source",
        "player_id",
        "weight",
    )
    revenue = install_revenue(rows(*install_cols, player="shared"), purchases)
    assert_same_rows(revenue.groupBy("revenue_all").count(), [(float(SIZE), SIZE)])


def test_attribution_when_all_players_share_two_users_with_identical_events(
    spark, rows
):
    users = "shared", "also shared"
    events = union_by_name(
        rows("user_id", "install_time", "media_source", user=user) for user in users
    )
    touches = Touches(
        events, union_by_name(rows("user_id", "player_id", user=user) for user in users)
    )
    purchases = rows("player_id", "created", "revenue_usd")

    schema = "app_short string, player_id string, install_datetime timestamp_ntz"
    last_touch_df = last_touch_revenue(
        touches, empty_dataframe(spark, f"{schema}, media_source string"), purchases
    )
    expected_last_touch = [("even", SIZE / 2), ("odd", SIZE / 2)]
    assert_same_rows(
        last_touch_df.groupBy("media_source").sum("revenue"), expected_last_touch
    )

    # Revenue from purchase n is split equally across touches 0 through n.
    even_revenue = sum((n // 2 + 1) / (n + 1) for n in range(SIZE))
    expected = [("even", SIZE, even_revenue), ("odd", SIZE - 1, SIZE - even_revenue)]
    multi_touch_df = multi_touch_revenue(touches, purchases)
    assert_same_rows(
        multi_touch_df.select("media_source", "assisted_purchases", "revenue"), expected
    )
