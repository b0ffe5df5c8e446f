"""Hand-calculated test cases that catch logic errors shared by a query and its SQL equivalent."""

from __future__ import annotations

from datetime import date

import pytest

from recohort.plans.dataset import Dataset
from recohort.plans.timeline import return_intervals
from recohort.queries import all_queries
from recohort.settings import Settings
from tests.support import assert_same_rows, at, epoch_seconds, write_inputs

APP_ID = "g0_as"
RUN_TIMESTAMP = at("2023-11-01")
SETTINGS = Settings(run_date=RUN_TIMESTAMP.date())
PARTNERS = [(1, "organic"), (2, "vungle_int")]


def day(time_str):
    return at(f"2021-{time_str}")


def event(
    user_id, event_time, channel="organic", country="US", app=APP_ID, logged=None
):
    logged = day(logged or event_time)
    return (
        app,
        user_id,
        country,
        str(day(event_time)),
        str(logged),
        channel,
        logged.date().replace(day=1),
    )


def make_retargeting_row(user_id, event_time, channel, conversion_type):
    month = day(event_time).date().replace(day=1)
    return (
        APP_ID,
        user_id,
        "US",
        str(day(event_time)),
        channel,
        conversion_type,
        "install",
        month,
    )


def snapshot(user_id, snapshot_date, last_active):
    return (
        APP_ID,
        user_id,
        epoch_seconds(day(last_active)) * 1000 + 789,
        epoch_seconds(day(snapshot_date)),
    )


def make_user_record(user_id, event_time, last_active, channel=None, country="GB"):
    return (
        APP_ID,
        user_id,
        day(event_time).date(),
        day(event_time),
        country,
        channel,
        last_active and day(last_active),
    )


def install(user_number, install_time, country="US", partner_id=1):
    return (
        APP_ID,
        f"u{user_number}",
        f"p{user_number}",
        install_time,
        country,
        partner_id,
    )


def links(*user_numbers):
    return [(f"u{number}", APP_ID, f"p{number}") for number in user_numbers]


@pytest.fixture(scope="module")
def three_users(spark, tmp_path_factory):
    """u1 reinstalls twice, u2 is lost, and u3 has a hidden reinstall and a re-engagement."""
    purchases = [
        ("p1", "01-09 12:00", 1.0),  # Before the install
        (
            "p1",
            "01-17 00:30",
            2.0,
        ),  # On calendar day 7, but less than 7 * 24 hours after install
        ("p1", "03-10 08:00", 4.0),  # On the return date, before the return timestamp
        ("p1", "03-17 23:00", 8.0),  # On day 7 after the return
        ("p1", "07-01 09:00", 16.0),  # Exactly on the episode boundary (switch_date)
        ("p2", "05-06 08:00", 32.0),  # Matched only through the identities table
        ("p3", "06-02 10:00", 64.0),  # During the hidden reinstall episode
        ("p3", "06-20 10:00", 128.0),  # After the re-engagement
    ]
    tables = {
        "partners": PARTNERS,
        "users": [
            install(1, day("01-10 10:00")),
            install(3, day("02-01 09:00"), "GB", 2),
        ],
        "identities": links(1, 2, 3),
        "paid_reinstalls": [event("u1", "03-10 12:00", "restricted")],
        "organic_reinstalls": [
            event("u1", "03-10 18:00"),
            event("u2", "05-05 08:00", country="JP"),
        ],
        "retargeting_conversions": [
            make_retargeting_row("u1", "07-01 09:00", "moloco_int", "reattribution"),
            make_retargeting_row("u1", "08-01 09:00", "moloco_int", "re-engagement"),
        ],
        "activity_snapshots": [
            snapshot("u1", "03-10", "01-20 12:00"),
            snapshot("u1", "07-01", "03-25 12:00"),
        ],
        "hidden_reinstalls": [make_user_record("u3", "06-01 10:00", "03-20")],
        "reengagements_attributed": [
            make_user_record("u3", "06-10 10:00", "06-05", "liftoff_int")
        ],
        "purchases": [
            (APP_ID, player_id, day(time), amount)
            for player_id, time, amount in purchases
        ],
    }
    return Dataset(
        spark, write_inputs(tmp_path_factory.mktemp("three_users"), tables), SETTINGS
    )


def test_timeline(three_users):
    columns = [
        "user_id",
        "install_time",
        "last_active",
        "switch_date",
        "reinstall_type",
    ]
    expected = [
        ("u1", day("03-10 12:00"), day("01-20 12:00"), day("07-01 09:00"), "normal"),
        ("u1", day("07-01 09:00"), day("03-25 12:00"), RUN_TIMESTAMP, "normal"),
        ("u2", day("05-05 08:00"), at("2020-11-05"), RUN_TIMESTAMP, "lost"),
        ("u3", day("06-01 10:00"), day("03-20"), day("06-10 10:00"), "hidden"),
        ("u3", day("06-10 10:00"), day("06-05"), RUN_TIMESTAMP, "re-engagement"),
    ]
    assert_same_rows(three_users.timeline.select(columns), expected)


def test_report(three_users):
    def make_report_row(
        month,
        first_install_month,
        dimensions,
        installs,
        revenue,
        deductions=(0, 0, 0, 0),
    ):
        months = [
            number and date(2021, number, 1) for number in (month, first_install_month)
        ]
        measures = [installs]
        for amounts in (revenue, deductions):
            measures += [int(amount > 0) for amount in amounts] + list(
                map(float, amounts)
            )
        return (APP_ID, *months, *dimensions.split("|"), *measures)

    expected = [
        make_report_row(
            1,
            1,
            "US|organic|install|install",
            1,
            [1, 3, 15, 31, 31, 31],
            [12, 12, 12, 24],
        ),
        make_report_row(
            2,
            2,
            "Other|vungle_int|install|install",
            1,
            [0, 0, 0, 192, 192, 192],
            [64] * 4,
        ),
        make_report_row(
            3, 1, "US|Facebook Ads|30-59|normal", 1, [12, 12, 12, 12, 12, 24]
        ),
        make_report_row(5, None, "JP|organic|180+|lost", 1, [32] * 6),
        make_report_row(6, 2, "Other|Other|60-89|hidden", 0, [64] * 6),
        make_report_row(7, 1, "US|moloco_int|90-179|normal", 1, [16] * 6),
    ]
    assert_same_rows(three_users.report, expected)


def result(dataset, query_name):
    return all_queries()[query_name](
        dataset.spark, dataset.inputs.folder, dataset.settings
    ).drop("app_short")


def test_revenue_reconciliation(three_users):
    # Row count, booked revenue, install only, return only, both, neither, and the two credited totals.
    monthly_totals = {
        1: (2, 3, 3, 0, 0, 0, 3, 0),
        3: (2, 12, 4, 0, 8, 0, 12, 8),
        5: (1, 32, 0, 32, 0, 0, 0, 32),
        6: (2, 192, 128, 0, 64, 0, 192, 64),
        7: (1, 16, 0, 0, 16, 0, 16, 32),
    }
    expected = [
        (date(2021, month, 1), row_count, *map(float, sums))
        for month, (row_count, *sums) in monthly_totals.items()
    ]
    assert_same_rows(result(three_users, "revenue_reconciliation"), expected)


def test_return_survival(three_users):
    # u1 returns after 59 days. No feed reports a return for u3, who is censored at 2023-10-31.
    expected = [(59, 2, 1, 0, 0.5), (1002, 1, 0, 1, 0.5)]
    assert_same_rows(result(three_users, "return_survival"), expected)


def test_cohort_ltv_curve(three_users):
    ltv_df = result(three_users, "cohort_ltv_curve")
    revenue_rows = [
        (1, 0, 3.0, 3.0),
        (1, 2, 12.0, 15.0),
        (1, 6, 16.0, 31.0),
        (2, 4, 192.0, 192.0),
    ]
    expected = [
        (date(2021, month, 1), age, 1, 1, revenue, ltv, ltv)
        for month, age, revenue, ltv in revenue_rows
    ]
    assert_same_rows(ltv_df.filter("revenue != 0"), expected)
    assert ltv_df.count() == 34 + 33


def test_snapshot_comebacks(three_users):
    expected = [("u1", day("07-01"), day("01-20 12:00"), day("03-25 12:00"), 64, True)]
    assert_same_rows(result(three_users, "snapshot_comebacks"), expected)


def test_timeline_audit(three_users):
    counts = [
        ("normal", 2, 1),
        ("lost", 1, 1),
        ("hidden", 1, 0),
        ("re-engagement", 1, 1),
    ]
    expected = [
        (reinstall_type, episodes, 0, open_episodes, 0, 0, 0, 0)
        for reinstall_type, episodes, open_episodes in counts
    ]
    assert_same_rows(result(three_users, "timeline_audit"), expected)


def test_return_retention(three_users):
    # The July snapshot shows that u1 was last active 15 days after the March return.
    observed_df = result(three_users, "return_retention").filter("observed_1 > 0")
    expected = (
        date(2021, 3, 1),
        "Facebook Ads",
        "30-59",
        1,
        1,
        1,
        1.0,
        1,
        1,
        1.0,
        1,
        0,
        0.0,
    )
    assert_same_rows(observed_df, [expected])


@pytest.fixture(scope="module")
def edges(spark, tmp_path_factory):
    """Build a dataset with one user for each edge case tested below."""
    early_install_time = at("2020-06-01")
    tables = {
        "partners": PARTNERS,
        "users": [
            *[install(number, early_install_time) for number in (1, 6, 7, 8, 9, 10)],
            install(7, day("02-01")),
            install(11, day("09-01")),
        ],
        "identities": [
            *links(1, 3, 4, 5, 6, 6, 7, 8, 9, 10, 11, 12, 13),
            ("u5", "g1_gp", "p1"),
            ("u5", "g1_gp", None),
        ],
        "paid_reinstalls": [
            event("u1", "03-01 09:00"),
            event("u3", "03-01 09:00", app="g1_gp"),
            event("u3", "03-01 10:00"),
            event("u4", "01-31 09:00", logged="02-01 09:00"),
            event("u5", "03-01 09:00"),
            event("u8", "03-01 09:00"),
            event("u9", "03-01 09:00"),
            event("u12", "03-01 09:00"),
            event("u12", "04-01 09:00"),
        ],
        "activity_snapshots": [
            *[snapshot(user_id, "03-01", "01-01") for user_id in ("u1", "u9", "u12")],
            snapshot("u4", "01-31", "01-01"),
            snapshot("u8", "02-28", "01-01"),
        ],
        "hidden_reinstalls": [
            make_user_record("u1", "03-01 15:00", "01-01"),
            make_user_record("u1", "04-01 15:00", "01-01"),
            *[
                make_user_record(user_id, "06-01 10:00", "01-01")
                for user_id in ("u6", "u7", "u11", "u13")
            ],
            make_user_record("u10", "06-01 10:00", None),
            make_user_record("u10", "07-01 00:01", "06-02"),
            make_user_record("u10", "08-01 00:01", "07-02 23:59"),
        ],
        "reengagements_attributed": [make_user_record("u9", "03-01 08:00", "01-01")],
        "reengagements_direct": [make_user_record("u2", "05-01 10:00", "01-01")] * 3,
        "purchases": [
            (APP_ID, "p6", day("06-02"), 5.0),
            (APP_ID, "p7", day("06-02"), 5.0),
            (APP_ID, "p7", day("06-03"), -5.0),
        ],
    }
    return Dataset(
        spark, write_inputs(tmp_path_factory.mktemp("edges"), tables), SETTINGS
    )


@pytest.fixture(scope="module")
def rows(edges):
    """Return a function that looks up a user's rows in a named result, ordered by install date."""
    result_names = ("returns", "timeline", "reinstall_revenue", "install_revenue")
    results = {
        name: getattr(edges, name).orderBy("install_date").collect()
        for name in result_names
    }
    return lambda name, user_id: [
        row for row in results[name] if row.user_id == user_id
    ]


def test_episode_ends_at_dropped_same_day_return(rows):
    assert [row.switch_date for row in rows("timeline", "u1")] == [
        day("03-01 15:00"),
        RUN_TIMESTAMP,
    ]


def test_duplicate_records_produce_two_intervals_unless_deduplicated_first(edges):
    direct_df = edges.inputs.table("reengagements_direct")
    for dedupe_first, expected_ends in (
        (False, [day("05-01 10:00"), RUN_TIMESTAMP]),
        (True, [RUN_TIMESTAMP]),
    ):
        intervals = return_intervals(
            direct_df, RUN_TIMESTAMP.date(), dedupe_first
        ).collect()
        assert sorted(row.switch_date for row in intervals) == expected_ends


def test_lost_returns_are_deduplicated_by_user_and_day_across_apps(rows):
    (row,) = rows("returns", "u3")
    assert (row.app_short, row.reinstall_type) == ("g1_gp", "lost")


def test_event_in_next_month_partition_can_be_lost_but_not_normal(rows):
    assert [row.reinstall_type for row in rows("returns", "u4")] == ["lost"]


def test_lost_return_has_one_row_per_unknown_or_null_player(rows):
    assert [row.reinstall_type for row in rows("returns", "u5")] == ["lost", "lost"]


def test_duplicate_identity_link_doubles_episode_revenue(rows):
    assert [row.revenue_all for row in rows("reinstall_revenue", "u6")] == [10.0]


def test_cohort_uses_first_install_in_range_and_return_uses_first_overall(rows):
    assert [row.install_date for row in rows("install_revenue", "u7")] == [
        date(2021, 2, 1)
    ]
    assert [row.first_install_time for row in rows("reinstall_revenue", "u7")] == [
        at("2020-06-01")
    ]


def test_revenue_is_zero_when_refunded_and_null_without_purchases(rows):
    assert [row.revenue_7 for row in rows("reinstall_revenue", "u7")] == [0.0]
    assert [row.revenue_7 for row in rows("reinstall_revenue", "u1")] == [None, None]


def test_previous_day_snapshot_does_not_match_reinstall(rows):
    assert rows("returns", "u8") == []


def test_earlier_same_day_reengagement_excludes_reinstall_from_report(rows):
    assert [row.reinstall_type for row in rows("timeline", "u9")] == ["re-engagement"]
    assert rows("reinstall_revenue", "u9") == []


def test_eligibility_requires_30_calendar_days_of_inactivity(rows):
    assert [row.install_date for row in rows("reinstall_revenue", "u10")] == [
        date(2021, 8, 1)
    ]


@pytest.mark.parametrize("user", ["u11", "u13"])
def test_hidden_return_without_prior_install_is_ineligible(rows, user):
    assert len(rows("timeline", user)) == 1
    assert rows("reinstall_revenue", user) == []


def test_user_with_normal_reinstall_is_never_classified_as_lost(rows):
    assert [row.reinstall_type for row in rows("returns", "u12")] == ["normal"]
