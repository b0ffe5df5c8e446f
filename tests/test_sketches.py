"""Compare sketches with exact results on edge cases and on data large enough to be approximated."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from recohort.sketches import distinct, frequent, quantiles, queries
from recohort.sources.table import Table
from tests.support import assert_same_rows, make_dataframe, sql_rows


def is_near(estimate, expected):
    return abs(estimate - expected) <= max(2, 0.05 * expected) and (
        expected > 0 or estimate == 0
    )


def is_percentile(value, percent, values, slack):
    low_rank = sum(x < value for x in values)
    high_rank = sum(x <= value for x in values)
    within_upper_bound = low_rank <= (percent + slack) / 100 * len(values)
    return (
        high_rank > low_rank
        and within_upper_bound
        and high_rank >= (percent - slack) / 100 * len(values)
    )


def index_by_key(rows, num_key_cols):
    return {tuple(row[:num_key_cols]): tuple(row[num_key_cols:]) for row in rows}


@pytest.fixture(scope="module")
def crowd(spark):
    """Events for 300,000 users: channel a has the first 200,000 and channel b the last 200,000."""
    row_id = F.col("id")
    user_id = F.when(row_id < 200_000, row_id).otherwise(row_id - 100_000)
    day = F.date_add(F.lit("2022-12-01").cast("date"), (row_id / 10_000).cast("int"))
    return spark.range(400_000).select(
        F.lit("g0_as").alias("app_short"),
        user_id.cast("string").alias("user_id"),
        day.alias("install_date"),
        day.cast("timestamp_ntz").alias("install_time"),
        F.when(row_id < 200_000, "a").otherwise("b").alias("media_source"),
    )


def test_returning_users_per_period(spark, odd):
    exact_sql = """-- uses: usable_events
        SELECT app_short, period, count(*), count(DISTINCT user_id)
        FROM (
            SELECT *, unnest([strftime(install_time, '%Y-%m'), year(install_time)::TEXT, 'all'])
                          AS period
            FROM usable_events
        )
        GROUP BY ALL
    """
    actual = index_by_key(queries.approx_returning_users(spark, odd).collect(), 2)
    expected = index_by_key(sql_rows(odd, exact_sql), 2)
    assert actual.keys() == expected.keys()
    for key, (event_count, user_count) in expected.items():
        assert actual[key][0] == event_count and is_near(actual[key][1], user_count)


def test_daily_sketches_stay_small_and_merge_accurately(spark, crowd, tmp_path):
    table = Table(spark, str(tmp_path))
    distinct.store_daily_summaries(crowd, table)
    assert table.read().agg(F.max(F.length("users"))).first()[0] < 17_000
    periods = distinct.returning_users_by_period(table.read())
    actual = dict(periods.select("period", "approx_users").collect())
    assert is_near(actual["all"], 300_000) and is_near(actual["2023"], 90_000)


def test_cohort_payers(spark, odd):
    exact_sql = """-- uses: grouped_ledger
        SELECT app_short, install_month, reinstall_type, count(*), coalesce(sum(revenue_all), 0),
               count(DISTINCT user_id) FILTER (reinstall_type <> 'hidden'),
               count(DISTINCT if(COLUMNS('^revenue_[^_]+$') > 0, user_id, NULL))
        FROM grouped_ledger
        GROUP BY ALL
    """
    actual = index_by_key(queries.approx_cohort_payers(spark, odd).collect(), 3)
    expected = index_by_key(sql_rows(odd, exact_sql), 3)
    assert actual.keys() == expected.keys()
    for key, measures in expected.items():
        assert actual[key][:2] == measures[:2] and len(actual[key]) == len(measures)
        assert all(map(is_near, actual[key][2:], measures[2:]))


def test_channel_overlap_is_exact_for_small_audiences(spark, odd):
    audiences_sql = """-- uses: usable_events
        SELECT media_source, list(user_id) FROM usable_events
        WHERE media_source NOT NULL GROUP BY ALL
    """
    users = {channel: set(ids) for channel, ids in sorted(sql_rows(odd, audiences_sql))}
    expected = [
        (
            a,
            b,
            len(users[a]),
            len(users[b]),
            len(users[a] | users[b]),
            len(users[a] & users[b]),
        )
        for a, b in combinations(users, 2)
    ]
    assert_same_rows(queries.approx_channel_overlap(spark, odd), expected)


def test_channel_overlap_of_large_audiences(crowd):
    (row,) = distinct.channel_overlap(crowd).collect()
    assert is_near(row.users_a, 200_000) and is_near(row.users_b, 200_000)
    assert is_near(row.users_either, 300_000)
    assert abs(row.users_both - 100_000) <= 0.02 * 300_000


def test_absence_quantiles(spark, odd):
    absences_sql = """-- uses: return_timeline
        SELECT app_short, reinstall_type, list(install_time::DATE - last_active::DATE)
        FROM return_timeline
        WHERE reinstall_type <> 'lost' AND last_active NOT NULL AND install_time NOT NULL
        GROUP BY ALL
    """
    actual = index_by_key(queries.approx_absence_quantiles(spark, odd).collect(), 2)
    expected = index_by_key(sql_rows(odd, absences_sql), 2)
    assert actual.keys() == expected.keys()
    for key, (days,) in expected.items():
        assert actual[key][:3] == (len(days), min(days), max(days))
        for value, percent in zip(actual[key][3:], (25, 50, 75, 95), strict=True):
            assert is_percentile(value, percent, days, slack=1)


def test_spend_quantiles(spark, medium):
    spend_sql = """-- uses: install_revenue
        SELECT app_short, media_source, list(revenue_365) FROM install_revenue
        WHERE revenue_365 > 0 GROUP BY ALL
    """
    actual = index_by_key(queries.approx_spend_quantiles(spark, medium).collect(), 2)
    expected = index_by_key(sql_rows(medium, spend_sql), 2)
    assert actual.keys() == expected.keys()
    for key, (amounts,) in expected.items():
        assert actual[key][:2] == (len(amounts), max(amounts))
        for value, percent in zip(actual[key][2:], (50, 90, 99), strict=True):
            assert is_percentile(value, percent, amounts, slack=0.5)


def test_quantile_rank_error_is_bounded_across_group_sizes(spark):
    sizes = [*range(1, 210), 999, 2_001, 50_000]
    groups = make_dataframe(
        spark, [(size, "x") for size in sizes], "app_short int, media_source string"
    )
    installs = groups.withColumn(
        "revenue_365", F.explode(F.sequence(F.lit(1), "app_short"))
    )
    for row in quantiles.spend_quantiles(installs.repartition(8)).collect():
        values = range(1, row.payer_count + 1)
        assert all(
            is_percentile(row[f"p{q}"], q, values, slack=0.5) for q in (50, 90, 99)
        )


@pytest.mark.parametrize("tables", ["odd", "medium"])
def test_heavy_hitters_match_exact_counts(request, spark, tables):
    folder = request.getfixturevalue(tables)
    expected = []
    for table, column in frequent.ID_COLUMNS.items():
        counts = Counter(
            sql_rows(folder, f"SELECT {column} FROM {table} WHERE {column} NOT NULL")
        )
        total = counts.total()
        expected += [
            (table, *id_, n, total) for id_, n in counts.items() if n * 100 >= total
        ]
    assert_same_rows(queries.heavy_ids(spark, folder), expected)
