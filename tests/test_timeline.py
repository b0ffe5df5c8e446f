"""Pruning a hot user's return records does not change their episodes."""

from __future__ import annotations

from datetime import date, timedelta
from random import Random

import pytest
from pyspark.sql.types import StructType

from recohort.plans.timeline import RETURN_TYPES, return_intervals, return_timeline
from recohort.sources.schemas import RETURN_RECORD_SCHEMA, TEXT
from tests.support import (
    assert_same_rows,
    at,
    make_dataframe,
    hot_key_threshold,
    collect_rows,
)

RETURNS_SCHEMA = StructType([*RETURN_RECORD_SCHEMA]).add("reinstall_type", TEXT)
RUN_DATE = date(2023, 12, 1)


def test_episode_ends_at_last_tied_row_with_different_install_date(spark):
    timestamp = at("2023-03-14")
    day1 = date(2023, 3, 14)
    day2 = date(2023, 3, 15)
    channels = [(day1, "a"), (day1, "b"), (day2, "c"), (day1, "d")]
    rows = [
        ("g0_as", "u", day, timestamp, None, name, None, "hidden")
        for day, name in channels
    ]
    with hot_key_threshold(spark, 0):
        episodes = return_timeline(
            make_dataframe(spark, rows, RETURNS_SCHEMA), RUN_DATE
        )
    expected = [("a", timestamp), ("c", timestamp)]
    assert_same_rows(episodes.select("media_source", "switch_date"), expected)


@pytest.mark.parametrize("build", [return_timeline, return_intervals])
def test_hot_key_plan_matches_default_plan_with_many_ties(spark, build):
    rng, start = Random(5), at("2022-03-13 01:00")
    times = [
        None,
        *[start + timedelta(minutes=minutes) for minutes in (0, 30, 60, 90, 1_440)],
    ]
    days = [None, *[start.date() + timedelta(offset) for offset in (-1, 0, 1)]]
    column_values = [
        days,
        times,
        [None, "US"],
        [None, "a", "b"],
        times[:3],
        RETURN_TYPES,
    ]
    rows = [
        ("g0_as", f"u{user}" if user else None, *map(rng.choice, column_values))
        for user in range(150)
        for _ in range(rng.choice([2, 10, 80]))
    ]
    returns = make_dataframe(spark, rows + rows[::7] * 2, RETURNS_SCHEMA)
    with hot_key_threshold(spark, 1_000):
        expected = collect_rows(build(returns, RUN_DATE))
    with hot_key_threshold(spark, 0):
        assert_same_rows(build(returns, RUN_DATE), expected)
