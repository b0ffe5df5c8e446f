"""Test edge cases of column expressions."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from recohort.functions import labels, times
from recohort.settings import DayRange, Settings
from tests.awkward import MALFORMED_TIMESTAMPS
from tests.support import at, configured, make_dataframe


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def apply(request, spark):
    """Yield a helper that evaluates a column expression on each value, with ANSI mode on and off."""

    def evaluate(func, values, data_type):
        df = make_dataframe(
            spark, list(enumerate(values)), f"number int, value {data_type}"
        )
        return [
            row[0]
            for row in df.orderBy("number").select(func(F.col("value"))).collect()
        ]

    with configured(spark, {"spark.sql.ansi.enabled": request.param}):
        yield evaluate


def test_parse_time_requires_exact_format(apply):
    assert apply(times.parse_time, MALFORMED_TIMESTAMPS, "string") == [None] * len(
        MALFORMED_TIMESTAMPS
    )
    valid = ["2020-02-29 23:59:59", "2022-03-13 02:30:00"]
    assert apply(times.parse_time, valid, "string") == [at(text) for text in valid]


def test_from_epoch_millis_truncates_and_supports_dates_after_2038(apply):
    actual = apply(
        times.from_epoch_millis, [0, 1_999, 2_303_665_676_326, 2**63 - 1, None], "long"
    )
    expected = [at("1970-01-01"), at("1970-01-01 00:00:01"), at("2042-12-31 19:07:56")]
    assert actual == [*expected, None, None]


def test_converts_between_dates_and_epoch_seconds(apply):
    assert apply(times.day_to_epoch, [date(2021, 3, 10)], "date") == [1_615_334_400]
    actual = apply(times.epoch_to_day, [1_615_334_399, 1_615_334_400, -1], "long")
    assert actual == [date(2021, 3, 9), date(2021, 3, 10), date(1969, 12, 31)]


def test_time_differences_ignore_session_timezone_dst(apply):
    def compute_elapsed(diff_func):
        start = F.expr("TIMESTAMP_NTZ '2022-03-12 23:59:00'")
        end_times = [at("2022-03-13 03:59:00.9")]
        return apply(lambda end: diff_func(start, end), end_times, "timestamp_ntz")

    assert compute_elapsed(times.days_between) == [1]
    assert compute_elapsed(times.seconds_between) == [4 * 3600]


def test_run_time_defaults_to_start_of_today(apply):
    is_today = times.run_time() == times.day_start(F.current_date())
    assert apply(lambda _: is_today, [0], "int") == [True]


def test_inactivity_bucket_boundaries(apply):
    actual = apply(
        labels.inactivity_bucket, [None, -1, 29, 30, 59, 60, 89, 90, 179, 180], "long"
    )
    assert actual == [None] * 3 + ["30-59"] * 2 + ["60-89"] * 2 + ["90-179"] * 2 + [
        "180+"
    ]


def test_label_mapping_requires_exact_match(apply):
    channels = ["restricted", "Restricted", None]
    assert apply(labels.unmask_channel, channels, "string") == [
        "Facebook Ads",
        "Restricted",
        None,
    ]
    countries = ["UK", "GB", None]
    actual = apply(
        lambda value: labels.collapse_to_other(value, ["UK"]), countries, "string"
    )
    assert actual == ["UK", "Other", "Other"]


def test_split_app_code_requires_exactly_one_underscore(apply):
    codes = ["g0_as", "_gp", "g0_", "g1", "g2_az_2", None]
    actual = apply(lambda code: F.array(*labels.split_app_code(code)), codes, "string")
    assert actual == [["g0", "as"], ["", "gp"], ["g0", ""]] + [[None, None]] * 3


def test_day_ranges():
    months = DayRange(date(2021, 11, 30), date(2022, 1, 1)).month_starts()
    assert months == [date(2021, 11, 1), date(2021, 12, 1), date(2022, 1, 1)]
    assert Settings(run_date=date(2024, 1, 15)).last_full_month == date(2023, 12, 1)
    with pytest.raises(ValueError, match="before it starts"):
        DayRange(date(2022, 1, 2), date(2022, 1, 1))
