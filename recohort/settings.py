"""Run configuration and the business constants that define the report."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column

# Days after an install or a return over which revenue is measured.
HORIZONS = (7, 30, 90, 180, 365)

# The apps that the report covers.
REPORT_APPS = ("g0_as", "g0_gp", "g1_as", "g1_gp", "g2_as", "g2_gp", "g3_as", "g3_gp")

# Countries and channels that the report shows by name; all others are shown as "Other".
REPORT_COUNTRIES = ("US", "JP", "UK", "DE", "KR", "CA", "AU", "FR", "CN", "IT", "BR")
REPORT_CHANNELS = (
    "googleadwords_int",
    "vungle_int",
    "applovin_int",
    "unityads_int",
    "ironsource_int",
    "Facebook Ads",
    "liftoff_int",
    "aura_int",
    "moloco_int",
    "digitalturbine_int",
    "mistplay_int",
    "organic",
)

# Maps masked channel names in the feeds to the actual channels.
MASKED_CHANNELS = {"restricted": "Facebook Ads"}

# Lower bounds of the inactivity buckets, in days.
ABSENCE_BUCKET_EDGES = (30, 60, 90, 180)


def today() -> date:
    return datetime.now(UTC).date()


@dataclass(frozen=True)
class DayRange:
    """An inclusive date range from ``first`` through ``last``."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(
                f"The day range ends ({self.last}) before it starts ({self.first})"
            )

    def holds(self, date_col: Column) -> Column:
        """Return a predicate for whether a date, or the date of a timestamp, is in the range."""
        return date_col.cast("date").between(self.first, self.last)

    @property
    def months(self) -> DayRange:
        """This range with both bounds truncated to the start of the month."""
        return DayRange(self.first.replace(day=1), self.last.replace(day=1))

    def month_starts(self) -> list[date]:
        """Return the first day of every month that overlaps this range."""
        first_month, last_month = (
            day.year * 12 + day.month - 1 for day in (self.first, self.last)
        )
        return [
            date(month // 12, month % 12 + 1, 1)
            for month in range(first_month, last_month + 1)
        ]


@dataclass(frozen=True)
class Settings:
    """Configuration for a run.

    Attributes:
        apps: App codes to load and report on.
        backfill_days: Return dates for which normal reinstalls are loaded.
        lost_days: Dates on which a feed event must have been logged to count as a lost reinstall.
        install_days: Install dates that form the report's install cohorts.
        run_date: Open episodes are closed at midnight on this date.
        min_days_away: Minimum days of inactivity for a return to count as a reinstall.
        assumed_days_away: Days of inactivity assumed for lost users, whose last activity is unknown.
        dedupe_first: Drop same-day duplicates before computing end times, so no episode is truncated.
        countries: Countries shown by name in the report.
        channels: Channels shown by name in the report.
        first_snapshot_day: The date from which daily snapshots are expected.
        test_installs: Install dates held out to test models. They must be at least a year old.
        test_returns: Return dates held out to test models. They must be at least 30 days old.
        forecast_days: The dates for which returning users are forecast.
    """

    apps: tuple[str, ...] = REPORT_APPS
    backfill_days: DayRange = DayRange(date(2021, 1, 1), date(2023, 9, 30))
    lost_days: DayRange = DayRange(date(2021, 1, 1), date(2023, 10, 31))
    install_days: DayRange = DayRange(date(2021, 1, 1), date(2023, 10, 31))
    run_date: date = date(2023, 12, 1)
    min_days_away: int = 30
    assumed_days_away: int = 181
    dedupe_first: bool = False
    countries: tuple[str, ...] = REPORT_COUNTRIES
    channels: tuple[str, ...] = REPORT_CHANNELS
    first_snapshot_day: date = date(2020, 11, 1)
    test_installs: DayRange = DayRange(date(2022, 7, 1), date(2022, 11, 30))
    test_returns: DayRange = DayRange(date(2023, 1, 1), date(2023, 9, 30))
    forecast_days: DayRange = DayRange(date(2023, 10, 1), date(2023, 10, 31))

    @property
    def last_full_day(self) -> date:
        return self.run_date - timedelta(days=1)

    @property
    def last_full_month(self) -> date:
        """The first day of the last complete month before the run date."""
        return (self.run_date.replace(day=1) - timedelta(days=1)).replace(day=1)


DEFAULTS = Settings()
