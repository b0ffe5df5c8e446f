"""Steps that derive one value per row. Each returns the derived column with its source columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recohort.functions import labels, times
from recohort.functions.money import null_to_zero
from recohort.plans import coverage, events, reinstalls, timeline
from recohort.plans.dataset import Dataset
from recohort.settings import DEFAULTS, Settings
from recohort.sources import registry


def _upstream(data: Dataset, *columns: str) -> DataFrame:
    returns = timeline.upstream_returns(data.inputs.table)
    return returns.select("app_short", "user_id", *columns)


def _select_feed_columns(data: Dataset, *columns: str) -> DataFrame:
    return data.feed_rows.select("app_short", "customer_user_id", *columns)


def cast_timestamp(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Parse each feed row's ``event_time`` string as a timestamp; invalid values become null."""
    logged_at = times.parse_time("event_time")
    return _select_feed_columns(
        Dataset(spark, folder, settings), "event_time"
    ).withColumn("logged_at", logged_at)


def cast_date(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add the calendar date of each purchase."""
    data = Dataset(spark, folder, settings)
    return data.raw_purchases.withColumn("purchase_date", times.day_of("created"))


def days_between(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the calendar days since the user's last activity for each upstream return."""
    days_away = times.days_between("last_active", "install_time")
    returns = _upstream(Dataset(spark, folder, settings), "last_active", "install_time")
    return returns.withColumn("days_away", days_away)


def impute_last_active(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Impute the last activity to use for each feed event if its user is classified as lost."""
    event_dates = Dataset(spark, folder, settings).events.select(
        "app_short", "user_id", "install_date"
    )
    imputed = reinstalls.impute_last_active("install_date", settings.assumed_days_away)
    return event_dates.withColumn("last_active", imputed)


def month_start(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add the cohort month to each install record."""
    month = times.month_start("install_datetime")
    return Dataset(spark, folder, settings).users.withColumn("install_month", month)


def as_of_date(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add the as-of timestamp, used as the end time of open episodes, to each upstream return."""
    as_of = times.run_time(settings.run_date)
    return _upstream(Dataset(spark, folder, settings), "install_time").withColumn(
        "as_of", as_of
    )


def epoch_millis_to_timestamp(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Convert each snapshot row's ``last_active`` to a timestamp with second precision."""
    active_at = times.from_epoch_millis("last_active")
    return Dataset(spark, folder, settings).snapshots.withColumn("active_at", active_at)


def day_to_epoch(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add the ``hour`` join key used to look up each feed event's snapshot."""
    event_dates = Dataset(spark, folder, settings).events.select(
        "app_short", "user_id", "install_date"
    )
    return event_dates.withColumn("hour", times.day_to_epoch("install_date"))


def first_non_null(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add an ``amount`` column to each purchase, coalescing null revenue to 0."""
    data = Dataset(spark, folder, settings)
    return data.raw_purchases.withColumn("amount", null_to_zero("revenue_usd"))


def inactivity_bucket(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Assign each upstream return an inactivity bucket, or null if inactive for under 30 days."""
    bucket = labels.inactivity_bucket(F.col("days_away"))
    return days_between(spark, folder, settings).withColumn("install_type", bucket)


def recode_media_source(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Map each feed row's media source, which may be masked, to its channel."""
    channel = labels.unmask_channel(F.col("media_source"))
    return _select_feed_columns(
        Dataset(spark, folder, settings), "media_source"
    ).withColumn("channel", channel)


def collapse_to_other(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Map each feed row's country and channel to ``Other`` unless the report lists them."""
    data = Dataset(spark, folder, settings)
    report_columns = {
        "shown_country": labels.collapse_to_other(
            F.col("country_code"), settings.countries
        ),
        "shown_channel": labels.collapse_to_other(
            F.col("media_source"), settings.channels
        ),
    }
    return _select_feed_columns(data, "country_code", "media_source").withColumns(
        report_columns
    )


def split_app_code(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Split each feed row's app code into title and platform."""
    data = Dataset(spark, folder, settings)
    title, platform = labels.split_app_code(F.col("app_short"))
    return _select_feed_columns(data).withColumns(
        {"title": title, "platform": platform}
    )


def lookup_project_id(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Look up each feed row's project ID by app code, giving a reason if the lookup fails."""
    data = Dataset(spark, folder, settings)
    return registry.lookup_project_id(_select_feed_columns(data), data.registry)


def format_slice_keys(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Format the month and day as string keys for each slice that has feed events."""
    slices = coverage.slice_presence(
        events.usable_events(Dataset(spark, folder, settings).events)
    )
    keys = {
        "month_key": times.month_key("install_date"),
        "day_key": times.day_key("install_date"),
    }
    return slices.drop("loaded").withColumns(keys)


def slice_grid(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row per backfill day for every app that has snapshots."""
    apps = Dataset(spark, folder, settings).snapshots.select("app_short").distinct()
    return coverage.slice_grid(apps, settings.backfill_days)
