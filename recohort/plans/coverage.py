"""Coverage checks for loaded and missing (app, day) slices of a normal reinstalls table."""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recohort.functions.times import SECONDS_PER_DAY, explode_date_range
from recohort.operators.joins import known, splittable_join
from recohort.settings import DayRange
from recohort.sources.schemas import SLICE_KEYS
from recohort.sources.scratch import stage


class SliceFilter:
    """Partition pruning filters for the source tables of a set of slices.

    Dates are collected separately for each of ``apps`` and together for all other apps, so the
    number of distinct dates bounds the data sent to the driver. Falsy if there are no slices.
    """

    def __init__(self, slices: DataFrame, apps: Sequence[str]) -> None:
        is_listed_app = F.col("app_short").isin(list(apps))
        by_app = slices.groupBy(F.when(is_listed_app, F.col("app_short")))
        days_by_app = by_app.agg(F.collect_set("install_date"))
        self._days = [
            (~is_listed_app if app is None else F.col("app_short") == app, days)
            for app, days in days_by_app.collect()
            if days
        ]

    def __bool__(self) -> bool:
        return bool(self._days)

    def feed_rows(self, df: DataFrame) -> DataFrame:
        return df.filter(
            self._test("month", lambda day: f"DATE '{day.replace(day=1)}'")
        )

    def snapshots(self, df: DataFrame) -> DataFrame:
        def to_epoch_literal(day: date) -> str:
            return f"{(day - date(1970, 1, 1)).days * SECONDS_PER_DAY}L"

        return df.filter(self._test("hour", to_epoch_literal))

    def _test(self, column: str, to_literal: Callable[[date], str]) -> Column:
        predicates = [
            is_app
            & F.expr(f"{column} IN ({', '.join(sorted({*map(to_literal, days)}))})")
            for is_app, days in self._days
        ]
        return reduce(operator.or_, predicates)


def slice_grid(apps: DataFrame, days: DayRange) -> DataFrame:
    """Explode each row of ``apps`` into one row per ``install_date`` in the date range."""
    return apps.withColumn(
        "install_date", explode_date_range(F.lit(days.first), F.lit(days.last))
    )


def planned_slices(
    spark: SparkSession, apps: Sequence[str], days: DayRange
) -> DataFrame:
    """Return the slices that a load of the given apps and days is expected to populate."""
    app_codes = F.lit(sorted(set(apps))).cast("array<string>")
    one_row = spark.range(1, numPartitions=1)
    return slice_grid(one_row.select(F.explode(app_codes).alias("app_short")), days)


def slice_presence(df: DataFrame) -> DataFrame:
    """Return one row per non-empty slice, with ``loaded`` set to 1."""
    return df.select(*SLICE_KEYS).distinct().withColumn("loaded", F.lit(1).cast("long"))


def count_rows_per_slice(df: DataFrame) -> DataFrame:
    """Return the ``row_count`` of each non-empty slice."""
    return df.groupBy(*SLICE_KEYS).agg(F.count("*").alias("row_count"))


def mark_slices(df: DataFrame, slices: DataFrame, flag_col: str) -> DataFrame:
    """Add a boolean column indicating whether each row belongs to one of the slices."""
    flags = slices.select(*SLICE_KEYS).distinct().withColumn(flag_col, F.lit(True))
    return splittable_join(df, flags, SLICE_KEYS, "left").fillna({flag_col: False})


def coverage_matrix(df: DataFrame, apps: Sequence[str]) -> DataFrame:
    """Pivot to one row per observed day and one column per app: 1 if loaded, otherwise null."""
    app_cols = [
        F.max(F.when(F.col("app_short") == app, 1)).cast("long").alias(app)
        for app in apps
    ]
    return df.groupBy("install_date").agg(*app_cols)


def unpivot_missing(matrix: DataFrame) -> DataFrame:
    """Unpivot a coverage matrix and return the slices whose cells are null."""
    cells = matrix.unpivot("install_date", None, "app_short", "loaded")
    return cells.filter(F.isnull("loaded")).select(*SLICE_KEYS)


def missing_slices(df: DataFrame, planned: DataFrame | None = None) -> DataFrame:
    """Return the expected slices that have no rows.

    Without ``planned``, every observed app is expected on every observed day, so a day that is
    missing for all apps is not detected. Only dates are collected into arrays, so row size is
    bounded by the number of distinct dates regardless of the number of apps.
    """
    if planned is not None:
        return planned.select(*SLICE_KEYS).join(
            slice_presence(df), list(SLICE_KEYS), "anti"
        )
    days_by_app = df.groupBy("app_short").agg(
        F.collect_set("install_date").alias("days")
    )
    loaded = stage(days_by_app, "loaded_days")
    all_days = (
        loaded.select(F.explode("days").alias("day")).agg(F.collect_set("day")).scalar()
    )
    missing = loaded.filter(known("app_short")).withColumn(
        "days", F.array_except(all_days, "days")
    )
    return missing.select("app_short", F.explode("days").alias("install_date"))
