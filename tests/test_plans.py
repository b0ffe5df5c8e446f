"""Test physical plan properties that affect cluster performance but not query results."""

from __future__ import annotations

import re
from unittest import mock

import pytest
from pyspark.sql import functions as F

from recohort.operators.groups import first_per_group
from recohort.operators.joins import splittable_join
from recohort.operators.ordered import SUM, with_running_aggregates, with_lead
from recohort.operators.periods import Period, range_join
from recohort.operators.skew import HotKeys
from recohort.plans import dataset
from recohort.plans.coverage import missing_slices
from recohort.plans.dataset import Dataset
from recohort.plans.timeline import return_timeline, upstream_returns
from recohort.settings import DEFAULTS
from recohort.sources.scratch import stage
from tests.support import configured, physical_plan

# Scale down thresholds so that Spark plans kilobytes as it would gigabytes by default.
SCALED_DOWN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.fixture
def skewed(spark):
    """60,000 rows at one-minute intervals, a third of which have key 0."""
    with configured(spark, SCALED_DOWN_CONF):
        yield spark.range(0, 60_000, numPartitions=16).select(
            F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("key"),
            F.expr("TIMESTAMP_NTZ '2022-01-01' + id * INTERVAL 1 MINUTE").alias("time"),
            F.md5(F.col("id").cast("string")).alias("text"),
            "id",
        )


def largest_partition_share(df):
    """Return the fraction of rows in the largest partition of the final stage."""
    partition_ids = (
        df.withColumn("task", F.spark_partition_id()).toArrow()["task"].to_pandas()
    )
    return partition_ids.value_counts(normalize=True).max()


def test_splittable_join_has_less_skew_than_plain_join(skewed):
    counts = skewed.groupBy("key").count()
    assert largest_partition_share(skewed.join(counts, "key")) > 0.33
    assert largest_partition_share(splittable_join(skewed, counts, ["key"])) < 0.1


def test_window_operators_spread_hot_key_across_partitions(skewed):
    def apply_windows(hot_keys):
        yield with_lead(skewed, ["key"], ["time"], {"next": "id"}, hot_keys)
        yield with_running_aggregates(skewed, ["key"], ["time"], {"id": SUM}, hot_keys)

    assert all(largest_partition_share(df) > 0.33 for df in apply_windows(HotKeys()))
    assert all(
        largest_partition_share(df) < 0.1
        for df in apply_windows(HotKeys(F.col("key") == 0))
    )


def test_with_lead_avoids_skew_when_hot_key_rows_fall_in_one_hour(skewed):
    burst_time = F.expr("TIMESTAMP_NTZ '2022-01-01' + (id div 20) * INTERVAL 1 SECOND")
    burst_df = skewed.withColumn("time", burst_time)
    hot_keys = HotKeys(F.col("key") == 0)
    lead_df = with_lead(burst_df, ["key"], ["time", "id"], {"next": "id"}, hot_keys)
    assert largest_partition_share(lead_df) < 0.1
    assert lead_df.where("next = id + 3").count() == 19_999


def test_missing_slices_uses_collect_set_only_on_days(spark):
    day = F.date_add(F.lit(DEFAULTS.run_date), (F.col("id") % 3).cast("int"))
    apps = spark.range(30_000).withColumn("app_short", F.col("id").cast("string"))
    missing = missing_slices(apps.withColumn("install_date", day))
    assert set(re.findall(r"collect_set\((\w+)", physical_plan(missing))) == {"day"}
    assert missing.distinct().count() == 60_000


def test_range_join_avoids_skew_when_hot_key_rows_share_a_timestamp(spark, skewed):
    is_hot = F.col("key") == 0
    shared_time = F.expr("TIMESTAMP_NTZ '2022-01-01'")
    points = skewed.withColumn(
        "time", F.when(is_hot, shared_time).otherwise(F.col("time"))
    )
    spans = stage(
        points.select("key", F.col("time").alias("start")).distinct(), "spans"
    )
    period = Period.following("start", 7)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        joined_df = range_join(spans, points, ["key"], period, "time", HotKeys(is_hot))
        assert largest_partition_share(joined_df.where(is_hot)) < 0.2


def test_first_per_group_applies_group_limit_before_shuffle(skewed):
    plan = physical_plan(first_per_group(skewed, ["key"], ["time"]))
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_app_month_and_hour_filters_are_pushed_down(spark, small):
    with configured(spark, {"spark.sql.maxMetadataStringLength": 2_000}):
        plan = physical_plan(Dataset(spark, small).normal)
    pushed_filters = re.findall(r"PushedFilters: \[(.*)\], ReadSchema", plan)
    assert len(pushed_filters) == 4 and all(
        "In(app_short" in filters for filters in pushed_filters
    )
    assert (
        sum(
            "GreaterThanOrEqual(month,2021-01-01)" in filters
            for filters in pushed_filters
        )
        == 3
    )
    assert (
        sum(
            "GreaterThanOrEqual(hour,1609459200)" in filters
            for filters in pushed_filters
        )
        == 1
    )
    assert (
        sum(
            "event_time" in columns for columns in re.findall(r"ReadSchema: (.*)", plan)
        )
        == 1
    )


def test_timeline_without_hot_users_shuffles_once(spark, small):
    returns = upstream_returns(Dataset(spark, small).inputs.table)
    assert (
        physical_plan(return_timeline(returns, DEFAULTS.run_date)).count("Exchange")
        == 1
    )


def test_report_plan_avoids_python_expand_cartesian_and_nested_loop_nodes(spark, small):
    plan = physical_plan(Dataset(spark, small).report)
    assert not re.search("Python|Expand|Cartesian|NestedLoop", plan)


def test_snapshots_are_deduplicated_before_shuffle(spark, small):
    with configured(spark, SCALED_DOWN_CONF):
        plan = physical_plan(Dataset(spark, small).normal)
    assert re.search(r"Exchange.*\n.*HashAggregate.*last_active.*\n.*Project", plan)
    assert plan.count("Exchange") == 3


def test_first_installs_are_computed_once_for_returns_and_links(spark, small):
    with mock.patch.object(dataset, "stage", wraps=stage) as stage_spy:
        data = Dataset(spark, small)
        data.together("eligible_returns", "credited_links")
    assert [call.args[1] for call in stage_spy.call_args_list].count(
        "first_installs"
    ) == 1
    assert not any("users.parquet" in file for file in data.credited_links.inputFiles())
