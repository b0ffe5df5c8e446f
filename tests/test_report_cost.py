"""Test shuffle volume and per-task row counts in the report pipeline."""

from __future__ import annotations

import re
from datetime import timedelta
from unittest import mock

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from recohort.audits.queries import report_overcount
from recohort.insights.cohorts import cohort_rollup
from recohort.jobs.builds import build_timeline
from recohort.operators import sieve, skew
from recohort.operators.groups import summarize_users
from recohort.plans.dataset import Dataset
from recohort.sources.table import Table
from tests.support import (
    assert_matches_definition,
    at,
    configured,
    epoch_seconds,
    hot_key_threshold,
    physical_plan,
    make_returning_user_tables,
    write_inputs,
)

USERS, DAYS = 400, 20


@pytest.fixture
def data(spark, tmp_path):
    """A dataset of users who return once, then have one snapshot and one purchase per day."""
    days = [at("2022-06-01") + timedelta(offset) for offset in range(DAYS)]
    user_days = [(n, day) for n in range(USERS) for day in days]
    tables = make_returning_user_tables(USERS) | {
        "activity_snapshots": [
            ("g0_as", f"u{n}", 0, epoch_seconds(day)) for n, day in user_days
        ],
        "purchases": [("g0_as", f"p{n}", day, 0.99) for n, day in user_days],
    }
    with configured(
        spark, {"spark.sql.autoBroadcastJoinThreshold": -1}
    ), hot_key_threshold(spark, 100):
        yield Dataset(spark, write_inputs(tmp_path / "in", tables))


def shuffle_row_counts(df: DataFrame) -> list[int]:
    """Return the number of rows written by each shuffle. `df` must already have been collected."""

    def walk(node):
        node_type = node.getClass().getSimpleName()
        children = node.children()
        if node_type == "AdaptiveSparkPlanExec":
            yield from walk(node.executedPlan())
        elif node_type.endswith("QueryStageExec"):
            yield from walk(node.plan())
        elif node_type == "ShuffleExchangeExec":
            yield node.metrics().apply("shuffleRecordsWritten").value()
        for index in range(children.size()):
            yield from walk(children.apply(index))

    return list(walk(df._jdf.queryExecution().executedPlan()))


def test_snapshots_of_days_without_a_return_are_not_shuffled(data):
    assert (
        assert_matches_definition(data.normal, data.inputs.folder, "normal_reinstalls")
        == USERS
    )
    assert max(shuffle_row_counts(data.normal)) < 2 * USERS


@pytest.mark.parametrize(
    "max_words, most_passed", [(sieve.MAX_WORDS, 2_000), (1, 20_000)]
)
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, max_words, most_passed
):
    df = spark.range(20_000).selectExpr("id", "nullif(string(id), '0') AS key")
    with hot_key_threshold(spark, 0), mock.patch.object(sieve, "MAX_WORDS", max_words):
        filtered_df = sieve.BloomFilter(df.where("id < 1000"), ["key"]).sift(df)
    assert (
        filtered_df.where("id < 1000").count() == 1_000
        and filtered_df.count() <= most_passed
    )


def test_report_shuffles_purchases_once(data):
    assert_matches_definition(data.report, data.inputs.folder, "cohort_report")
    data.report.collect()
    assert shuffle_row_counts(data.report).count(USERS * DAYS) == 1


def test_timeline_write_shuffles_once_by_user_id(spark, data, tmp_path):
    write = DataFrameWriter.parquet
    with mock.patch.object(
        DataFrameWriter, "parquet", autospec=True, side_effect=write
    ) as spy:
        build_timeline(data, Table(spark, str(tmp_path / "timeline")))
    (partitioning,) = re.findall(
        r"Exchange (\S+ \S+)", physical_plan(spy.call_args.args[0]._df)
    )
    assert re.match(r"hashpartitioning\(user_id#\d+, \d+\)", partitioning)


@pytest.mark.parametrize("size", [500_000, 2_000_000])
def test_rollup_partition_size_stays_bounded_as_ledger_grows(spark, size):
    ledger = spark.range(size).selectExpr(
        "string(id) AS user_id",
        "'g0_as' AS app_short",
        "DATE '2022-01-01' AS install_date",
        "'install' AS reinstall_type",
        "1 AS revenue_30",
        "1 AS revenue_all",
    )
    plan = physical_plan(cohort_rollup(ledger))
    (num_partitions,) = re.findall(
        r"hashpartitioning\(user_id#\d+, (\d+)\), REPARTITION_BY_NUM", plan
    )
    assert size / int(num_partitions) <= 50_000


def test_overcount_audit_shuffles_purchases_once(spark, data):
    overcount_df = report_overcount(spark, data.inputs.folder)
    assert_matches_definition(overcount_df, data.inputs.folder, "report_overcount")
    assert shuffle_row_counts(overcount_df).count(USERS * DAYS) == 1


def test_sum_only_summary_skips_per_user_aggregation(spark):
    df = spark.range(1_000, numPartitions=2).selectExpr(
        "id AS user_id", "id % 2 AS kind"
    )
    sums = summarize_users(df, ["kind"], sums={"odd_rows": "kind"})
    assert sorted(sums.collect()) == [(0, 0), (1, 500)]
    assert shuffle_row_counts(sums) == [4]


def test_ledger_partition_size_is_bounded(data):
    with mock.patch.object(skew, "TASK_ROWS", 40):
        ledger = data.ledger.withColumn("task", F.spark_partition_id())
    partition_ids = ledger.toArrow()["task"].to_pandas()
    assert len(partition_ids) == 2 * USERS and partition_ids.value_counts().max() <= 80
