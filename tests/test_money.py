"""Refunds of cent amounts net to exactly zero, regardless of row order, plan or batching."""

from __future__ import annotations

from datetime import timedelta
from decimal import Decimal
from itertools import permutations, product

import pytest
from pyspark.sql import functions as F

from recohort.functions.money import DECIMAL_SUM_TYPE, exact, sparse_sum
from recohort.jobs.live_report import LiveReport
from recohort.plans.dataset import Dataset
from recohort.streaming.purchases import InstallRevenue
from tests.support import (
    at,
    make_dataframe,
    hot_key_threshold,
    make_returning_user_tables,
    collect_rows,
    write_inputs,
)

AMOUNT_PERMUTATIONS = list(permutations([0.99, 2.99, -0.99, -2.99]))


@pytest.fixture(scope="module")
def refunded(tmp_path_factory) -> str:
    """One user per permutation of two purchases and their refunds, split across four files."""
    folder = tmp_path_factory.mktemp("refunded")
    tables = make_returning_user_tables(len(AMOUNT_PERMUTATIONS))
    for part, amounts in enumerate(zip(*AMOUNT_PERMUTATIONS)):
        time = at("2022-06-02") + timedelta(days=part)
        tables["purchases"] = [
            ("g0_as", f"p{n}", time, amount) for n, amount in enumerate(amounts)
        ]
        write_inputs(folder, tables, part, *([["purchases"]] if part else []))
    return str(folder)


def assert_no_payers(report) -> None:
    rows = collect_rows(report.select(report.colRegex("`(payers|revenue)_.*`")))
    assert {value for row in rows for value in row} == {0}


@pytest.mark.parametrize("hot_key_rows", [1, 1000])
def test_report_has_no_payers_with_or_without_hot_keys(spark, refunded, hot_key_rows):
    with hot_key_threshold(spark, hot_key_rows):
        assert_no_payers(Dataset(spark, refunded).report)


def test_restatement_removes_refunded_payers(spark, refunded, tmp_path):
    data = Dataset(spark, refunded)
    is_late = F.dayofmonth("created") > 3
    late_df, data.purchases = data.raw_purchases.filter(is_late), data.purchases.filter(
        ~is_late
    )
    job = LiveReport(spark, str(tmp_path))
    job.open(data)
    assert not job.report.read().filter("payers_all > 0").isEmpty()
    job.restate(late_df, 1)
    assert_no_payers(job.report.read())


def test_streaming_job_removes_refunded_payers(spark, refunded, tmp_path):
    job = InstallRevenue(Dataset(spark, refunded), str(tmp_path), files_per_batch=2)
    assert_no_payers(job.catch_up())


def test_non_finite_and_out_of_range_amounts_become_null(spark):
    amounts = make_dataframe(
        spark, [(float(text),) for text in ("nan", "inf", "1e12", "0.1")], "usd double"
    )
    assert collect_rows(amounts.select(exact(F.col("usd")))) == [
        (None,),
        (None,),
        (None,),
        (0.1,),
    ]


def test_sparse_sum_matches_builtin_sum(spark):
    amounts = [
        None,
        *map(Decimal, ["0", "-0.000001", "0.99", "-2.99", "999999999999999.999999"]),
    ]
    groups = enumerate(product(amounts, repeat=3))
    rows = [(key, usd) for key, group in groups for usd in group]
    df = make_dataframe(spark, rows, f"key long, usd {DECIMAL_SUM_TYPE}")
    sums = df.groupBy("key").agg(F.sum("usd"), sparse_sum(df, "usd"))
    assert sums.dtypes[1][1] == sums.dtypes[2][1]
    assert all(expected == actual for _, expected, actual in sums.collect())
