"""Test model rows and labels against SQL, and predictions on held-out or synthetic data."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from recohort.models import forecast, installers, markov, queries, segments, uplift
from recohort.models.training import ModelStore
from recohort.plans.dataset import Dataset
from recohort.settings import DEFAULTS
from tests.support import (
    assert_same_rows,
    at,
    make_dataframe,
    hot_key_threshold,
    collect_rows,
    sql_rows,
    write_inputs,
)

INSTALL_SPLIT_SQL = """
    CASE WHEN install_date < DATE '2022-07-01' THEN 'train'
         WHEN install_date < DATE '2022-12-01' THEN 'test' ELSE 'score' END AS split
"""


def verify_and_collect(df, input_dir, sql):
    """Assert that the last column is finite and the rest match the SQL; return a pandas DataFrame."""
    table = df.toArrow()
    compared_columns = [column.to_pylist() for column in table.columns[:-1]]
    assert_same_rows(list(zip(*compared_columns)), sql_rows(input_dir, sql))
    assert np.isfinite(table.columns[-1].to_numpy()).all()
    return table.to_pandas()


def assert_auc_and_calibration(scored, label_col, least_area):
    assert scored.probability.between(0, 1).all()
    test = scored[scored.split == "test"]
    is_positive = test[label_col].astype(bool)
    auc = (
        test.probability.rank()[is_positive].mean() - (is_positive.sum() + 1) / 2
    ) / (~is_positive).sum()
    assert auc >= least_area
    assert test.probability.mean() == pytest.approx(is_positive.mean(), abs=0.05)


def test_install_ltv_beats_mean_baseline(spark, large):
    labels_sql = f"""-- uses: install_revenue
        SELECT app_short, user_id, {INSTALL_SPLIT_SQL},
               if(split = 'score', NULL, coalesce(revenue_365, 0))
        FROM install_revenue WHERE user_id NOT NULL
    """
    scored = verify_and_collect(
        queries.predict_install_ltv(spark, large), large, labels_sql
    )
    train = scored[scored.split == "train"]
    test = scored[scored.split == "test"]
    errors = [
        test.actual_365 - pred for pred in (test.predicted_365, train.actual_365.mean())
    ]
    assert np.linalg.norm(errors[0]) < 0.9 * np.linalg.norm(errors[1])


def test_install_ltv_has_no_leakage_from_later_held_out_purchases(spark, tmp_path):
    def predict_ltv(name, held_out_amount, refit=True):
        users, purchases = [], []
        for i in range(40):
            installed_at = at("2022-01-01 12:00") + timedelta(10 * i)
            users.append(("g0_as", f"u{i}", f"p{i}", installed_at, "US", 1))
            later_amount = (
                3.0 * (i % 5)
                if installed_at.date() < date(2022, 7, 1)
                else held_out_amount
            )
            for days, amount in ((3, float(i % 5)), (30, later_amount)):
                purchases.append(
                    ("g0_as", f"p{i}", installed_at + timedelta(days), amount)
                )
        tables = {"users": users, "purchases": purchases, "partners": [(1, "organic")]}
        data = Dataset(spark, write_inputs(tmp_path / name, tables))
        store = ModelStore(spark, str(tmp_path / "models"), refit)
        scored_df = installers.predict_install_ltv(
            data.install_players, data.purchases, store
        )
        return scored_df.select("user_id", F.round("predicted_365", 4))

    baseline_df = predict_ltv("quiet", 0.0)
    assert_same_rows(predict_ltv("lavish", 500.0), baseline_df)
    assert_same_rows(predict_ltv("rescored", 9.0, refit=False), baseline_df)
    assert len(list((tmp_path / "models").glob("model-*"))) == 2


def test_return_classifier_auc_and_calibration(spark, large):
    labels_sql = f"""-- uses: cohort_members, reinstall_events
        SELECT app_short, user_id, {INSTALL_SPLIT_SQL},
               CASE WHEN install_date < DATE '2022-12-01' THEN EXISTS (
                   SELECT 1 FROM reinstall_events e
                   WHERE e.app_short = m.app_short AND e.user_id = m.user_id
                     AND e.install_date - m.install_date BETWEEN 7 AND 365) END
        FROM cohort_members m
    """
    scored = verify_and_collect(queries.predict_return(spark, large), large, labels_sql)
    assert_auc_and_calibration(scored, "returned", least_area=0.55)


def test_payer_classifier_auc_and_calibration(spark, large):
    labels_sql = """-- uses: reinstall_revenue
        SELECT app_short, user_id, install_date,
               CASE WHEN install_date < DATE '2023-01-01' THEN 'train'
                    WHEN install_date < DATE '2023-10-01' THEN 'test' ELSE 'score' END AS split,
               if(split = 'score', NULL, coalesce(revenue_30 > 0, false))
        FROM reinstall_revenue WHERE install_date NOT NULL
    """
    scored = verify_and_collect(
        queries.predict_return_payer(spark, large), large, labels_sql
    )
    assert_auc_and_calibration(scored, "paid", least_area=0.75)


@pytest.mark.parametrize(
    "query", [queries.predict_return, queries.predict_return_payer]
)
def test_classifier_ignores_purchases_after_prediction_time(spark, tmp_path, query):
    def predict_probabilities(name, held_out_amount):
        tables = defaultdict(list, partners=[(1, "organic")])
        for i in range(60):
            user, player = f"u{i}", f"p{i}"
            installed_at = at("2022-01-01 12:00") + timedelta(10 * i)
            returned_at = installed_at + timedelta(100)
            tables["users"].append(("g0_as", user, player, installed_at, "US", 1))
            tables["identities"].append((user, "g0_as", player))
            tables["hidden_reinstalls"].append(
                ("g0_as", user, returned_at.date(), returned_at, "US", "", installed_at)
            )
            event = (
                "g0_as",
                user,
                "US",
                str(returned_at),
                str(returned_at),
                "organic",
                returned_at.date().replace(day=1),
            )
            tables["organic_reinstalls"] += [event] * (i % 2)
            later_amount = float(i % 3) if returned_at.year < 2023 else held_out_amount
            for purchased_at, amount in (
                (installed_at, float(i % 6)),
                (returned_at, later_amount),
            ):
                tables["purchases"].append(("g0_as", player, purchased_at, amount))
        scored_df = query(spark, write_inputs(tmp_path / name, tables))
        return collect_rows(scored_df.select("user_id", F.round("probability", 4)))

    baseline = predict_probabilities("quiet", 0.0)
    assert len({probability for _, probability in baseline}) > 1
    assert_same_rows(predict_probabilities("lavish", 500.0), baseline)


def test_absence_imputation_beats_median_and_constant_baselines(spark, medium):
    labels_sql = """-- uses: normal_reinstalls, lost_reinstalls
        SELECT app_short, user_id, install_date, if(year(install_date) < 2023, 'train', 'test'),
               install_date - max(last_active)::DATE AS days
        FROM normal_reinstalls GROUP BY app_short, user_id, install_date
        HAVING days BETWEEN 0 AND 3650
        UNION
        SELECT app_short, user_id, install_date, 'score', NULL
        FROM lost_reinstalls WHERE install_date NOT NULL
    """
    scored = verify_and_collect(
        queries.impute_lost_absence(spark, medium), medium, labels_sql
    )
    assert (scored.predicted_days >= 0).all()
    train = scored[scored.split == "train"]
    test = scored[scored.split == "test"]
    predictions = (test.predicted_days, train.actual_days.median(), 181)
    model_mae, *baseline_maes = (
        (test.actual_days - pred).abs().mean() for pred in predictions
    )
    assert model_mae < min(baseline_maes)


def test_payer_segments_have_low_within_cluster_variance(spark, medium):
    features_sql = """
        SELECT app_short, player_id, DATE '2023-12-01' - max(created)::DATE,
               count(*), sum(revenue_usd)
        FROM purchases
        WHERE app_short NOT NULL AND player_id NOT NULL AND revenue_usd > 0
          AND created < DATE '2023-12-01'
        GROUP BY app_short, player_id
    """
    payers = verify_and_collect(
        queries.payer_segments(spark, medium), medium, features_sql
    )
    points = np.log1p(payers[list(segments.RFM_FEATURES)].to_numpy(float))
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(payers.segment) == set(range(5))
    centroids = np.array(
        [points[payers.segment == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == payers.segment).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(points)), payers.segment].sum()
        <= 0.4 * (points**2).sum()
    )


def test_identical_payers_form_one_segment(spark):
    schema = "recency_days long, purchase_rows long, revenue double"
    payers_df = make_dataframe(spark, [(3, 1, 2.0)] * 4, schema)
    segmented_df = segments.assign_segments(payers_df, segments.fit_segments(payers_df))
    assert {row.segment for row in segmented_df.collect()} == {0}


def test_forecast_beats_seasonal_naive_baseline_without_leakage(spark, large):
    counts_sql = """-- uses: daily_returns
        WITH counts AS (
            SELECT app_short, install_date AS day, count(*) n FROM daily_returns GROUP BY ALL
        ),
        days AS (
            SELECT app_short, unnest(range(31))::INT AS ahead
            FROM (SELECT DISTINCT app_short FROM counts WHERE day < DATE '2023-10-01')
        )
        SELECT d.app_short, DATE '2023-10-01' + ahead, coalesce(now.n, 0), coalesce(past.n, 0)
        FROM days d
        LEFT JOIN counts now ON now.app_short = d.app_short AND now.day = DATE '2023-10-01' + ahead
        LEFT JOIN counts past
          ON past.app_short = d.app_short AND past.day = DATE '2023-09-24' + ahead % 7
    """
    forecast_df = queries.forecast_daily_returns(spark, large)
    scored = verify_and_collect(forecast_df, large, counts_sql)
    assert (scored.forecast_users >= 0).all()
    predictions = (scored.forecast_users, scored.naive_users)
    model_error, naive_error = (
        np.linalg.norm(scored.actual_users - pred) for pred in predictions
    )
    assert model_error < naive_error

    history_df = Dataset(spark, large).events.where(
        F.col("install_date") < date(2023, 10, 1)
    )
    history_only_forecast_df = forecast.forecast_daily_returns(
        history_df, DEFAULTS.forecast_days
    )
    assert_same_rows(
        history_only_forecast_df.drop("actual_users"), forecast_df.drop("actual_users")
    )


def conversion_rate(paths, removed_channel=None):
    """Iterate the Markov chain to get its conversion rate, dropping mass that enters ``removed_channel``."""
    transition_counts = Counter(
        transition for path in paths for transition in pairwise(path)
    )
    outgoing_counts = Counter(source for path in paths for source in path[:-1])
    mass, converted_mass = {0: 1.0}, 0.0
    while sum(mass.values()) > 1e-14:
        next_mass = Counter()
        for (source, target), count in transition_counts.items():
            next_mass[target] += mass.get(source, 0.0) * count / outgoing_counts[source]
        converted_mass += next_mass[1]
        mass = {
            state: prob
            for state, prob in next_mass.items()
            if state not in (1, -1, removed_channel)
        }
    return converted_mass


def test_removal_effects_match_simulated_markov_chain(spark, odd):
    journeys_sql = """-- uses: usable_events, linked_purchases
        WITH touches AS (
            SELECT DISTINCT app_short, user_id, install_time, media_source,
                   min(install_time) OVER (PARTITION BY app_short, user_id) AS start
            FROM usable_events WHERE media_source NOT NULL
        ),
        ended AS (
            SELECT *, (SELECT min(created) FROM linked_purchases p
                       WHERE p.app_short = t.app_short AND p.user_id = t.user_id
                         AND revenue_usd > 0 AND created >= start) AS converted
            FROM touches t
        )
        SELECT list(media_source ORDER BY install_time, media_source), converted NOT NULL
        FROM ended WHERE converted IS NULL OR install_time <= converted
        GROUP BY app_short, user_id, converted
    """
    # Non-channel states: 0 = start, 1 = converted, -1 = not converted.
    paths = [
        [0, *channels, 1 if converted else -1]
        for channels, converted in sql_rows(odd, journeys_sql)
    ]
    base_rate = conversion_rate(paths)
    rates_after_removal = {
        name: conversion_rate(paths, name)
        for name in {c for p in paths for c in p[1:-1]}
    }
    expected = [
        (name, base_rate, rate, 1 - rate / base_rate)
        for name, rate in rates_after_removal.items()
    ]
    assert_same_rows(queries.markov_channel_credit(spark, odd), expected)

    with hot_key_threshold(spark, 25):
        data = Dataset(spark, odd)
        transitions_df = markov.count_transitions(data.events, data.linked_payments)
        assert_same_rows(markov.removal_effects(transitions_df), expected)


def test_removal_effect_is_null_without_conversions(spark):
    transitions_df = make_dataframe(
        spark, [("a", None, 2, 0)], "channel string, next string, steps long, paid long"
    )
    assert_same_rows(markov.removal_effects(transitions_df), [("a", 0.0, 0.0, None)])


def test_uplift_recovers_known_effect_despite_selection_bias(spark):
    rng, rows = np.random.default_rng(3), []
    # Both campaigns target past spenders. Only "useful" adds revenue: 2 per return.
    campaigns = (("organic", 0.2, 0), ("useful", 0.8, 2), ("useless", 0.8, 0))
    for channel, high_spender_rate, effect in campaigns:
        for is_high_spender, noise in zip(
            rng.random(2_000) < high_spender_rate, rng.normal(size=2_000)
        ):
            stratum = ("g0_as", 2022, None, False, int(is_high_spender))
            rows.append(
                (*stratum, channel, float(10 * is_high_spender + effect + noise))
            )
    rows.append(("g1_gp", 2022, None, False, 0, "incomparable", 5.0))
    data_types = ("string", "int", "string", "boolean", "int", "string", "double")
    columns = (*uplift.STRATUM, "media_source", "revenue")
    returns_df = make_dataframe(
        spark, rows, ", ".join(map(" ".join, zip(columns, data_types, strict=True)))
    )

    estimates = {
        row.media_source: row
        for row in uplift.estimate_channel_uplift(returns_df).collect()
    }
    for channel, effect in (("useful", 2), ("useless", 0)):
        low = estimates[channel].uplift_low
        high = estimates[channel].uplift_high
        assert effect - 0.2 < low < effect < high < effect + 0.2
    # This app has no organic returns, so the baseline falls back to those in the same spend tier.
    assert estimates["incomparable"].matched_returns == 0
    assert estimates["incomparable"].added_revenue == pytest.approx(5, abs=0.1)


def test_uplift_includes_all_mature_paid_returns(spark, odd):
    paid_returns_sql = """-- uses: eligible_returns
        SELECT media_source, count(*) FROM eligible_returns
        WHERE media_source NOT IN ('organic', '') AND install_time < DATE '2023-11-01'
        GROUP BY ALL
    """
    estimates = queries.paid_return_uplift(spark, odd).collect()
    assert_same_rows([row[:2] for row in estimates], sql_rows(odd, paid_returns_sql))
    for row in estimates:
        assert row.added_revenue == pytest.approx(
            row.uplift_per_return * row.paid_returns
        )
