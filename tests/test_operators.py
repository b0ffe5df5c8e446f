"""Compare generic operators with brute-force results, treating no, one or all keys as hot."""

from __future__ import annotations

from collections import defaultdict
from datetime import timedelta
from random import Random

import pytest
from pyspark.sql import functions as F

from recohort.functions.money import exact
from recohort.operators.graph import connected_components, find_nearest_sources
from recohort.operators.joins import label_changes
from recohort.operators.ordered import (
    SUM,
    asof_join,
    with_running_aggregates,
    with_lead,
)
from recohort.operators.periods import Period, range_join, period_totals
from recohort.operators.skew import HotKeys
from tests.support import (
    assert_same_rows,
    at,
    make_dataframe,
    hot_key_threshold,
    collect_rows,
)

POINT_SCHEMA = "key string, time timestamp_ntz, id long"
SPAN_SCHEMA = "key string, start timestamp_ntz, end timestamp_ntz, span long"


def moment(rng):
    return at("2022-03-12") + timedelta(
        minutes=rng.choice([20, 170]) * rng.randrange(25)
    )


def points(seed, count=120):
    rng = Random(seed)
    keys = ["hot", "hot", "hot", "a", "b", None]
    return [
        (rng.choice(keys), moment(rng) if n % 15 else None, n) for n in range(count)
    ]


def spans(seed):
    rng = Random(seed)
    return [(key, start, moment(rng), n) for key, start, n in points(seed + 1, 60)]


def span_contains_point(span, point):
    (key, start, end, _), (point_key, time, _) = span, point
    return None not in (key, start, time) and key == point_key and start <= time < end


@pytest.fixture(params=["no key", "one key", "every key"])
def hot(request, spark):
    one_key = HotKeys(F.col("key").eqNullSafe("hot"))
    return {"no key": HotKeys(), "one key": one_key, "every key": HotKeys.every_key()}[
        request.param
    ]


def test_finds_all_hot_keys_above_threshold(spark):
    weighted_rows = [("a", 1)] * 3 + [(None, 1)] * 3 + [("b", 5), ("c", 1)]
    df = make_dataframe(spark, weighted_rows, "key string, n int")

    def find_hot_keys(**options):
        hot_keys = HotKeys.find(df, ["key"], **options)
        return {key for key, _ in df.filter(hot_keys.test).collect()}

    assert not HotKeys.find(df, ["key"])
    with hot_key_threshold(spark, 2):
        assert find_hot_keys() == {"a", None}
        assert find_hot_keys(weight="n") == {"a", "b", None}
        many_keys_df = spark.range(60_000).select((F.col("id") % 20_000).alias("key"))
        assert (
            many_keys_df.filter(HotKeys.find(many_keys_df, ["key"]).test).count()
            == 60_000
        )


def test_with_lead(spark, hot):
    rows, expected = points(1), []
    for key in {key for key, _, _ in rows}:
        group = [row for row in rows if row[0] == key]
        group.sort(key=lambda row: (row[1] or at("9999-01-01"), row[2]))
        expected += [
            (*row, lead and lead[2]) for row, lead in zip(group, [*group[1:], None])
        ]
    actual = with_lead(
        make_dataframe(spark, rows, POINT_SCHEMA),
        ["key"],
        ["time", "id"],
        {"next": "id"},
        hot,
    )
    assert_same_rows(actual, expected)


def test_running_sum_includes_ties(spark, hot):
    rows = [row for row in points(2) if None not in row] * 2 + [
        ("hot", None, None),
        (None,) * 3,
    ]

    def running_sum(key, time):
        return sum(n for row_key, ts, n in rows if row_key == key and ts and ts <= time)

    expected = [(key, time, time and running_sum(key, time)) for key, time, _ in rows]
    actual = with_running_aggregates(
        make_dataframe(spark, rows, POINT_SCHEMA), ["key"], ["time"], {"id": SUM}, hot
    )
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("forward", [False, True])
def test_asof_join(spark, hot, forward):
    left, right = points(3) * 2, points(4, 40)

    def find_nearest_id(key, time):
        same_key = [
            row[1:]
            for row in right
            if None not in (key, time, row[1]) and row[0] == key
        ]
        candidates = [
            row for row in same_key if (row[0] >= time if forward else row[0] <= time)
        ]
        return (min if forward else max)(candidates, default=(None, None))[1]

    dfs = make_dataframe(spark, left, POINT_SCHEMA), make_dataframe(
        spark, right, POINT_SCHEMA
    )
    actual = asof_join(*dfs, ["key"], "time", ["time", "id"], hot, forward)
    expected = [(row_id, find_nearest_id(key, time)) for key, time, row_id in left]
    assert_same_rows(actual.select("id", "match.id"), expected)


def test_range_join(spark, hot):
    left, right = spans(5), points(7)
    period = Period(F.col("start"), F.col("end"))
    dfs = make_dataframe(spark, left, SPAN_SCHEMA), make_dataframe(
        spark, right, POINT_SCHEMA
    )
    expected = [
        (span[3], point[2])
        for span in left
        for point in right
        if span_contains_point(span, point)
    ]
    actual = range_join(*dfs, ["key"], period, "time", hot)
    assert_same_rows(actual.select("span", "id"), expected)


def totals(spark, span_rows, amount_rows):
    amounts = "key string, time timestamp_ntz, amount double"
    amounts = make_dataframe(spark, amount_rows, amounts).withColumn(
        "amount", exact(F.col("amount"))
    )
    dfs = make_dataframe(spark, span_rows, SPAN_SCHEMA), amounts
    periods = {"total": Period(F.col("start"), F.col("end"))}
    return dict(
        collect_rows(period_totals(*dfs, ["key"], periods, "time", "amount", ["span"]))
    )


def test_period_totals(spark):
    left = spans(8)
    right = [(key, time, n / 4 if n % 7 else None) for key, time, n in points(10)]
    actual = totals(spark, left, right)
    for span in left:
        amounts = [
            point[2]
            for point in right
            if span_contains_point(span, point) and point[2] is not None
        ]
        assert actual.get(span[3]) == (sum(amounts) if amounts else None)


def test_refund_nets_to_zero_after_large_running_total(spark):
    history = [("a", at("2022-01-01") + timedelta(hours=n), 1e6 / 3) for n in range(50)]
    purchase_and_refund = [("a", at("2022-06-01"), 0.1), ("a", at("2022-06-02"), -0.1)]
    span_rows = [("a", at("2022-05-01"), at("2022-07-01"), 1)]
    assert totals(spark, span_rows, history + purchase_and_refund) == {1: 0.0}


def test_label_changes_uses_null_safe_equality(spark):
    before = make_dataframe(
        spark, [(None, None), ("a", 1), ("gone", 1)], "key string, value int"
    )
    after = make_dataframe(
        spark, [(None, None), ("a", None), ("b", 1)], "key string, value int"
    )
    expected = [(None, None, "unchanged"), ("a", None, "updated"), ("b", 1, "inserted")]
    assert_same_rows(label_changes(before, after, ["key"]), expected)


def search(edges, sources):
    """Run a plain Python BFS, mapping each reachable node to (hops, min nearest-source value)."""
    neighbours = defaultdict(set)
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    visited, frontier, hops = {}, dict(sources), 0
    while frontier:
        visited |= {node: (hops, value) for node, value in frontier.items()}
        candidates = defaultdict(list)
        for node, value in frontier.items():
            for dst in neighbours[node] - visited.keys():
                candidates[dst].append(value)
        frontier = {
            node: min(filter(None, values), default=None)
            for node, values in candidates.items()
        }
        hops += 1
    return visited


@pytest.fixture(scope="module")
def edges():
    """A long path of shuffled IDs, a cycle, a star, random edges, a self-loop and a duplicate."""
    rng = Random(11)
    path = rng.sample(range(300), 300)
    cycle = [(1_000 + n, 1_000 + (n + 1) % 9) for n in range(9)]
    star = [(2_000, 2_001 + n) for n in range(50)]
    random_edges = [
        (3_000 + rng.randrange(40), 3_000 + rng.randrange(40)) for _ in range(45)
    ]
    return [
        *zip(path, path[1:]),
        *cycle,
        *star,
        *random_edges,
        (4_000, 4_000),
        cycle[0],
    ]


def test_connected_components(spark, edges):
    members = defaultdict(set)
    components = connected_components(
        make_dataframe(spark, edges, "node long, other long")
    )
    for node, component in components.collect():
        members[component].add(node)
    assert set().union(*members.values()) == {
        node for a, b in edges if a != b for node in (a, b)
    }
    for component, nodes in members.items():
        assert nodes == search(edges, {component: 1}).keys()


def test_find_nearest_sources(spark, edges):
    sources = {edges[0][0]: 7, edges[100][0]: 3, 1_000: 5, 1_004: 2}
    sources |= {2_001: None, 3_001: 4, 5_000: 1}
    actual = find_nearest_sources(
        make_dataframe(spark, edges, "node long, other long"),
        make_dataframe(spark, list(sources.items()), "node long, value long"),
    )
    expected = [(node, *nearest) for node, nearest in search(edges, sources).items()]
    assert_same_rows(actual.select("node", "hops", "value"), expected)
