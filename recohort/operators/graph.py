"""Algorithms on undirected graphs, represented as edge lists with columns ``node`` and ``other``.

Each iteration is an aggregation and a join whose result is staged. Adjacency lists are never
collected, so even a node with a third of all edges has a cost proportional to its degree.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recohort.operators.joins import splittable_join, union_by_name
from recohort.sources.scratch import release, stage

# Most searches converge within this many iterations and avoid the cost of pointer jumping.
_PLAIN_PASSES = 6


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    forward = F.struct("node", "other")
    reverse = F.struct(F.col("other").alias("node"), F.col("node").alias("other"))
    return edges.select(F.inline(F.array(forward, reverse)))


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = (
        F.least("node", "other").alias("node"),
        F.greatest("node", "other").alias("other"),
    )
    return edges.filter(F.col("node") != F.col("other")).select(*endpoints).distinct()


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in a column with their labels, leaving unlabelled nodes unchanged."""
    joined = splittable_join(df, labels.toDF(column, "_label"), [column], "left")
    return joined.withColumn(column, F.coalesce("_label", column)).drop("_label")


def _replace_staged(previous: DataFrame, df: DataFrame, name: str) -> DataFrame:
    """Stage the next iteration's DataFrame and release the previous one."""
    df = stage(df, name)
    release(previous)
    return df


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with its ``component``, identified by a representative node.

    Uses randomized contraction: each iteration merges every node into the node with the lowest hash
    among itself and its neighbours. This shrinks any graph by a constant factor on average, so the
    iteration count is logarithmic in chain length (Bögeholz, Brand and Todor, "In-database
    connected component analysis", 2020).
    """
    edges = stage(_canonicalize_edges(edges), "edges")
    contractions = []
    while not edges.isEmpty():
        seed = F.lit(len(contractions))
        hashed_nodes = [
            F.struct(F.xxhash64(seed, column), F.col(column).alias("id"))
            for column in edges.columns
        ]
        representative = F.min(F.least(*hashed_nodes))["id"].alias("component")
        contraction = stage(
            _symmetrize_edges(edges).groupBy("node").agg(representative), "merges"
        )
        contractions.append(contraction)
        contracted_edges = _relabel(
            _relabel(edges, "node", contraction), "other", contraction
        )
        edges = _replace_staged(edges, _canonicalize_edges(contracted_edges), "edges")

    components = contractions.pop() if contractions else edges.toDF("node", "component")
    for contraction in reversed(contractions):
        components = _relabel(contraction, "component", components)
    return components


def _double_jumps(jumps: DataFrame) -> DataFrame:
    """Extend each jump that ends at a degree-2 node with the next jump in the same direction."""
    next_jumps = (
        jumps.filter("in_chain").select("node", F.struct("*")).toDF("other", "next")
    )
    # Cap the length so that jumps around a cycle cannot overflow.
    can_extend = (F.col("next.first") != F.col("last")) & (F.col("length") < 2**40)
    joined = splittable_join(jumps, next_jumps, ["other"]).filter(can_extend)
    length = (F.col("length") + F.col("next.length")).alias("length")
    return joined.select("node", "next.other", "first", "next.last", length, "in_chain")


def _init_jumps(arcs: DataFrame) -> DataFrame:
    """Convert arcs to jumps, where ``first`` follows the start node and ``last`` precedes the end."""
    chain_flags = arcs.groupBy("node").agg((F.count("*") == 2).alias("in_chain"))
    jumps = splittable_join(arcs, chain_flags, ["node"])
    return jumps.withColumns({"first": F.col("other"), "last": F.col("node")})


def find_nearest_sources(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each reachable ``node`` with its shortest distance to a source, in ``hops``.

    ``sources`` has one row per source: its ``node`` and a ``value``. The result's ``value`` is the
    minimum among the nearest sources.

    Each iteration propagates distances to neighbours until none improves. After a few iterations,
    the search also uses pointer jumping along unbranched chains. Jump lengths double each time, so
    the iteration count for such a chain is logarithmic in its length.
    """
    arcs = stage(
        _symmetrize_edges(_canonicalize_edges(edges)).withColumn(
            "length", F.lit(1).cast("long")
        ),
        "arcs",
    )
    frontier_flag = F.lit(True).alias("is_news")
    distances = stage(
        sources.select(
            "node", F.lit(0).cast("long").alias("hops"), "value", frontier_flag
        ),
        "best",
    )
    jumps = None
    for iteration in count(1):
        messages = splittable_join(arcs, distances.filter("is_news"), ["node"])
        if iteration > _PLAIN_PASSES:
            if jumps is None:
                jumps = stage(_init_jumps(arcs), "jumps")
            jumps = _replace_staged(jumps, _double_jumps(jumps), "jumps")
            messages = union_by_name(
                [messages, splittable_join(jumps, distances, ["node"])]
            )
        hops = (F.col("hops") + F.col("length")).alias("hops")
        messages = messages.select(
            F.col("other").alias("node"), hops, "value", frontier_flag
        )
        candidates = union_by_name(
            [distances.withColumn("is_news", F.lit(False)), messages]
        ).groupBy("node")
        nearest = F.min(F.struct("hops", F.isnull("value"), "value", "is_news")).alias(
            "winner"
        )
        new_distances = candidates.agg(nearest).select(
            "node", "winner.hops", "winner.value", "winner.is_news"
        )
        distances = _replace_staged(distances, new_distances, "best")
        if distances.filter("is_news").isEmpty():
            return distances.drop("is_news")
