"""Identity resolution over the graph of user id and player id links, across all apps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recohort.operators.graph import connected_components, find_nearest_sources
from recohort.operators.joins import known, splittable_join, union_by_name
from recohort.plans.links import link_rows
from recohort.sources.scratch import stage


def identity_clusters(identities: DataFrame) -> DataFrame:
    """Assign each user id to a cluster of ids that are transitively connected by shared players.

    Each player is represented by its minimum user id, so a player with n users adds n - 1 edges.
    Most players have a single user and add none.
    """
    links = link_rows(identities).filter(known("user_id")).drop("app_short")
    anchors = links.filter(known("player_id")).groupBy("player_id")
    anchors = stage(anchors.agg(F.min("user_id").alias("anchor")), "anchors")
    edges = splittable_join(links, anchors, ["player_id"]).select("user_id", "anchor")
    components = connected_components(edges.toDF("node", "other")).toDF(
        "user_id", "component"
    )

    anchor_users = anchors.withColumnRenamed("anchor", "user_id")
    users = union_by_name([links.select("user_id"), anchor_users]).groupBy("user_id")
    users = users.agg(F.count("player_id").alias("players")).join(
        components, "user_id", "left"
    )
    users = stage(
        users.withColumn("component", F.coalesce("component", "user_id")), "users"
    )
    clusters = users.groupBy("component").agg(
        F.min("user_id").alias("cluster_id"),
        F.count("*").alias("cluster_users"),
        F.sum("players").alias("cluster_players"),
    )
    return splittable_join(users, clusters, ["component"]).drop("component", "players")


def _node_id(column: str) -> Column:
    """Build a graph node id, prefixed so that equal user and player ids do not collide."""
    return F.concat(F.lit(column[0]), F.col(column))


def nearest_installs(identities: DataFrame, users: DataFrame) -> DataFrame:
    """For each id without an install, return ``hops`` to the nearest installs and the earliest one.

    Ids that cannot reach an install are omitted. No shortest path passes through an id with an
    install, so after the first hop the search only covers the few links between ids without one.
    """
    user_node = _node_id("user_id")
    player_node = _node_id("player_id")
    installs = users.select(
        F.explode(F.array(user_node, player_node)).alias("node"), "install_datetime"
    )
    installs = installs.filter(known("node")).groupBy("node")
    installs = installs.agg(
        F.struct(F.min("install_datetime").alias("value")).alias("install")
    )

    links = link_rows(identities).filter(known("user_id", "player_id"))
    links = links.select(user_node.alias("node"), player_node.alias("other"))
    for endpoint in ("node", "other"):
        links = splittable_join(
            links, installs.toDF(endpoint, f"{endpoint}_install"), [endpoint], "left"
        )
    user_has_install = known("node_install")
    player_has_install = known("other_install")
    links = stage(links.filter(~user_has_install | ~player_has_install), "open_links")

    neighbours = links.filter(user_has_install | player_has_install).groupBy(
        F.when(user_has_install, F.col("other")).otherwise(F.col("node")).alias("node")
    )
    first_install = F.min(F.coalesce("node_install.value", "other_install.value"))
    neighbours = neighbours.agg(first_install.alias("value"))
    reachable = find_nearest_sources(
        links.filter(~user_has_install & ~player_has_install), neighbours
    )
    hops = (F.col("hops") + 1).alias("hops")
    return reachable.select("node", hops, F.col("value").alias("first_install_time"))


def recover_lost_installs(lost: DataFrame, nearest: DataFrame) -> DataFrame:
    """Left join lost users to ``nearest_installs``, leaving nulls if no install is reachable."""
    lost_users = (
        lost.select("user_id").distinct().withColumn("node", _node_id("user_id"))
    )
    return lost_users.join(nearest, "node", "left").drop("node")
