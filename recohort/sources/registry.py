"""Lookups in the app registry, which maps each app code to the project storing its snapshots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recohort.functions.labels import first_matching_label, split_app_code


class UnknownApp(ValueError):
    """A requested app code is not in the registry."""


def resolve_apps(registry_df: DataFrame, apps: Sequence[str]) -> dict[str, int]:
    """Map each app code to its project ID. Raise ``UnknownApp`` for unregistered codes."""
    requested_df = registry_df.filter(F.col("app_short").isin(list(apps)))
    project_ids = dict(requested_df.select("app_short", "project_id").collect())
    unknown_apps = [app for app in apps if app not in project_ids]
    if unknown_apps:
        raise UnknownApp(f"Not in the app registry: {unknown_apps}")
    return project_ids


def lookup_project_id(
    df: DataFrame, registry_df: DataFrame, strict: bool = False
) -> DataFrame:
    """Split ``app_short`` into title and platform, and join on them to look up the project ID.

    ``status`` is ``resolved``, ``unknown`` or ``malformed``. If ``strict`` is set, an unresolved
    code fails the job instead.
    """
    title, platform = split_app_code(F.col("app_short"))
    joined_df = df.withColumns({"title": title, "platform": platform}).join(
        registry_df.select("title", "platform", "project_id"),
        ["title", "platform"],
        "left",
    )
    if strict:
        message = F.concat_ws(" ", F.lit("Not in the app registry:"), "app_short")
        joined_df = joined_df.withColumn(
            "project_id", F.coalesce("project_id", F.raise_error(message))
        )
    status = first_matching_label(
        {"malformed": F.isnull("title"), "unknown": F.isnull("project_id")},
        otherwise="resolved",
    )
    return joined_df.select(
        *df.columns, "title", "platform", "project_id", status.alias("status")
    )
