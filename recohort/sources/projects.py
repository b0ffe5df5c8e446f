"""Reader for activity snapshots in their source layout: one table per project, no app column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recohort.operators.joins import empty_dataframe
from recohort.sources.files import HadoopFileSystem
from recohort.sources.registry import resolve_apps

_PROJECT_TABLE_SCHEMA = (
    "event_user string, last_active bigint, hour bigint, project_id bigint"
)


def read_project_snapshots(
    folder: str, registry_df: DataFrame, apps: Sequence[str]
) -> DataFrame:
    """Read only the requested apps' snapshots from ``<folder>/project_id=<id>`` in a single scan.

    An unregistered app raises ``UnknownApp``. An app without a table contributes no rows.
    """
    spark = registry_df.sparkSession
    partitions = {
        f"project_id={project_id}"
        for project_id in resolve_apps(registry_df, apps).values()
    }
    paths = [
        f"{folder}/{name}"
        for name in HadoopFileSystem(spark, folder).names(folder)
        if name in partitions
    ]
    if paths:
        snapshots_df = (
            spark.read.schema(_PROJECT_TABLE_SCHEMA)
            .option("basePath", folder)
            .parquet(*paths)
        )
    else:
        snapshots_df = empty_dataframe(spark, _PROJECT_TABLE_SCHEMA)
    # Safe to broadcast: app codes are unique in the registry, so there is one row per requested app.
    app_lookup_df = registry_df.filter(F.col("app_short").isin(list(apps))).select(
        "project_id", "app_short"
    )
    return snapshots_df.join(F.broadcast(app_lookup_df), "project_id")
