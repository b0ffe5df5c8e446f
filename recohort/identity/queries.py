"""Identity resolution queries that run against an input directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recohort.identity import resolution
from recohort.plans.dataset import Dataset
from recohort.session import run_concurrently
from recohort.settings import DEFAULTS, Settings


def identity_clusters(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cluster user ids into persons using connected components over shared player ids."""
    return resolution.identity_clusters(Dataset(spark, input_dir, settings).identities)


def recover_lost_installs(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find the nearest known install in the identity graph for each lost user."""
    dataset = Dataset(spark, input_dir, settings)
    lost_reinstalls, nearest_installs = run_concurrently(
        spark,
        lambda: dataset.lost,
        lambda: resolution.nearest_installs(dataset.identities, dataset.users),
    )
    return resolution.recover_lost_installs(lost_reinstalls, nearest_installs)
