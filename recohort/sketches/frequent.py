"""Heavy hitter detection: find a table's most frequent ids without counting every id."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recohort.operators.joins import known, union_by_name

# The id column of each table that can contain placeholder or shared ids.
ID_COLUMNS = {
    "activity_snapshots": "event_user",
    "purchases": "player_id",
    "paid_reinstalls": "customer_user_id",
    "organic_reinstalls": "customer_user_id",
    "retargeting_conversions": "customer_user_id",
}

_NUM_COUNTERS = 16_384


def heavy_ids(
    ids_by_table: Mapping[str, DataFrame], share_denominator: int = 100
) -> DataFrame:
    """Find the ids that make up at least ``1 / share_denominator`` of a table's non-null id values.

    Takes a single-column DataFrame per table. The first pass counts rows into a fixed number of
    hashed counters, as a count-min sketch does. Only ids whose counter reaches the threshold can be
    heavy hitters; the second pass counts those candidates.
    """
    ids = union_by_name(
        df.toDF("id_value").withColumn("source_table", F.lit(table_name))
        for table_name, df in ids_by_table.items()
    )
    ids = ids.filter(known("id_value"))
    ids = ids.withColumn(
        "counter", F.pmod(F.xxhash64("id_value"), F.lit(_NUM_COUNTERS))
    )
    meets_threshold = F.col("count") * share_denominator >= F.col("total_rows")

    counters = ids.groupBy("source_table", "counter").count()
    total_rows = F.sum("count").over(Window.partitionBy("source_table"))
    heavy_counters = (
        counters.withColumn("total_rows", total_rows)
        .filter(meets_threshold)
        .drop("count")
    )
    # Safe to broadcast: at most share_denominator counters per table can reach the threshold.
    candidates = ids.join(F.broadcast(heavy_counters), ["source_table", "counter"])
    heavy_hitters = (
        candidates.groupBy("source_table", "id_value", "total_rows")
        .count()
        .filter(meets_threshold)
    )
    heavy_hitters = heavy_hitters.withColumnRenamed("count", "approx_rows")
    return heavy_hitters.select("source_table", "id_value", "approx_rows", "total_rows")
