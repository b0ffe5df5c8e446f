"""Column expressions for labeling report dimensions and parsing app codes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

from recohort.settings import ABSENCE_BUCKET_EDGES, MASKED_CHANNELS


def first_matching_label(
    conditions: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the first label whose condition is true, treating null conditions as false."""
    labels = [F.when(cond, label) for label, cond in conditions.items()]
    return F.coalesce(*labels, F.lit(otherwise).cast("string"))


def inactivity_bucket(
    days: Column, edges: Sequence[int] = ABSENCE_BUCKET_EDGES
) -> Column:
    """Bucket inactive days into labels such as ``30-59`` or ``180+``; null below the first edge."""
    bounded_buckets = {
        f"{low}-{high - 1}": days.between(low, high - 1)
        for low, high in pairwise(edges)
    }
    return first_matching_label({**bounded_buckets, f"{edges[-1]}+": days >= edges[-1]})


def unmask_channel(
    channel: Column, mapping: Mapping[str, str] = MASKED_CHANNELS
) -> Column:
    """Map masked channel names to their real names, leaving other values unchanged."""
    return F.coalesce(
        *[F.when(channel == masked, name) for masked, name in mapping.items()], channel
    )


def collapse_to_other(col: Column, allowlist: Sequence[str]) -> Column:
    """Replace nulls and values with no exact match in the allowlist with ``Other``."""
    return F.when(col.isin(list(allowlist)), col).otherwise("Other")


def split_app_code(app_code: Column) -> tuple[Column, Column]:
    """Split ``<title>_<platform>``; both parts are null unless there is exactly one underscore."""
    parts = F.split(app_code, "_")
    is_valid = F.size(parts) == 2
    return F.when(is_valid, parts[0]), F.when(is_valid, parts[1])


def is_blank(text: Column) -> Column:
    """Check whether a string is null or empty. Whitespace-only strings are not considered blank."""
    return text.isNull() | (text == "")
