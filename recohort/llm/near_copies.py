"""Near-duplicate detection by the Jaccard similarity of word shingle sets.

Each distinct shingle set is one *node* with a HyperMinHash sketch. Nodes that match in a band of
registers share an LSH bucket, and each is compared only with the bucket's hub: first by estimated
similarity, then on the full sets. This takes a few pairs per node, regardless of cluster size.

A bucket whose non-hub nodes span several connected components may contain a missed edge. Its nodes
go through a prefix filter (Xiao et al., 2008), which generates every cross-component pair that can
still meet the threshold. Buckets are never capped or expanded into all their pairs.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from recohort.llm.components import assign_components, link_components
from recohort.llm.hyperminhash import HyperMinHash
from recohort.llm.tasks import apply_row_udf, stage_and_clean_shuffle
from recohort.llm.texts import (
    DOC_KEY,
    change_mask,
    hash_strings,
    key_columns,
    select_keyed_texts,
    window_hashes,
)
from recohort.operators.groups import first_per_group
from recohort.operators.joins import splittable_join, union_by_name
from recohort.sources.scratch import release

# A pair is verified unless its estimate is this many standard errors below the threshold.
_STANDARD_ERRORS = 5


def shingle_set(width: int, text: bytes) -> np.ndarray:
    """Return sorted distinct hashes of ``width``-word shingles. A shorter text is one shingle."""
    word_hashes = hash_strings(text.lower().split())
    shingles = np.sort(window_hashes(word_hashes, min(width, len(word_hashes))))
    return shingles[change_mask(shingles)]


def _compute_sketch(sketcher: HyperMinHash, width: int, text: bytes) -> tuple:
    shingles = shingle_set(width, text)
    registers = sketcher.registers(shingles)
    bands = sketcher.band_keys(registers)
    return xxh3_128_digest(shingles), len(shingles), registers.tobytes(), bands


def _join_pair_columns(
    pairs: DataFrame, shingle_sets: DataFrame, *columns: str
) -> DataFrame:
    """Join ``columns`` for both nodes of each pair, naming those of ``other`` ``other_<name>``."""
    left = shingle_sets.select("node", *columns)
    right = left.toDF("other", *[f"other_{name}" for name in columns])
    return splittable_join(splittable_join(pairs, left, ["node"]), right, ["other"])


def _verify_candidate_pairs(
    pairs: DataFrame,
    shingle_sets: DataFrame,
    sketcher: HyperMinHash,
    threshold: Fraction,
) -> DataFrame:
    """Filter candidate pairs by estimated similarity, then by exact Jaccard similarity."""
    joined = _join_pair_columns(
        pairs.distinct(), shingle_sets, "registers", "size", "shingles"
    )
    input_columns = "registers", "other_registers", "size", "other_size"
    estimate = apply_row_udf(
        sketcher.similarity, "value double, buckets int", *input_columns
    )
    std_error = F.sqrt(float(threshold * (1 - threshold)) / F.col("estimate.buckets"))
    min_estimate = (
        float(threshold) - _STANDARD_ERRORS * std_error - 1 / F.col("estimate.buckets")
    )
    candidates = joined.withColumn("estimate", estimate).filter(
        F.col("estimate.value") >= min_estimate
    )

    overlap = F.size(F.array_intersect("shingles", "other_shingles")).cast("long")
    numerator, denominator = threshold.as_integer_ratio()
    meets_threshold = (
        overlap * (numerator + denominator)
        >= (F.col("size") + F.col("other_size")) * numerator
    )
    return candidates.filter(meets_threshold).select(pairs.columns)


def _shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return the nodes of multi-node buckets. ``company`` sums those buckets' sizes per node."""
    node_buckets = nodes.select("node", F.explode("bands").alias("bucket"))
    bucket_sizes = node_buckets.groupBy("bucket").count().filter("count > 1")
    total_size = F.sum("count").over(Window.partitionBy("node")).alias("company")
    return splittable_join(node_buckets, bucket_sizes, ["bucket"]).select(
        "bucket", "node", total_size
    )


def _pair_with_bucket_hubs(shared_buckets: DataFrame) -> DataFrame:
    """Pair each non-hub ``node`` of a ``bucket`` with the bucket's hub as ``other``.

    The hub is the node with the largest total bucket size (``company``). Among variants of one
    text, it is the closest to the original, so it connects variants too dissimilar to match directly.
    """
    hubs = shared_buckets.groupBy("bucket").agg(
        F.max(F.struct("company", "node"))["node"].alias("other")
    )
    return splittable_join(shared_buckets.drop("company"), hubs, ["bucket"]).filter(
        "node != other"
    )


def _unresolved_bucket_members(members: DataFrame) -> DataFrame:
    """Return the node and component of each member of a bucket that spans several components."""
    spans_components = (F.min("component") != F.max("component")).alias("spread")
    buckets = members.groupBy("bucket").agg(spans_components).filter("spread")
    return splittable_join(members, buckets, ["bucket"], "semi").select(
        "node", "component"
    )


def _prefix_filter_shingles(shingle_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each node's prefix: the shingles that could be the rarest it shares with a match.

    The overlap of such a pair is limited to that shingle and the more frequent ones. This gives an
    upper bound on the size of the matching set, returned as ``reach``.
    """
    numerator, denominator = threshold.as_integer_ratio()
    shingles = shingle_sets.select(
        "node", "component", "size", F.explode("shingles").alias("shingle")
    )
    counts = shingles.groupBy("shingle").count().filter("count > 1")
    frequency_window = Window.partitionBy("node").orderBy(F.desc("count"), "shingle")
    max_overlap = F.row_number().over(frequency_window).cast("long")
    max_other_size = F.floor(
        max_overlap * (numerator + denominator) / numerator
    ) - F.col("size")
    with_bounds = splittable_join(shingles, counts, ["shingle"]).withColumn(
        "reach", max_other_size
    )
    return with_bounds.filter(
        F.col("reach") * denominator >= F.col("size") * numerator
    ).drop("count")


def _pairs_across_components(prefixes: DataFrame) -> DataFrame:
    """Return cross-component pairs that share a prefix shingle and satisfy both size bounds.

    ``other`` is never the larger set. Joining to per-component aggregates first avoids generating
    pairs within a component.
    """
    smaller_sets = prefixes.filter("reach >= size").select(
        "shingle",
        F.col("node").alias("other"),
        *[
            F.col(name).alias(f"other_{name}")
            for name in ("component", "size", "reach")
        ],
    )
    group_keys = ["shingle", "other_component"]
    component_bounds = smaller_sets.groupBy(*group_keys).agg(
        F.min("other_size").alias("other_size"),
        F.max("other_reach").alias("other_reach"),
    )
    size_filter = "size <= other_reach and other_size <= least(size, reach)"
    candidates = splittable_join(prefixes, component_bounds, ["shingle"]).filter(
        size_filter
    )
    candidates = candidates.filter("component != other_component").drop(
        "other_size", "other_reach"
    )
    pairs = splittable_join(candidates, smaller_sets, group_keys).filter(size_filter)
    return pairs.select("node", "other", "component", "other_component")


def _cluster_candidate_nodes(
    texts: DataFrame,
    nodes: DataFrame,
    sketcher: HyperMinHash,
    width: int,
    threshold: Fraction,
) -> DataFrame:
    """Return the ``digest``, ``doc_id`` and ``component`` of each node that shares a bucket."""
    shared_buckets = stage_and_clean_shuffle(_shared_buckets(nodes), "shared_buckets")
    members = stage_and_clean_shuffle(
        _pair_with_bucket_hubs(shared_buckets), "bucket_members"
    )
    candidate_nodes = shared_buckets.select("node").distinct()
    shingle_sets = texts.drop("doc_id").join(
        nodes.drop("bands").join(candidate_nodes, "node"), DOC_KEY
    )
    shingles = apply_row_udf(partial(shingle_set, width), "array<long>", "text")
    shingle_sets = stage_and_clean_shuffle(
        shingle_sets.dropDuplicates(DOC_KEY)
        .withColumn("shingles", shingles)
        .drop("text"),
        "sets",
    )

    edges = _verify_candidate_pairs(
        members.select("node", "other"), shingle_sets, sketcher, threshold
    )
    components = link_components(edges)

    unresolved = _unresolved_bucket_members(
        assign_components(members, components)
    ).distinct()
    unresolved = stage_and_clean_shuffle(
        shingle_sets.drop(*DOC_KEY, "digest").join(unresolved, "node"), "unsettled"
    )
    prefixes = stage_and_clean_shuffle(
        _prefix_filter_shingles(unresolved, threshold), "prefixes"
    )
    cross_edges = _verify_candidate_pairs(
        _pairs_across_components(prefixes), unresolved, sketcher, threshold
    )
    merged_components = link_components(
        cross_edges.select("component", "other_component")
    )

    assigned = assign_components(
        shingle_sets.select("node", "digest", "doc_id"), components
    )
    clustered = stage_and_clean_shuffle(
        assign_components(assigned, merged_components, "component"), "linked_nodes"
    )
    release(shared_buckets, members, shingle_sets, unresolved, prefixes)
    return clustered


def _group_near_duplicates(
    docs: DataFrame,
    similarity: float,
    shingle_words: int,
    sketcher: HyperMinHash | None,
) -> DataFrame:
    if not 0 < similarity <= 1 or shingle_words < 1:
        raise ValueError(
            "The similarity must be in (0, 1], and a shingle needs at least one word"
        )
    threshold = Fraction(similarity).limit_denominator(10_000)
    sketcher = sketcher or HyperMinHash()
    texts = select_keyed_texts(docs)
    sketch_schema = "digest binary, size long, registers binary, bands array<long>"
    sketch = apply_row_udf(
        partial(_compute_sketch, sketcher, shingle_words), sketch_schema, "text"
    )
    sketches = stage_and_clean_shuffle(
        texts.withColumn("sketch", sketch).select("doc_id", *DOC_KEY, "sketch.*"),
        "sketches",
    )

    distinct_sketches = first_per_group(
        sketches.filter("size > 0"), ["digest"], DOC_KEY
    )
    nodes = stage_and_clean_shuffle(
        distinct_sketches.withColumn("node", F.monotonically_increasing_id()), "nodes"
    )
    clustered = _cluster_candidate_nodes(
        texts, nodes, sketcher, shingle_words, threshold
    )

    min_doc_ids = clustered.groupBy("component").agg(F.min("doc_id").alias("smallest"))
    clustered = splittable_join(clustered, min_doc_ids, ["component"])
    candidate_ids = union_by_name(
        [nodes, clustered.withColumn("doc_id", F.col("smallest"))]
    )
    canonical_ids = candidate_ids.groupBy("digest").agg(F.min("doc_id").alias("leader"))
    component_id = F.coalesce("leader", "doc_id")
    return splittable_join(sketches, canonical_ids, ["digest"], "left").select(
        *DOC_KEY,
        "doc_id",
        F.col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def find_near_duplicates(
    docs: DataFrame,
    similarity: float = 0.75,
    shingle_words: int = 5,
    sketcher: HyperMinHash | None = None,
) -> DataFrame:
    """Cluster documents whose shingle sets have a Jaccard similarity of at least ``similarity``.

    ASCII letters are lowercased, and shingles are compared by 64-bit hashes. The result has one row
    per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the connected
    component) and ``kept`` (whether the row has that id). For a lower similarity, pass a
    ``sketcher`` with fewer rows per band.

    A text that is null or has no words never matches. Ids may be null or duplicated:
    ``component_id`` is null only if every id in the component is null. Other columns are ignored.
    Task memory is proportional to the task's longest text.
    """
    return _group_near_duplicates(docs, similarity, shingle_words, sketcher).drop(
        *DOC_KEY
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: float = 0.75,
    shingle_words: int = 5,
    sketcher: HyperMinHash | None = None,
) -> DataFrame:
    """Return the full rows that ``find_near_duplicates`` keeps, deduplicated by ``DOC_KEY``."""
    duplicates = _group_near_duplicates(
        docs, similarity, shingle_words, sketcher
    ).filter("not kept")
    distinct_docs = first_per_group(
        docs.select(*key_columns(), F.struct("*").alias("row")), DOC_KEY, DOC_KEY
    )
    return distinct_docs.join(
        stage_and_clean_shuffle(duplicates.select(*DOC_KEY), "near_copies"),
        DOC_KEY,
        "anti",
    ).select("row.*")
