"""Finding identical texts by progressive refinement, with built-in functions only.

Texts are grouped by length, the groups that remain by a hash of their first bytes, and only what
still remains is hashed whole. The remaining groups reach the texts as a bitmap of fixed size, so no
text is shuffled to learn whether it needs hashing. A stray bit costs one needless hash and changes
no result.

Texts are equal if their bytes are, and a null text equals the empty one. Of equal texts the row
with the largest ``doc_id`` stays; a null id loses to any other.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recohort.llm.texts import text_bytes
from recohort.operators.groups import first_per_group
from recohort.operators.joins import splittable_join
from recohort.sources.scratch import release, stage

PREFIX_BYTES = 64

# The bitmap is broadcast as at most this many rows of 64 bits.
BITMAP_WORDS = 2**21


def _blocking_key_columns() -> list[Column]:
    prefix = F.xxhash64(F.substring(text_bytes(), 1, PREFIX_BYTES))
    return [F.octet_length(text_bytes()).alias("length"), prefix.alias("prefix")]


def _find_duplicate_keys(probes: DataFrame, *keys: str) -> DataFrame:
    return probes.groupBy(*keys).count().filter("count > 1").drop("count")


def _hash_duplicate_candidates(
    docs: DataFrame, row: Column, bitmap_words: int
) -> DataFrame:
    """Each ``row``, whether it is ``alone`` in a group, and if not the ``digest`` of its text."""
    probes = stage(docs.select(*_blocking_key_columns()), "probes")
    same_length = splittable_join(
        probes, _find_duplicate_keys(probes, "length"), ["length"], "semi"
    )
    same_prefix = _find_duplicate_keys(same_length, "length", "prefix")

    slot = F.xxhash64("length", "prefix")
    word = F.pmod(F.shiftright(slot, 6), F.lit(bitmap_words))
    bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(slot, F.lit(64)).cast("int")
    )
    bitmap = same_prefix.groupBy(word.alias("word")).agg(F.bit_or(bit).alias("bits"))
    bitmap = stage(bitmap, "shared_prefixes")
    release(probes)

    texts = docs.select(
        row.alias("row"), text_bytes().alias("text"), *_blocking_key_columns()
    )
    texts = texts.withColumn("word", word).join(F.broadcast(bitmap), "word", "left")
    alone = F.coalesce(F.col("bits").bitwiseAND(bit), F.lit(0)) == 0
    digest = F.when(~alone, F.unhex(F.sha2("text", 256)))
    return texts.select("row", alone.alias("alone"), digest.alias("digest"))


def find_exact_duplicates(
    docs: DataFrame,
    carry: Mapping[str, Column] | None = None,
    bitmap_words: int = BITMAP_WORDS,
) -> DataFrame:
    """One row per input row: ``doc_id``, the ``keep_id`` that stays, ``group_size`` and ``kept``.

    ``carry`` names further columns to compute from the input; all others are ignored. Repeats of a
    row each count in the group's size and share their verdict.
    """
    carried = [column.alias(name) for name, column in (carry or {}).items()]
    rows = stage(
        _hash_duplicate_candidates(docs, F.struct("doc_id", *carried), bitmap_words),
        "digests",
    )
    doc_id = F.col("row.doc_id")

    single = rows.filter("alone").withColumns(
        {"keep_id": doc_id, "group_size": F.lit(1)}
    )
    hashed = rows.filter("not alone")
    groups = hashed.groupBy("digest").agg(
        F.max(doc_id).alias("keep_id"), F.count("*").alias("group_size")
    )
    judged = splittable_join(hashed, groups, ["digest"]).unionByName(single)
    kept = doc_id.eqNullSafe(F.col("keep_id")).alias("kept")
    further = [F.col("row")[name].alias(name) for name in carry or {}]
    return judged.select(doc_id, "keep_id", "group_size", kept, *further)


def drop_exact_duplicates(
    docs: DataFrame, bitmap_words: int = BITMAP_WORDS
) -> DataFrame:
    """Exactly one row per distinct text, with all its columns whatever their names.

    Only rows that needed hashing are shuffled, and of those one per text and task.
    """
    rows = _hash_duplicate_candidates(docs, F.struct("*"), bitmap_words)
    largest_id_first = F.bitwise_not(F.col("row.doc_id").cast("long"))
    winners = first_per_group(rows.filter("not alone"), ["digest"], [largest_id_first])
    return rows.filter("alone").unionByName(winners).select("row.*")
