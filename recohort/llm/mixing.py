"""Mixing sources to target weights, with built-in functions only.

A budget of tokens flows down a tree of domains, their languages and their sources. Siblings share
their parent's budget by weight. What one cannot fill goes to the others, so a shortage only reaches
an ancestor's siblings once the whole branch is used up. Each leaf then reads its documents in a
seeded order, epoch after epoch, until its budget is met.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recohort.llm.texts import WORD_PATTERN, text_bytes
from recohort.operators.joins import splittable_join
from recohort.sources.scratch import release, stage

LEAF_KEY = ["domain", "lang", "source"]
OTHER_DOMAIN = "other"
UNKNOWN = "unknown"

# A leaf's order is cut into ever narrower ranges by this many leading bits. Each pass brings at
# most 128 sums of a leaf together, and only the last range's documents are ever sorted.
_RANGE_BITS = (7, 14)


@dataclass(frozen=True)
class MixConfig:
    """What a mix should consist of.

    Attributes:
        domains: The sources of each domain. All others belong to the domain "other".
        domain_weights, language_weights, source_weights: Weights among siblings. A null language
            or source goes by the name "unknown". A weight of 0 leaves the branch out.
        unlisted_weight: The weight of a name that has none of its own.
        tokens: The size of the mix. Without it, the size is ``corpus_share`` of the corpus.
        max_epochs: How often a document may appear.
        seed: Chooses the order of every epoch.
    """

    domains: Mapping[str, Sequence[str]] = field(default_factory=dict)
    domain_weights: Mapping[str, float] = field(default_factory=dict)
    language_weights: Mapping[str, float] = field(default_factory=dict)
    source_weights: Mapping[str, float] = field(default_factory=dict)
    unlisted_weight: float = 1.0
    tokens: int | None = None
    corpus_share: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self) -> None:
        weights = chain.from_iterable(level.values() for level in self.weights.values())
        sizes = (
            self.unlisted_weight,
            self.tokens or 0,
            self.corpus_share,
            self.max_epochs,
        )
        if not all(number >= 0 for number in (*weights, *sizes)):
            raise ValueError("Weights, sizes and epochs cannot be negative")
        sources = list(chain.from_iterable(self.domains.values()))
        if len(sources) != len(set(sources)):
            raise ValueError("A source can only belong to one domain")

    @property
    def weights(self) -> dict[str, Mapping[str, float]]:
        return dict(
            zip(
                LEAF_KEY,
                (self.domain_weights, self.language_weights, self.source_weights),
            )
        )


def word_count() -> Column:
    """The default measure of a document: its number of words."""
    return F.regexp_count("text", F.lit(WORD_PATTERN))


def _lookup(table: Mapping, key: Column, default: object) -> Column:
    if not table:
        return F.lit(default)
    entries = F.create_map(*map(F.lit, chain.from_iterable(table.items())))
    return F.coalesce(F.try_element_at(entries, key), F.lit(default))


def _weight(recipe: MixConfig, level: str) -> Column:
    return _lookup(recipe.weights[level], F.col(level), recipe.unlisted_weight).cast(
        "double"
    )


def _sampling_columns(recipe: MixConfig, tokens: Column | None) -> list[Column]:
    """A document's leaf, its ``tokens``, and the ``identity`` that its draws derive from."""
    lang, source = (F.coalesce(name, F.lit(UNKNOWN)) for name in ("lang", "source"))
    domains = {
        each: domain for domain, sources in recipe.domains.items() for each in sources
    }
    size = F.greatest(
        (word_count() if tokens is None else tokens).cast("long"), F.lit(0)
    )
    return [
        _lookup(domains, source, OTHER_DOMAIN).alias("domain"),
        lang.alias("lang"),
        source.alias("source"),
        size.alias("tokens"),
        F.xxhash64("doc_id", text_bytes()).alias("identity"),
    ]


def _allocate_budget(
    siblings: DataFrame, parent: Sequence[str], level: str
) -> DataFrame:
    """Replace the parent's ``budget`` by each child's part of it, in whole tokens.

    Every child gets the same tokens per weight, or its capacity if that is less. Children fill up
    in the order of capacity per weight. Each place in that order gives a rate, by assuming that
    exactly the children before it are full, and the highest of these rates is the true one.
    """
    family = Window.partitionBy(*parent)
    before = family.orderBy(F.col("capacity") / F.col("weight"), level)
    before = before.rowsBetween(Window.unboundedPreceding, -1)
    taken, used = (
        F.coalesce(F.sum(name).over(before), F.lit(0))
        for name in ("capacity", "weight")
    )
    rate = (F.col("budget") - taken) / F.greatest(
        F.sum("weight").over(family) - used, "weight"
    )
    exact = F.least("capacity", F.max("rate").over(family) * F.col("weight"))
    shares = siblings.withColumn("rate", rate).withColumn("exact", exact)

    whole = F.floor("exact")
    spare = F.col("budget") - F.sum(whole).over(family)
    by_remainder = family.orderBy(
        whole >= F.col("capacity"), whole - F.col("exact"), level
    )
    rounded = whole + (F.row_number().over(by_remainder) <= spare).cast("long")
    return shares.withColumn("budget", F.least(rounded, "capacity"))


def _compute_budgets(placed: DataFrame, recipe: MixConfig) -> DataFrame:
    leaves = stage(
        placed.groupBy(*LEAF_KEY).agg(F.sum("tokens").alias("tokens")), "leaves"
    )
    wanted = F.least(*[_weight(recipe, level) for level in LEAF_KEY]) > 0
    capacity = F.sum(F.when(wanted, F.col("tokens") * recipe.max_epochs).otherwise(0))
    total = F.round(F.sum("tokens").over(Window.partitionBy()) * recipe.corpus_share)
    total = (total if recipe.tokens is None else F.lit(recipe.tokens)).cast("long")

    shared = None
    for depth, level in enumerate(LEAF_KEY):
        parent = LEAF_KEY[:depth]
        nodes = leaves.groupBy(*parent, level).agg(
            F.sum("tokens").alias("tokens"), capacity.alias("capacity")
        )
        if parent:
            nodes = nodes.join(shared.select(*parent, "budget"), parent)
        else:
            nodes = nodes.withColumn("budget", total)
        nodes = nodes.filter("capacity > 0").withColumn(
            "weight", _weight(recipe, level)
        )
        shared = _allocate_budget(nodes, parent, level)
    return shared.select(*LEAF_KEY, "tokens", "budget")


def leaf_budgets(
    docs: DataFrame, recipe: MixConfig, tokens: Column | None = None
) -> DataFrame:
    """Each leaf that can contribute, with the ``tokens`` that it has and its ``budget``.

    The budgets add up to the size of the mix, or to all that the leaves can give if that is less.
    """
    return _compute_budgets(docs.select(*_sampling_columns(recipe, tokens)), recipe)


def _find_budget_cutoff(rows: DataFrame, position: str) -> DataFrame:
    """Per leaf, the position at which its tokens reach ``rest``, and the rest left there."""
    totals = rows.groupBy(*LEAF_KEY, position, "rest").agg(
        F.sum("tokens").alias("tokens")
    )
    through = F.sum("tokens").over(Window.partitionBy(*LEAF_KEY).orderBy(position))
    left = totals.withColumn("rest", F.col("rest") - through + F.col("tokens"))
    return left.filter("0 < rest and rest <= tokens").drop("tokens")


def mix_sources(
    docs: DataFrame, recipe: MixConfig, tokens: Column | None = None
) -> DataFrame:
    """The mix: one row per chosen document and epoch.

    ``docs`` needs ``doc_id``, ``text``, ``lang`` and ``source``. ``tokens`` measures a document, by
    default in words. Documents are never cut, so a leaf's last one may run over its budget.

    The result has all input columns, and ``domain``, ``n_tokens`` and ``epoch`` (from 0), which
    replace input columns of those names. It does not depend on how the input is partitioned. A null
    text or measure counts as no tokens, and a leaf without tokens gives no rows. Ids may be null.
    The repeats of a row are chosen or left together.
    """
    placed = stage(docs.select(*_sampling_columns(recipe, tokens)), "measured")
    epochs = F.expr("budget div tokens").alias("epochs")
    rest = (F.col("budget") % F.col("tokens")).alias("rest")
    plan = stage(
        _compute_budgets(placed, recipe).select(*LEAF_KEY, epochs, rest), "budgets"
    )

    # Whole epochs need no order. The last one ends at the draw that completes the budget.
    draw = F.xxhash64(F.lit(recipe.seed), "epochs", "identity")
    drawn = splittable_join(placed, plan.filter("rest > 0"), LEAF_KEY).withColumn(
        "draw", draw
    )
    for bits in _RANGE_BITS:
        drawn = drawn.withColumn("range", F.shiftright("draw", 64 - bits))
        last_range = stage(_find_budget_cutoff(drawn, "range"), "last_range")
        drawn = splittable_join(drawn.drop("rest"), last_range, [*LEAF_KEY, "range"])
    ends = _find_budget_cutoff(drawn, "draw").select(
        *LEAF_KEY, F.col("draw").alias("last_draw")
    )
    plan = stage(plan.join(ends, LEAF_KEY, "left"), "mix_plan")
    release(placed)

    rows = docs.select(F.struct("*").alias("row"), *_sampling_columns(recipe, tokens))
    in_last_epoch = F.coalesce(draw <= F.col("last_draw"), F.lit(False))
    times = (F.col("epochs") + in_last_epoch.cast("long")).cast("int")
    copies = F.posexplode(F.array_repeat(F.lit(True), times)).alias("epoch", "chosen")
    chosen = splittable_join(rows, plan, LEAF_KEY).select(
        "row", "domain", "tokens", copies
    )
    row = (
        F.col("row")
        .withField("domain", F.col("domain"))
        .withField("n_tokens", F.col("tokens"))
    )
    return chosen.select(row.withField("epoch", F.col("epoch")).alias("row")).select(
        "row.*"
    )
