"""Return channel attribution using removal effects in a first-order Markov chain.

Let N[i, j] be the expected number of visits to channel j on a path that starts at channel i (the
fundamental matrix). A path from the start state reaches channel c with probability
``visits[c] / N[c, c]`` and converts from there with probability ``pays[c]``. Removing c reduces the
conversion rate by exactly their product, so N only needs to be computed once for all channels.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recohort.functions.money import total
from recohort.functions.times import day_of
from recohort.operators.joins import known, splittable_join, union_by_name
from recohort.operators.ordered import with_lead
from recohort.operators.skew import HotKeys
from recohort.plans.events import usable_events
from recohort.plans.spend import LinkedPurchases
from recohort.session import run_concurrently
from recohort.sources.schemas import USER_KEYS
from recohort.sources.scratch import release, stage

_CONVERGENCE_TOLERANCE = 1e-10


def count_transitions(events: DataFrame, payments: LinkedPurchases) -> DataFrame:
    """Count transitions from ``channel`` to ``next`` on user paths up to the first payment.

    A path's last step has a null ``next`` and counts toward ``paid`` if the path converts.
    """
    touches = usable_events(events).filter(known("media_source"))
    touches = stage(
        touches.select(*USER_KEYS, "install_time", "media_source").distinct(), "touches"
    )
    first_touches = touches.groupBy(*USER_KEYS).agg(
        F.min("install_time").alias("start")
    )
    first_touches = first_touches.withColumn("install_date", day_of("start"))
    conversions = payments.first_from(first_touches, "start", "converted").select(
        *USER_KEYS, "converted"
    )
    conversions = stage(conversions.filter(known("converted")), "conversions")

    paths = splittable_join(touches, conversions, USER_KEYS, "left")
    paths = paths.filter(
        F.isnull("converted") | (F.col("install_time") <= F.col("converted"))
    )
    order_by = ["install_time", "media_source"]
    transitions = with_lead(
        paths,
        USER_KEYS,
        order_by,
        {"next": "media_source"},
        HotKeys.find(touches, USER_KEYS),
    )
    return transitions.groupBy(F.col("media_source").alias("channel"), "next").agg(
        F.count("*").alias("steps"),
        F.count_if(F.isnull("next") & known("converted")).alias("paid"),
    )


def _sum_matrices(*matrices: DataFrame) -> DataFrame:
    return (
        union_by_name(matrices)
        .groupBy("source", "target")
        .agg(F.sum("value").alias("value"))
    )


def _matrix_product_terms(left: DataFrame, right: DataFrame) -> DataFrame:
    left = left.toDF("source", "via", "a")
    right = right.toDF("via", "target", "b")
    terms = splittable_join(left, right, ["via"])
    return terms.select("source", "target", (F.col("a") * F.col("b")).alias("value"))


def _solve_absorbing_chain(
    transition_probs: DataFrame, exit_probs: DataFrame
) -> DataFrame:
    """Compute each channel's conversion probability (``pays``) and N[c, c] (``repeats``).

    ``transition_probs`` is the transition matrix Q, and ``exit_probs`` holds the probability of a
    payment directly after each channel. N is computed by repeated squaring as
    (I + Q)(I + Q^2)(I + Q^4)..., so each iteration doubles the path length covered.
    """
    visits = stage(
        exit_probs.select("channel", "channel", F.lit(1.0)).toDF(
            *transition_probs.columns
        ),
        "visits",
    )
    q_power = stage(transition_probs, "power")
    while q_power.agg(total("value")).first()[0] > _CONVERGENCE_TOLERANCE:
        previous = visits, q_power
        visits, q_power = run_concurrently(
            transition_probs.sparkSession,
            partial(
                stage,
                _sum_matrices(visits, _matrix_product_terms(visits, q_power)),
                "visits",
            ),
            partial(
                stage, _sum_matrices(_matrix_product_terms(q_power, q_power)), "power"
            ),
        )
        release(*previous)
    joined = splittable_join(
        visits, exit_probs.withColumnRenamed("channel", "target"), ["target"]
    )
    return joined.groupBy(F.col("source").alias("channel")).agg(
        F.sum(F.col("value") * F.col("exit")).alias("pays"),
        F.sum(F.when(F.col("source") == F.col("target"), F.col("value"))).alias(
            "repeats"
        ),
    )


def removal_effects(transitions: DataFrame) -> DataFrame:
    """Compute the conversion rate with and without each channel, and the relative decrease.

    In a chain estimated from complete paths, the expected visits to each state equal the observed
    average. Visits from the start state and the conversion rate therefore come directly from counts.
    """
    transitions = stage(transitions, "steps")
    channels = transitions.groupBy("channel").agg(
        F.sum("steps").alias("visits"), F.sum("paid").alias("paid")
    )
    channels = stage(channels, "channels")
    transition_probs = splittable_join(
        transitions.filter(known("next")).drop("paid"), channels, ["channel"]
    )
    transition_probs = transition_probs.select(
        "channel", "next", F.col("steps") / F.col("visits")
    )
    exit_probs = channels.select(
        "channel", (F.col("paid") / F.col("visits")).alias("exit")
    )
    absorption_stats = _solve_absorbing_chain(
        transition_probs.toDF("source", "target", "value"), exit_probs
    )

    num_paths, num_conversions = (
        transitions.filter(F.isnull("next")).agg(total("steps"), total("paid")).first()
    )
    lost_conversions = F.least(
        F.col("visits") / F.col("repeats") * F.col("pays"), F.lit(num_conversions)
    )
    return channels.join(absorption_stats, "channel").select(
        F.col("channel").alias("media_source"),
        F.try_divide(F.lit(num_conversions), F.lit(num_paths)).alias("conversion_rate"),
        F.try_divide(num_conversions - lost_conversions, F.lit(num_paths)).alias(
            "rate_without"
        ),
        F.try_divide(lost_conversions, F.lit(num_conversions)).alias("removal_effect"),
    )
