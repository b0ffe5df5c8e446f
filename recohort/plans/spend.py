"""Bringing users' episodes and their players' purchases together.

Links are many to many: a reseller's player has millions of purchases, a placeholder user has
millions of players, and a placeholder player has millions of users. No fixed join order survives
all three, so the order is chosen per player:

* An ordinary player's purchases are copied to its few users, and meet their episodes there.
* A busy player's purchases stay where they are, and its users' episodes are copied to it.

Where neither side is busy both orders are safe. Totals then take the second, which shuffles the
purchases once instead of twice.
"""

from __future__ import annotations

from collections.abc import Mapping
from copy import copy
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recohort.functions.money import exact
from recohort.operators.joins import hint_shuffle_hash, splittable_join, union_by_name
from recohort.operators.ordered import asof_join
from recohort.operators.periods import Period, range_join, period_totals
from recohort.operators.sieve import BloomFilter
from recohort.operators.skew import HotKeys, spread
from recohort.sources.schemas import PLAYER_KEYS, USER_KEYS, USER_DAY_KEYS
from recohort.sources.scratch import stage


def cast_revenue_to_decimal(purchases: DataFrame) -> DataFrame:
    return purchases.withColumn("revenue_usd", exact(F.col("revenue_usd")))


def player_spend(purchases: DataFrame) -> DataFrame:
    """Each player's ``purchase_rows`` in an app, and their sum as ``spend``."""
    players = purchases.groupBy(*PLAYER_KEYS)
    return players.agg(
        F.count("*").alias("purchase_rows"), F.sum("revenue_usd").alias("spend")
    )


class Payers:
    """The players who have purchases, counted once for any number of joins with those purchases."""

    def __init__(self, purchases: DataFrame) -> None:
        self._sizes = stage(player_spend(purchases).drop("spend"), "player_sizes")
        self.sieve = BloomFilter(self._sizes, PLAYER_KEYS)
        # These players are busy whatever their links. Joins that leave out just them read the same
        # rows, and so share one shuffle.
        always_busy = HotKeys.find(self._sizes, PLAYER_KEYS, weight="purchase_rows")
        self.ordinary_purchases = purchases.filter(~always_busy.test)

    def among(self, links: DataFrame) -> tuple[DataFrame, HotKeys]:
        """The rows whose player has ``purchase_rows``, and the players too busy to be paired."""
        paying = stage(
            self.sieve.sift(links).join(self._sizes, list(PLAYER_KEYS)), "paying_links"
        )
        # A player's load is its purchases, and one more copy of them for each of its links.
        return paying, HotKeys.find(
            union_by_name([self._sizes, paying]), PLAYER_KEYS, weight="purchase_rows"
        )


class LinkedPurchases:
    """The purchases that count for each user.

    ``links`` has one row per ``user_id``, ``player_id`` and ``app_short``, with a ``weight``: how
    many times the player's purchases count for that user. Episodes passed to the methods must be
    unique per user, app and ``install_date``, and are read more than once. ``payers`` are those of
    the purchases, if the caller has them already.
    """

    def __init__(
        self, links: DataFrame, purchases: DataFrame, payers: Payers | None = None
    ) -> None:
        self._payers = payers or Payers(purchases)
        paying, self._busy_players = self._payers.among(links)
        busy = self._busy_players.test
        self._busy_users = HotKeys.find(
            paying.filter(~busy), USER_KEYS, weight="purchase_rows"
        )

        paying = paying.drop("purchase_rows")
        self._ordinary = purchases.filter(~busy), paying.filter(~busy)
        self._at_players = purchases.filter(busy)
        self._busy_links = paying.filter(busy)
        if self._busy_players:
            # Only once their size is known can few links be joined without shuffling the episodes.
            self._busy_links = stage(self._busy_links, "busy_links")
        self._paying_users = BloomFilter(paying, USER_KEYS)

    def counted_once(self) -> LinkedPurchases:
        """The same purchases and links, but with every weight set to 1."""
        once, (purchases, links) = copy(self), self._ordinary
        once._ordinary = purchases, links.withColumn("weight", F.lit(1))
        once._busy_links = self._busy_links.withColumn("weight", F.lit(1))
        return once

    def within(
        self, episodes: DataFrame, period: Period, hot: HotKeys = HotKeys()
    ) -> DataFrame:
        """One row per episode and purchase in its period, with the link's ``weight``.

        Here a user may have any number of episodes, if those with very many are given as ``hot``.
        """
        hot |= self._busy_users
        parts = [
            range_join(
                episodes, self._at_users(episodes), USER_KEYS, period, "created", hot
            )
        ]
        if self._busy_players:
            copies = self._copied_to_players(episodes)
            hot = HotKeys.every_key()
            parts.append(
                range_join(
                    copies, self._at_players, PLAYER_KEYS, period, "created", hot
                )
            )
        return union_by_name(parts)

    def totals(
        self,
        episodes: DataFrame,
        periods: Mapping[str, Period],
        tasks: int | None = None,
    ) -> DataFrame:
        """The episodes with one column per period: its weighted revenue, null without amounts.

        Only ordinary users' purchases are paired with episodes. Those of busy users and busy
        players are read off running totals. The result is spread by user over ``tasks``, if given.
        """
        spans = _with_episode_key(episodes)
        busy_user = self._busy_users.test
        created = F.col("created")
        revenue = F.col("revenue_usd")
        weight = F.col("weight")
        weighted = self._at_users(episodes).withColumn("revenue_usd", revenue * weight)
        read_off = partial(
            period_totals, periods=periods, at="created", amount="revenue_usd"
        )

        (_, links), reach = self._ordinary, Period.around(periods.values())
        copies = self._paying_users.sift(spans).join(
            links.filter(~busy_user), list(USER_KEYS)
        )
        sides = hint_shuffle_hash(copies), self._payers.ordinary_purchases
        pairs = range_join(*sides, PLAYER_KEYS, reach, "created", HotKeys())
        pairs = pairs.withColumn("revenue_usd", revenue * weight)
        amounts = {
            name: F.when(period.holds(created), revenue)
            for name, period in periods.items()
        }
        parts = [pairs.withColumns(amounts)]
        if self._busy_users:
            sides = spans.filter(busy_user), weighted.filter(busy_user)
            parts.append(read_off(*sides, USER_KEYS, per=["episode"]))
        if self._busy_players:
            sides = self._copied_to_players(spans), self._at_players
            once = read_off(*sides, PLAYER_KEYS, per=["episode", "weight"])
            parts.append(
                once.withColumns({name: F.col(name) * weight for name in periods})
            )
        sums = [F.sum(name).alias(name) for name in periods]
        return _join_episode_results(
            spread(episodes, USER_KEYS, tasks),
            union_by_name(parts).groupBy("episode").agg(*sums),
        )

    def first_from(self, episodes: DataFrame, time: str, name: str) -> DataFrame:
        """The episodes with ``name``: the time of their first purchase at or after ``time``."""
        asking = _with_episode_key(episodes).select(*USER_KEYS, "episode", time)
        sides = [(asking, self._at_users(episodes), USER_KEYS, self._busy_users)]
        if self._busy_players:
            copies = self._copied_to_players(asking)
            sides.append((copies, self._at_players, PLAYER_KEYS, HotKeys.every_key()))
        found = union_by_name(
            asof_join(rows, purchases, keys, time, ["created"], hot, forward=True)
            for rows, purchases, keys, hot in sides
        )
        return _join_episode_results(
            episodes, found.groupBy("episode").agg(F.min("match.created").alias(name))
        )

    def _at_users(self, episodes: DataFrame) -> DataFrame:
        """Ordinary players' purchases, copied to those of their users who have an episode."""
        purchases, links = self._ordinary
        return purchases.join(
            links.join(episodes, list(USER_KEYS), "semi"), list(PLAYER_KEYS)
        )

    def _copied_to_players(self, episodes: DataFrame) -> DataFrame:
        return stage(
            splittable_join(episodes, self._busy_links, USER_KEYS), "copied_episodes"
        )


def _with_episode_key(episodes: DataFrame) -> DataFrame:
    """Name each episode by one column. Grouping by it leaves the join before it free to split."""
    return episodes.withColumn("episode", F.struct(*USER_DAY_KEYS))


def _join_episode_results(episodes: DataFrame, results: DataFrame) -> DataFrame:
    """Join by user, which the calendar bounds, so that later steps by user reuse the shuffle."""
    owner = F.col("_owner")
    same_user = [F.col(key) == owner[key] for key in USER_KEYS]
    # An equality would make the day a key of the shuffle as well.
    matches = [*same_user, F.col("episode").between(owner, owner)]
    results = hint_shuffle_hash(results.withColumnRenamed("episode", "_owner"))
    return (
        _with_episode_key(episodes)
        .join(results, matches, "left")
        .drop("episode", "_owner")
    )
