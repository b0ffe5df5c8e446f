"""Generate small random input tables with many ties, duplicates, nulls and boundary dates.

All data is synthetic, including the malformed timestamps and IDs. Low-cardinality IDs and
timestamps make collisions common, and the date offsets fall exactly on horizon boundaries.
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta
from random import Random

from tests.support import epoch_seconds

APPS = ["g0_as"] * 9 + ["g1_gp"] * 6 + ["g2_az_2", "g9_gp", "_gp", "", None]
COUNTRIES = ["US", "US", "UK", "GB", "DE ", "USA", "", None]
CHANNELS = [*["organic"] * 3, "restricted", "Facebook Ads", "vungle_int"]
CHANNELS += ["星_int", "x" * 300, "", None]
MALFORMED_TIMESTAMPS = [
    None,
    "",
    "N/A",
    "2022-02-30 11:20:05",
    "2022-3-4 1:02:03",
    "2022-03-04T01:02:03",
    "2022-03-04 01:02:03\n",
    " 2022-03-04 01:02:03",
    "2022-03-04 24:00:00",
    "2022-03-04",
]

# Daylight saving time starts at 02:00 on this date in the test session's time zone.
_BASE_DATE = date(2022, 3, 13)
_DAY_OFFSETS = (
    -365,
    -181,
    -31,
    -30,
    -29,
    0,
    0,
    1,
    6,
    7,
    8,
    29,
    30,
    31,
    60,
    90,
    91,
    180,
    365,
    366,
)
_BOUNDARY_DATES = (
    "2020-12-31 2021-01-01 2022-06-15 2022-07-11 2023-08-31 2023-09-01 2023-09-30 2023-10-01 "
    "2023-10-31 2023-11-01 2023-11-30 2023-12-01"
)
DAYS = [_BASE_DATE + timedelta(days) for days in _DAY_OFFSETS]
DAYS += map(date.fromisoformat, _BOUNDARY_DATES.split())
TIMES_OF_DAY = [time(0), time(0), time(2, 30), time(2, 45), time(12), time(23, 59, 59)]

_NUM_USERS = 30
_NUM_INSTALLERS = 18


class _EdgeCaseGenerator:
    def __init__(self, seed: int) -> None:
        self.random = Random(seed)
        self.pick = self.random.choice

    def sometimes(self, value, replacement=None, share: float = 0.05):
        return replacement if self.random.random() < share else value

    def rows(self, count: int, row_factory) -> list[tuple]:
        records = [row_factory() for _ in range(count)]
        records += self.random.choices(records, k=count // 6) + [records[0]] * 5
        self.random.shuffle(records)
        return records

    def number(self, upper_bound: int) -> int:
        """Return a random integer, forced to 0 with 20% probability to create a hot key."""
        return self.sometimes(self.random.randrange(upper_bound), 0, share=0.2)

    def user(self, index: int) -> str | None:
        return self.sometimes(f"u{index}" if index != 5 else "")

    def player(self, index: int) -> str | None:
        return self.sometimes(f"p{index + self.pick([0, 0, 0, 1, _NUM_USERS])}")

    def second(self) -> datetime:
        return datetime.combine(self.pick(DAYS), self.pick(TIMES_OF_DAY))

    def moment(self) -> datetime:
        return self.second() + timedelta(microseconds=self.pick([0, 0, 0, 0, 1, -1]))

    def feed_row(self) -> tuple:
        returned_at = self.second()
        logged_at = returned_at + timedelta(days=self.pick([0, 0, 0, 0, 1, 20, -1]))
        raw_timestamps = [
            self.sometimes(str(ts), self.pick(MALFORMED_TIMESTAMPS))
            for ts in (returned_at, logged_at)
        ]
        month = self.pick([returned_at, returned_at, logged_at]).date().replace(day=1)
        user_fields = (
            self.pick(APPS),
            self.user(self.number(_NUM_USERS)),
            self.pick(COUNTRIES),
        )
        return (*user_fields, *raw_timestamps, self.pick(CHANNELS), month)

    def retargeting_row(self) -> tuple:
        app, user, country, _, logged_at, channel, month = self.feed_row()
        conversion_type = self.pick(
            ["reattribution"] * 5 + ["re-engagement", "Reattribution", None]
        )
        event_name = self.pick(["install"] * 5 + ["session", "install ", None])
        return (
            app,
            user,
            country,
            logged_at,
            channel,
            conversion_type,
            event_name,
            month,
        )

    def snapshot(self) -> tuple:
        hour = epoch_seconds(
            datetime.combine(self.pick(DAYS), self.sometimes(time(0), time(6)))
        )
        last_active_ms = (
            hour - 86_400 * self.pick([-1, 0, 3, 29, 30, 59, 60, 90, 179, 180])
        ) * 1000
        last_active_ms = self.sometimes(
            last_active_ms + self.pick([0, 0, 1, 999, -1]), self.pick([0, 2**41, None])
        )
        return (
            self.pick(APPS) or "g0_as",
            self.user(self.number(_NUM_INSTALLERS + 2)),
            last_active_ms,
            hour,
        )

    def link(self) -> tuple:
        index = self.number(_NUM_USERS)
        player = self.player(index or self.random.randrange(_NUM_INSTALLERS))
        return (self.user(index), self.pick(APPS), player)

    def install(self) -> tuple:
        index = self.number(_NUM_INSTALLERS)
        day = self.pick(
            [
                date(2020, 12, 31),
                date(2021, 3, 13),
                _BASE_DATE,
                _BASE_DATE,
                self.pick(DAYS),
            ]
        )
        installed_at = self.sometimes(
            datetime.combine(day, self.pick(TIMES_OF_DAY[1:3]))
        )
        ids = (self.pick(APPS), self.user(index), self.player(index))
        country = self.pick([*COUNTRIES[1:3], None])
        return (*ids, installed_at, country, self.pick([1, 1, 2, 3, 4, 9, None]))

    def purchase(self) -> tuple:
        amount = self.pick([0.25, 1.0, 1.0, 4.5, 20.0, -1.0, -4.5, 0.0, None])
        player_key = (self.pick(APPS), self.player(self.number(_NUM_USERS)))
        return (*player_key, self.sometimes(self.moment()), amount)

    def return_record(self) -> tuple:
        returned_at = self.moment()
        day = self.sometimes(
            returned_at.date() + timedelta(self.pick([0, 0, 0, 0, 1, -1]))
        )
        last_active = self.sometimes(
            returned_at - timedelta(self.pick([-1, 7, 14, 29, 30, 60, 90, 180]))
        )
        user_key = (self.pick(APPS), self.user(self.number(_NUM_USERS)))
        time_fields = (day, self.sometimes(returned_at))
        return (
            *user_key,
            *time_fields,
            self.pick(COUNTRIES),
            self.pick(CHANNELS),
            last_active,
        )


def tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every input table. Output is deterministic for a given seed."""
    generator = _EdgeCaseGenerator(seed)
    registry = [
        (f"g{title}_{platform}", platform, f"g{title}", 100 + 2 * title + index)
        for title in range(4)
        for index, platform in enumerate(("as", "gp"))
    ]
    return {
        "paid_reinstalls": generator.rows(250, generator.feed_row),
        "organic_reinstalls": generator.rows(200, generator.feed_row),
        "retargeting_conversions": generator.rows(150, generator.retargeting_row),
        "activity_snapshots": generator.rows(1_500, generator.snapshot),
        "identities": generator.rows(110, generator.link),
        "users": generator.rows(140, generator.install),
        "purchases": generator.rows(900, generator.purchase),
        "hidden_reinstalls": generator.rows(200, generator.return_record),
        "reengagements_attributed": generator.rows(80, generator.return_record),
        "reengagements_direct": generator.rows(120, generator.return_record),
        "partners": [(1, "organic"), (2, "restricted"), (3, "organic"), (4, None)],
        "app_registry": [*registry, ("g2_az_2", "az", "g2", 200)],
    }
