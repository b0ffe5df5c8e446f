"""Declared schemas and shared key columns of the input and output tables."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from recohort.settings import HORIZONS

TEXT = StringType()
DAY = DateType()
TIME = TimestampNTZType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()

# The ID comes first because Spark sorts by comparing a prefix of the first sort key first.
USER_KEYS = ("user_id", "app_short")
PLAYER_KEYS = ("player_id", "app_short")
USER_DAY_KEYS = (*USER_KEYS, "install_date")
SLICE_KEYS = ("app_short", "install_date")


def _schema(**columns: DataType) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


_REINSTALL_FEED_SCHEMA = _schema(
    app_short=TEXT,
    customer_user_id=TEXT,
    country_code=TEXT,
    install_time=TEXT,
    event_time=TEXT,
    media_source=TEXT,
    month=DAY,
)

# One record per user return to an app. install_date and install_time refer to the return.
RETURN_RECORD_SCHEMA = _schema(
    app_short=TEXT,
    user_id=TEXT,
    install_date=DAY,
    install_time=TIME,
    country_code=TEXT,
    media_source=TEXT,
    last_active=TIME,
)
RETURN_COLUMNS = tuple(RETURN_RECORD_SCHEMA.names)

INPUT_SCHEMAS = {
    "paid_reinstalls": _REINSTALL_FEED_SCHEMA,
    "organic_reinstalls": _REINSTALL_FEED_SCHEMA,
    "retargeting_conversions": _schema(
        app_short=TEXT,
        customer_user_id=TEXT,
        country_code=TEXT,
        event_time=TEXT,
        media_source=TEXT,
        retargeting_conversion_type=TEXT,
        event_name=TEXT,
        month=DAY,
    ),
    "activity_snapshots": _schema(
        app_short=TEXT, event_user=TEXT, last_active=LONG, hour=LONG
    ),
    "identities": _schema(id=TEXT, app=TEXT, player_id=TEXT),
    "users": _schema(
        app_short=TEXT,
        user_id=TEXT,
        player_id=TEXT,
        install_datetime=TIME,
        country=TEXT,
        partner_id=LONG,
    ),
    "partners": _schema(partner_id=LONG, media_source=TEXT),
    "purchases": _schema(
        app_short=TEXT, player_id=TEXT, created=TIME, revenue_usd=DOUBLE
    ),
    "hidden_reinstalls": RETURN_RECORD_SCHEMA,
    "reengagements_attributed": RETURN_RECORD_SCHEMA,
    "reengagements_direct": RETURN_RECORD_SCHEMA,
    "app_registry": _schema(app_short=TEXT, platform=TEXT, title=TEXT, project_id=LONG),
}

TIMELINE_SCHEMA = StructType(
    [*RETURN_RECORD_SCHEMA, *_schema(switch_date=TIME, reinstall_type=TEXT)]
)

# Revenue is measured over each horizon and over "all" time. For the longer horizons, the "minus"
# columns of an install row hold the revenue from that user's first return.
REVENUE_HORIZONS = (*HORIZONS, "all")
MINUS_HORIZONS = (90, 180, 365, "all")
REVENUE_COLUMNS = tuple(f"revenue_{horizon}" for horizon in REVENUE_HORIZONS)
MINUS_REVENUE_COLUMNS = tuple(
    f"revenue_{horizon}_after_r_minus" for horizon in MINUS_HORIZONS
)
PAYER_COLUMNS = tuple(f"payers_{horizon}" for horizon in REVENUE_HORIZONS)
MINUS_PAYER_COLUMNS = tuple(f"payers_{horizon}_minus" for horizon in MINUS_HORIZONS)

_REPORT_DIMENSIONS = {
    "app_short": TEXT,
    "install_month": DAY,
    "first_install_month": DAY,
    "country_code": TEXT,
    "media_source": TEXT,
    "install_type": TEXT,
    "reinstall_type": TEXT,
}
REPORT_GROUP_KEYS = tuple(_REPORT_DIMENSIONS)


def _report(count_type: DataType) -> StructType:
    return _schema(
        **_REPORT_DIMENSIONS,
        installs=count_type,
        **dict.fromkeys(PAYER_COLUMNS, count_type),
        **dict.fromkeys(REVENUE_COLUMNS, DOUBLE),
        **dict.fromkeys(MINUS_PAYER_COLUMNS, count_type),
        **dict.fromkeys(MINUS_REVENUE_COLUMNS, DOUBLE),
    )


REPORT_SCHEMA = _report(LONG)
STORED_REPORT_SCHEMA = _report(INT)


class SchemaMismatch(ValueError):
    """A table's schema does not match what a job requires."""


def require_columns(name: str, actual: StructType, expected: StructType) -> None:
    """Validate that every expected column exists with the right type. Extra columns are allowed."""
    actual_types = {field.name: field.dataType for field in actual}
    missing = [
        field.simpleString()
        for field in expected
        if actual_types.get(field.name) != field.dataType
    ]
    if missing:
        raise SchemaMismatch(
            f"{name} lacks {', '.join(missing)}; it has {actual.simpleString()}"
        )


def require_types_by_position(
    name: str, actual: StructType, expected: StructType
) -> None:
    """Validate that column types match the expected types by position, ignoring column names."""
    if [field.dataType for field in actual] != [field.dataType for field in expected]:
        raise SchemaMismatch(
            f"{name} is {actual.simpleString()}, not {expected.simpleString()}"
        )
