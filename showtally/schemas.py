"""Explicit schemas for the raw tables. Schema inference is never used."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from showtally.errors import InputError

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
LOCAL_TIME = TimestampNTZType()
MONEY = DecimalType(18, 2)
MONEY_SUM = DecimalType(28, 2)


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


SCREENING_FIELDS = dict(
    pos_cinema=TEXT,
    hall=TEXT,
    film_raw=TEXT,
    session_ts=LOCAL_TIME,
    session_status=TEXT,
    people=LONG,
    seats=LONG,
    bo=MONEY,
    feed_occupancy=TEXT,
    film_feature=TEXT,
    fetched_at=LOCAL_TIME,
    is_latest=TEXT,
)
SCREENINGS = columns(**SCREENING_FIELDS, snapshot_date=DATE, landed_at=LOCAL_TIME)

FEED_LINES = columns(file_path=TEXT, line_no=LONG, line=TEXT)

VENUES = columns(
    venue_id=LONG,
    pos_cinema=TEXT,
    cinema_code=TEXT,
    cinema=TEXT,
    city=TEXT,
    film_center=TEXT,
    op_status=INT,
)

SHOW = columns(
    cinema_code=TEXT,
    cinema_name=TEXT,
    movie_id=TEXT,
    movie_name=TEXT,
    showtime=TEXT,
    price=MONEY,
    sold_count=LONG,
    hall_name=TEXT,
    seats=LONG,
    version=TEXT,
)
PRICE_PAGES = columns(
    account_id=LONG,
    pulled_at=LOCAL_TIME,
    page_no=INT,
    status=INT,
    totalpage=INT,
    data=ArrayType(SHOW),
)

FORECASTS = columns(
    forecast_id=LONG,
    cinema=TEXT,
    city=TEXT,
    film_center=TEXT,
    film=TEXT,
    predict_bo=MONEY,
    predict_bo_percent=DOUBLE,
    predict_date=DATE,
    fetch_date=DATE,
)

RAW_TABLES = {
    "screenings": SCREENINGS,
    "feed_lines": FEED_LINES,
    "venues": VENUES,
    "price_pages": PRICE_PAGES,
    "forecasts": FORECASTS,
    "suspended_venues": columns(cinema=TEXT),
    "competitors": columns(
        own_code=TEXT, compete_cinema_code=TEXT, compete_cinema_name=TEXT, own_name=TEXT
    ),
    "venue_groups": columns(group_code=TEXT, member_code=TEXT, member_name=TEXT),
    "user_grants": columns(
        grant_id=LONG, username=TEXT, user_auth_role=TEXT, user_auth_area=TEXT
    ),
    "title_aliases": columns(variant=TEXT, film=TEXT),
    "watchlist": columns(film=TEXT),
    "presale_calendar": columns(fetch_date=DATE, presale_date=DATE),
    "hall_formats": columns(
        entry_id=LONG, pos_cinema=TEXT, hall=TEXT, formats=ArrayType(TEXT)
    ),
    "film_runtimes": columns(film=TEXT, minutes=INT),
}

# Tables delivered by automated feeds. All others are manually maintained reference tables.
FEEDS = ("screenings", "feed_lines", "price_pages", "forecasts")


def require_columns(df: DataFrame, schema: StructType, table_name: str) -> None:
    """Raise ``InputError`` if a schema column is missing or has the wrong type. Extra columns are allowed."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
        for field in schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise InputError(f"{table_name}: " + "; ".join(mismatches))
