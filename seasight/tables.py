"""Table registry: schemas, primary keys, foreign keys and the load order.

Landing tables arrive as one folder (or file) per table.  Each registered
table has a fixed schema, a primary key used for idempotent appends and the
foreign keys checked before a row may be stored.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

I, L, D, S, DT, TS = (
    T.IntegerType(),
    T.LongType(),
    T.DoubleType(),
    T.StringType(),
    T.DateType(),
    T.TimestampType(),
)


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


SNAPSHOT_COLUMNS = [
    "snapshot_id",
    "snapshot_datetime",
    "checkin_date",
    "checkin_date_key",
    "checkout_date",
    "search_los",
    "source_platform",
    "hotel_id",
    "competitor_hotel_name",
    "hotel_link",
    "location_area",
    "room_type_raw",
    "mapped_room_type_id",
    "listed_price_vnd",
    "discounted_price_vnd",
    "is_sold_out",
    "rating_score",
    "scrape_status",
]

SCHEMAS: dict[str, T.StructType] = {
    "dim_hotel": _schema(
        ("hotel_id", I), ("hotel_code", S), ("hotel_name", S), ("hotel_type", S), ("star_rating", I),
        ("total_rooms", I), ("address", S), ("location_area", S), ("distance_to_beach_m", I),
        ("has_pool", I), ("has_spa", I), ("has_restaurant", I), ("data_source", S),
    ),
    "dim_room_type": _schema(
        ("room_type_id", I), ("room_type_code", S), ("room_type_name", S), ("view_type", S),
        ("floor_area_sqm", D), ("bed_type", S), ("max_occupancy", I), ("total_rooms", I),
        ("rack_rate_vnd", D), ("has_ocean_view", I),
    ),
    "dim_channel": _schema(
        ("channel_id", I), ("channel_code", S), ("channel_name", S), ("channel_type", S),
        ("platform_name", S), ("standard_commission_pct", D), ("is_ota", I), ("is_direct", I),
    ),
    "dim_promotion": _schema(
        ("promotion_id", I), ("promotion_code", S), ("promotion_name", S), ("promotion_type", S),
        ("discount_pct", D), ("hotel_funded_pct", D), ("start_date", DT), ("end_date", DT),
        ("target_channel_type", S),
    ),
    "dim_cost_category": _schema(
        ("cost_category_id", I), ("cost_code", S), ("cost_name", S), ("cost_type", S),
        ("department", S), ("is_fixed_cost", I), ("is_variable_cost", I),
    ),
    "room_inventory_daily": _schema(
        ("date_key", I), ("room_type_id", I), ("total_rooms_available", I),
        ("out_of_order_rooms", I), ("sellable_rooms", I),
    ),
    "room_cost_daily": _schema(("date_key", I), ("cost_category_id", I), ("cost_amount", D)),
    "room_revenue_daily": _schema(
        ("room_revenue_id", S), ("date_key", I), ("room_type_id", I), ("channel_id", I),
        ("segment_id", I), ("promotion_id", I), ("rooms_sold", I), ("gross_room_revenue", D),
        ("listed_room_revenue", D), ("net_room_revenue", D),
    ),
    "bookings": _schema(
        ("booking_id", S), ("customer_id", S), ("booking_date", DT), ("checkin_date", DT),
        ("checkout_date", DT), ("room_type_id", I), ("channel_id", I), ("segment_id", I),
        ("promotion_id", I), ("booking_status", S), ("gross_room_revenue", D),
        ("commission_amount", D), ("promotion_cost", D),
    ),
    "guest_reviews": _schema(
        ("booking_id", S), ("review_date", DT), ("score", D), ("review_title", S), ("review_content", S),
    ),
    "price_snapshots": _schema(
        ("snapshot_id", S), ("snapshot_datetime", TS), ("checkin_date", DT), ("checkin_date_key", I),
        ("checkout_date", DT), ("search_los", I), ("source_platform", S), ("hotel_id", I),
        ("competitor_hotel_name", S), ("hotel_link", S), ("location_area", S), ("room_type_raw", S),
        ("mapped_room_type_id", S), ("listed_price_vnd", D), ("discounted_price_vnd", D),
        ("is_sold_out", S), ("rating_score", S), ("scrape_status", S),
    ),
    "result_pages": _schema(
        ("page_id", L), ("platform", S), ("checkin_date", DT), ("checkout_date", DT),
        ("fetched_at", TS), ("url", S), ("html", S),
    ),
}


@dataclass(frozen=True)
class ForeignKey:
    """``column`` must exist in ``parent.parent_column``; ``calendar`` means a valid stay date key."""

    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class TableSpec:
    """``month_of`` names the date, or yyyyMMdd number, by whose month the stored table is partitioned."""

    name: str
    primary_key: tuple[str, ...]
    foreign_keys: tuple[ForeignKey, ...] = field(default_factory=tuple)
    month_of: str | None = None


CALENDAR = "calendar"

# Landing tables in load order, parents first.
LOAD_ORDER: tuple[TableSpec, ...] = (
    TableSpec("dim_hotel", ("hotel_id",)),
    TableSpec("dim_room_type", ("room_type_id",)),
    TableSpec("dim_channel", ("channel_id",)),
    TableSpec("dim_promotion", ("promotion_id",)),
    TableSpec("dim_cost_category", ("cost_category_id",)),
    TableSpec(
        "room_inventory_daily",
        ("date_key", "room_type_id"),
        (ForeignKey("date_key", CALENDAR, "date_key"), ForeignKey("room_type_id", "dim_room_type", "room_type_id")),
        "date_key",
    ),
    TableSpec(
        "room_cost_daily",
        ("date_key", "cost_category_id"),
        (
            ForeignKey("date_key", CALENDAR, "date_key"),
            ForeignKey("cost_category_id", "dim_cost_category", "cost_category_id"),
        ),
        "date_key",
    ),
    TableSpec(
        "room_revenue_daily",
        ("room_revenue_id",),
        (
            ForeignKey("date_key", CALENDAR, "date_key"),
            ForeignKey("room_type_id", "dim_room_type", "room_type_id"),
            ForeignKey("channel_id", "dim_channel", "channel_id"),
            ForeignKey("promotion_id", "dim_promotion", "promotion_id"),
        ),
        "date_key",
    ),
    TableSpec(
        "bookings",
        ("booking_id",),
        (
            ForeignKey("room_type_id", "dim_room_type", "room_type_id"),
            ForeignKey("channel_id", "dim_channel", "channel_id"),
            ForeignKey("promotion_id", "dim_promotion", "promotion_id"),
        ),
        "booking_date",
    ),
    TableSpec("guest_reviews", ("booking_id", "review_date"), (ForeignKey("booking_id", "bookings", "booking_id"),), "review_date"),
    TableSpec("price_snapshots", ("snapshot_id",), month_of="checkin_date"),
)

SPECS: dict[str, TableSpec] = {s.name: s for s in LOAD_ORDER}

# Revenue postings: the foreign keys checked by the standalone key operators.
REVENUE_KEYS = SPECS["room_revenue_daily"].foreign_keys


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one stored table ``<base>/<name>.parquet``."""
    return spark.read.parquet(table_path(base, name))


class Tables:
    """Lazy accessor for the tables in one folder: ``Tables(spark, base).bookings``."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.base, name)

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base, name)
