"""Schemas and load-time constraints for the ten tables of a static GTFS feed."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace
from enum import StrEnum
from graphlib import TopologicalSorter

from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

TEXT = StringType()
INTEGER = LongType()
REAL = DoubleType()

# Every raw or stored row records its arrival order and its source delivery.
METADATA_COLUMNS = {"row_id": INTEGER, "delivery_no": INTEGER}

WEEKDAYS = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)


class NullKeyPolicy(StrEnum):
    """When two rows with a null key column are treated as duplicates."""

    NEVER = "never"
    WHEN_ROWS_EQUAL = "when_rows_equal"
    WHEN_KEYS_EQUAL = "when_keys_equal"


@dataclass(frozen=True, eq=False)
class TableSpec:
    """Columns and constraints of one table.

    Attributes:
        columns: Declared columns and their types, in order.
        key: Unique key columns. Deduplication keeps the first row per key in arrival order.
        required: Non-nullable columns.
        required_headers: Columns that must appear in the CSV header, even if they have no values.
        foreign_keys: Mapping from each foreign key column to the table it references.
        lookup_keys: Columns used in joins or lookups.
        sort_keys: Lookup keys for which a store keeps a sorted copy of the table.
        null_keys: Deduplication policy for rows with a null key column.
    """

    name: str
    columns: Mapping[str, DataType]
    key: tuple[str, ...]
    required: tuple[str, ...] = ()
    required_headers: tuple[str, ...] = ()
    foreign_keys: Mapping[str, str] = field(default_factory=dict)
    lookup_keys: tuple[str, ...] = ()
    sort_keys: tuple[str, ...] = ()
    null_keys: NullKeyPolicy = NullKeyPolicy.NEVER

    @property
    def file_name(self) -> str:
        """Name of the table's CSV file in a feed folder."""
        return f"{self.name}.txt"

    @property
    def declared_schema(self) -> StructType:
        """Schema of the declared columns."""
        return _to_struct_type(self.columns)

    @property
    def schema(self) -> StructType:
        """Schema of a raw or stored row: metadata columns, then the declared columns."""
        return _to_struct_type({**METADATA_COLUMNS, **self.columns})

    @property
    def key_is_nullable(self) -> bool:
        """Whether any key column is nullable."""
        return not set(self.key) <= set(self.required)

    @property
    def constraints(self) -> dict:
        """Serializable constraints, which a store persists to detect later changes."""
        return {
            "key": list(self.key),
            "required": list(self.required),
            "foreign_keys": dict(self.foreign_keys),
            "null_keys": self.null_keys.value,
        }


def _to_struct_type(columns: Mapping[str, DataType]) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Column names and types follow the GTFS Schedule specification.
AGENCY = TableSpec(
    "agency",
    {
        "agency_id": TEXT,
        "agency_name": TEXT,
        "agency_url": TEXT,
        "agency_timezone": TEXT,
        "agency_lang": TEXT,
        "agency_phone": TEXT,
        "agency_fare_url": TEXT,
    },
    key=("agency_id",),
    required_headers=("agency_id",),
)

ROUTES = TableSpec(
    "routes",
    {
        "route_id": TEXT,
        "agency_id": TEXT,
        "route_short_name": TEXT,
        "route_long_name": TEXT,
        "route_desc": TEXT,
        "route_type": INTEGER,
        "route_url": TEXT,
        "route_color": TEXT,
        "route_text_color": TEXT,
    },
    key=("route_id",),
    required_headers=("route_id",),
    foreign_keys={"agency_id": "agency"},
    lookup_keys=("agency_id",),
    sort_keys=("agency_id",),
)

CALENDAR = TableSpec(
    "calendar",
    {
        "service_id": TEXT,
        **dict.fromkeys(WEEKDAYS, INTEGER),
        "start_date": TEXT,
        "end_date": TEXT,
    },
    key=("service_id",),
)

CALENDAR_DATES = TableSpec(
    "calendar_dates",
    {"service_id": TEXT, "date": TEXT, "exception_type": INTEGER},
    key=("service_id", "date"),
    required=("service_id", "date"),
    foreign_keys={"service_id": "calendar"},
    lookup_keys=("service_id",),
    sort_keys=("service_id",),
)

TRIPS = TableSpec(
    "trips",
    {
        "trip_id": TEXT,
        "route_id": TEXT,
        "service_id": TEXT,
        "trip_headsign": TEXT,
        "trip_short_name": TEXT,
        "direction_id": INTEGER,
        "block_id": TEXT,
        "shape_id": TEXT,
        "wheelchair_accessible": INTEGER,
        "bikes_allowed": INTEGER,
    },
    key=("trip_id",),
    required_headers=("trip_id",),
    foreign_keys={"route_id": "routes", "service_id": "calendar"},
    lookup_keys=("route_id", "service_id"),
    sort_keys=("route_id",),
)

STOPS = TableSpec(
    "stops",
    {
        "stop_id": TEXT,
        "stop_code": TEXT,
        "stop_name": TEXT,
        "stop_desc": TEXT,
        "stop_lat": REAL,
        "stop_lon": REAL,
        "zone_id": TEXT,
        "stop_url": TEXT,
        "location_type": INTEGER,
        "parent_station": TEXT,
        "wheelchair_boarding": TEXT,
        "platform_code": TEXT,
    },
    key=("stop_id",),
    required_headers=("stop_id",),
    lookup_keys=("parent_station",),
    sort_keys=("parent_station",),
)

STOP_TIMES = TableSpec(
    "stop_times",
    {
        "trip_id": TEXT,
        "stop_sequence": INTEGER,
        "stop_id": TEXT,
        "arrival_time": TEXT,
        "departure_time": TEXT,
        "stop_headsign": TEXT,
        "pickup_type": INTEGER,
        "drop_off_type": INTEGER,
        "shape_dist_traveled": REAL,
    },
    key=("trip_id", "stop_sequence"),
    required=("trip_id", "stop_sequence"),
    required_headers=("trip_id", "stop_sequence"),
    foreign_keys={"trip_id": "trips", "stop_id": "stops"},
    lookup_keys=("trip_id", "stop_id"),
    sort_keys=("trip_id", "stop_id"),
)

TRANSFERS = TableSpec(
    "transfers",
    {
        "from_stop_id": TEXT,
        "to_stop_id": TEXT,
        "from_trip_id": TEXT,
        "to_trip_id": TEXT,
        "transfer_type": INTEGER,
        "min_transfer_time": INTEGER,
    },
    key=("from_stop_id", "to_stop_id", "from_trip_id", "to_trip_id"),
    required=("from_stop_id", "to_stop_id"),
    foreign_keys={
        "from_stop_id": "stops",
        "to_stop_id": "stops",
        "from_trip_id": "trips",
        "to_trip_id": "trips",
    },
    lookup_keys=("from_stop_id", "to_stop_id", "from_trip_id", "to_trip_id"),
    sort_keys=("from_stop_id",),
)

FEED_INFO = TableSpec(
    "feed_info",
    {
        "feed_id": TEXT,
        "feed_publisher_name": TEXT,
        "feed_publisher_url": TEXT,
        "feed_lang": TEXT,
        "default_lang": TEXT,
        "feed_start_date": TEXT,
        "feed_end_date": TEXT,
        "feed_version": TEXT,
        "feed_contact_email": TEXT,
        "feed_contact_url": TEXT,
    },
    key=("feed_id",),
)

TRANSLATIONS = TableSpec(
    "translations",
    {
        "table_name": TEXT,
        "field_name": TEXT,
        "record_id": TEXT,
        "record_sub_id": TEXT,
        "language": TEXT,
        "field_value": TEXT,
        "translation": TEXT,
    },
    key=("table_name", "field_name", "field_value", "language"),
    required=("table_name", "field_name", "language"),
    null_keys=NullKeyPolicy.WHEN_ROWS_EQUAL,
)

TABLES = {
    spec.name: spec
    for spec in (
        AGENCY,
        ROUTES,
        CALENDAR,
        CALENDAR_DATES,
        TRIPS,
        STOPS,
        STOP_TIMES,
        TRANSFERS,
        FEED_INFO,
        TRANSLATIONS,
    )
}

# With these specs, re-importing a feed does not duplicate its stop-to-stop transfer rules.
TABLES_WITH_NULL_SAFE_TRANSFERS = {
    **TABLES,
    TRANSFERS.name: replace(TRANSFERS, null_keys=NullKeyPolicy.WHEN_KEYS_EQUAL),
}

# Tables related by foreign keys; the other two contain only feed metadata.
LINKED_TABLES = (
    AGENCY,
    ROUTES,
    CALENDAR,
    CALENDAR_DATES,
    TRIPS,
    STOPS,
    STOP_TIMES,
    TRANSFERS,
)


def group_by_dependency_level(specs: Iterable[TableSpec]) -> list[list[TableSpec]]:
    """Group tables into topological levels whose foreign keys reference only earlier levels."""
    by_name = {spec.name: spec for spec in specs}
    sorter = TopologicalSorter(
        {
            name: set(spec.foreign_keys.values()) & set(by_name)
            for name, spec in by_name.items()
        }
    )
    sorter.prepare()
    levels = []
    while ready := sorter.get_ready():
        levels.append([spec for name, spec in by_name.items() if name in ready])
        sorter.done(*ready)
    return levels
