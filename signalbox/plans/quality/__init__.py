"""Feed data quality checks: file validation, duplicates, referential integrity and timings."""

from signalbox.plans.quality.files import (
    check_feed_headers,
    check_number_fields,
    read_feed_csv,
    read_typed_stop_times,
)
from signalbox.plans.quality.repeats import (
    dedupe_stop_times,
    dedupe_transfers_null_safe,
    duplicate_trips,
    skipped_row_conflicts,
)
from signalbox.plans.quality.revisions import (
    delivery_changes,
    timetable_revision_impact,
)
from signalbox.plans.quality.timings import (
    implausible_speeds,
    interpolate_call_times,
    trip_time_audit,
)

__all__ = [
    "check_feed_headers",
    "check_number_fields",
    "dedupe_stop_times",
    "dedupe_transfers_null_safe",
    "delivery_changes",
    "duplicate_trips",
    "implausible_speeds",
    "interpolate_call_times",
    "read_feed_csv",
    "read_typed_stop_times",
    "skipped_row_conflicts",
    "timetable_revision_impact",
    "trip_time_audit",
]
