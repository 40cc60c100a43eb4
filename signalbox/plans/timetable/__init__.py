"""Timetable analysis: trips, frequencies and connections."""

from signalbox.plans.timetable.connections import (
    direct_connections,
    transfer_feasibility,
)
from signalbox.plans.timetable.interchanges import interchange_waits
from signalbox.plans.timetable.stations import route_headways, station_service_span
from signalbox.plans.timetable.trips import (
    segment_run_times,
    stop_patterns,
    trip_summaries,
)

__all__ = [
    "direct_connections",
    "interchange_waits",
    "route_headways",
    "segment_run_times",
    "station_service_span",
    "stop_patterns",
    "transfer_feasibility",
    "trip_summaries",
]
