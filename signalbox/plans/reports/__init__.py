"""Operational reports: departures, platforms, destinations, service frequency and amenities."""

from signalbox.plans.reports.amenities import (
    amenity_coverage,
    amenity_reporting_audit,
    lowest_amenity_routes,
    step_free_departures,
)
from signalbox.plans.reports.departures import (
    dated_departures_by_hour,
    departure_rollup,
    peak_hours,
)
from signalbox.plans.reports.destinations import morning_destinations, trip_origins
from signalbox.plans.reports.frequency import (
    service_frequency,
    service_frequency_wide_bands,
    service_trip_counts,
    weekly_frequency,
)
from signalbox.plans.reports.platforms import (
    busiest_platforms,
    station_platforms,
    top_platforms_per_station,
)

__all__ = [
    "amenity_coverage",
    "amenity_reporting_audit",
    "busiest_platforms",
    "dated_departures_by_hour",
    "departure_rollup",
    "lowest_amenity_routes",
    "morning_destinations",
    "peak_hours",
    "service_frequency",
    "service_frequency_wide_bands",
    "service_trip_counts",
    "station_platforms",
    "step_free_departures",
    "top_platforms_per_station",
    "trip_origins",
    "weekly_frequency",
]
