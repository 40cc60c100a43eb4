"""Jobs for service calendars and route coverage."""

from signalbox.plans.calendars.coverage import (
    feed_validity_audit,
    monthly_route_service,
    route_service_gaps,
)
from signalbox.plans.calendars.services import (
    compact_calendar,
    equivalent_services,
    service_dates,
)

__all__ = [
    "compact_calendar",
    "equivalent_services",
    "feed_validity_audit",
    "monthly_route_service",
    "route_service_gaps",
    "service_dates",
]
