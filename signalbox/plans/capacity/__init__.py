"""Jobs that derive platform and vehicle capacity requirements from the timetable."""

from signalbox.plans.capacity.platforms import platform_conflicts, platform_peak_window
from signalbox.plans.capacity.vehicles import block_layovers, peak_vehicles

__all__ = [
    "block_layovers",
    "peak_vehicles",
    "platform_conflicts",
    "platform_peak_window",
]
