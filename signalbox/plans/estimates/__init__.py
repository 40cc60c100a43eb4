"""Approximate queries that trade a documented error bound for lower compute cost."""

from signalbox.plans.estimates.routes import approx_similar_routes
from signalbox.plans.estimates.sketches import (
    approx_busiest_segments,
    approx_run_time_quantiles,
    approx_station_trips,
)

__all__ = [
    "approx_busiest_segments",
    "approx_run_time_quantiles",
    "approx_similar_routes",
    "approx_station_trips",
]
