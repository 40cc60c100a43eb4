"""Station graph analysis: network structure and reachability."""

from signalbox.plans.network.reach import (
    earliest_arrivals,
    fewest_rides_from_hub,
    shortest_ride_times,
)
from signalbox.plans.network.structure import (
    nearby_stations,
    network_components,
    station_rank,
)

__all__ = [
    "earliest_arrivals",
    "fewest_rides_from_hub",
    "nearby_stations",
    "network_components",
    "shortest_ride_times",
    "station_rank",
]
