"""Models trained on timetable data to profile stations and impute missing feed values."""

from signalbox.plans.models.run_times import RunTimeModel, predict_leg_run_times
from signalbox.plans.models.station_profiles import station_profile_clusters
from signalbox.plans.models.wheelchair import WheelchairModel, predict_wheelchair_access

__all__ = [
    "RunTimeModel",
    "WheelchairModel",
    "predict_leg_run_times",
    "predict_wheelchair_access",
    "station_profile_clusters",
]
