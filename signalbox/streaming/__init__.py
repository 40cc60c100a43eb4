"""Structured Streaming jobs that incrementally update stored tables as raw files arrive.

Each job reads a folder of raw tables, processes the available files and returns its result table.
Rerunning with the same ``store`` resumes from the last checkpoint. Late data is never dropped, and
results are independent of batch boundaries, arrival order and restarts.
"""

from signalbox.streaming.counts import (
    stream_morning_destinations,
    stream_peak_hours,
    stream_platform_load,
)
from signalbox.streaming.intake import stream_feed_file_intake, stream_import_stop_times
from signalbox.streaming.orphans import stream_orphan_calls
from signalbox.streaming.runner import Pace

__all__ = [
    "Pace",
    "stream_feed_file_intake",
    "stream_import_stop_times",
    "stream_morning_destinations",
    "stream_orphan_calls",
    "stream_peak_hours",
    "stream_platform_load",
]
