"""Registry of jobs by name, for the CLI and schedulers."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from signalbox import streaming
from signalbox.plans import (
    calendars,
    capacity,
    estimates,
    loading,
    models,
    network,
    publishing,
    quality,
    reports,
    timetable,
)

_JOB_PACKAGES = (
    loading,
    quality,
    reports,
    calendars,
    timetable,
    capacity,
    network,
    publishing,
    estimates,
    models,
    streaming,
)


def _is_job(member: object) -> bool:
    """Return whether a member is a function whose first parameters are ``spark`` and ``source``."""
    if not inspect.isfunction(member):
        return False
    return list(inspect.signature(member).parameters)[:2] == ["spark", "source"]


JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for package in _JOB_PACKAGES
    for name, job in inspect.getmembers(package, _is_job)
}
