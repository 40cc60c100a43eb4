"""Signalbox: load, validate and analyse public-transport timetables (GTFS) with Apache Spark."""

from signalbox.session import build_session
from signalbox.sources.feed import Feed, open_feed
from signalbox.sources.store import Store

__all__ = ["Feed", "Store", "build_session", "open_feed"]
