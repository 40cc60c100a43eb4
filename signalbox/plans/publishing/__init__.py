"""Data exports: ad-hoc SQL, per-agency feeds, the dated timetable and the daily briefing."""

from signalbox.plans.publishing.agency_feeds import export_agency_feeds
from signalbox.plans.publishing.briefing import feed_files_to_report, publish_briefing
from signalbox.plans.publishing.stop_names import localized_stop_names
from signalbox.plans.publishing.user_sql import run_sql_on_store, run_sql_script

__all__ = [
    "export_agency_feeds",
    "feed_files_to_report",
    "localized_stop_names",
    "publish_briefing",
    "run_sql_on_store",
    "run_sql_script",
]
