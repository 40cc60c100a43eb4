"""Store creation, feed ingestion and table maintenance."""

from signalbox.plans.loading.deliveries import (
    append_new_translations,
    append_new_trips,
    create_feed_store,
    describe_store,
    import_feed_with_quarantine,
    reimport_feed,
    reimport_feed_null_safe,
)
from signalbox.plans.loading.packages import import_feed_packages
from signalbox.plans.loading.revisions import trip_version_history, upsert_stop_times
from signalbox.plans.loading.tables import create_tables, import_rows, row_counts
from signalbox.sources.csv_folder import FeedRejected

__all__ = [
    "FeedRejected",
    "append_new_translations",
    "append_new_trips",
    "create_feed_store",
    "create_tables",
    "describe_store",
    "import_feed_packages",
    "import_feed_with_quarantine",
    "import_rows",
    "reimport_feed",
    "reimport_feed_null_safe",
    "row_counts",
    "trip_version_history",
    "upsert_stop_times",
]
