"""Run time prediction between consecutive stops of a trip."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    inline,
    lit,
    percentile,
    percentile_approx,
    sort_array,
    struct,
    when,
)

from signalbox.functions.geo import distance_m
from signalbox.operators.relational import lookup_join, with_prefix
from signalbox.plans import views
from signalbox.plans.models.evaluation import is_held_out, report_errors
from signalbox.scratch import materialize
from signalbox.sources.feed import Feed, Source, open_feed
from signalbox.sources.store import Store

_SEGMENT_KEY = ["station_a", "station_b"]
_MAX_LEG_KM = 20_000

# Identifies a route leg (the ``way`` column). Legs with the same key share features and prediction.
_ROUTE_LEG_KEY = ["route_id", "from_stop_id", "to_stop_id", "track_km"]

# Fallback prediction when the training data has no run times.
_DEFAULT_RUN_SECONDS = 300.0


class RunTimeModel:
    """Median run time model, persisted as store tables so that it scales with the network.

    Each leg gets the first available estimate: the median for its route and station pair, the
    median for the station pair across routes, its length times the median pace for its route type,
    or the global median. Medians are robust to outliers from data entry errors in the timetable.
    """

    def __init__(self, store: Store):
        self._tables = store.snapshot()
        self.median_seconds: float = self._tables.read("overall").first().seconds

    @classmethod
    def fit(cls, legs: DataFrame, store: Store) -> RunTimeModel:
        """Fit and save the model using rows from :func:`build_leg_features` that have a run time.

        Each row is weighted by its ``legs`` column if present, and otherwise counts as one leg.
        """
        weight = col("legs") if "legs" in legs.columns else lit(1)
        km = col("km")
        mean_km = F.sum(km * weight) / F.sum(when(km.isNotNull(), weight))
        histogram = materialize(
            legs.dropna(subset="actual_seconds")
            .groupBy(*_SEGMENT_KEY, "route_id", "route_type", "actual_seconds")
            .agg(F.sum(weight).alias("legs"), mean_km.alias("km"))
        )
        median_seconds = percentile("actual_seconds", 0.5, col("legs"))
        median_pace = percentile_approx(col("actual_seconds") / col("km"), 0.5)
        store.publish(
            by_route=histogram.groupBy(*_SEGMENT_KEY, "route_id").agg(
                median_seconds.alias("by_route")
            ),
            by_segment=histogram.groupBy(*_SEGMENT_KEY).agg(
                median_seconds.alias("by_segment")
            ),
            by_mode=histogram.groupBy("route_type").agg(
                median_pace.alias("seconds_per_km")
            ),
            overall=histogram.agg(
                coalesce(median_seconds, lit(_DEFAULT_RUN_SECONDS)).alias("seconds")
            ),
        )
        return cls(store)

    def predict(self, legs: DataFrame) -> DataFrame:
        """Add ``predicted_seconds`` to rows from :func:`build_leg_features`."""
        joined_df = lookup_join(
            legs, self._tables.read("by_route"), [*_SEGMENT_KEY, "route_id"], "left"
        )
        joined_df = lookup_join(
            joined_df, self._tables.read("by_segment"), _SEGMENT_KEY, "left"
        )
        joined_df = lookup_join(
            joined_df, self._tables.read("by_mode"), "route_type", "left"
        )
        pace_estimate = col("km") * col("seconds_per_km")
        estimate = coalesce(
            "by_route", "by_segment", pace_estimate, lit(self.median_seconds)
        )
        return joined_df.select(*legs.columns, estimate.alias("predicted_seconds"))


def build_leg_features(feed: Feed, legs: DataFrame | None = None) -> DataFrame:
    """Return legs of known trips with their stations, route, route type, length and any run time.

    Custom ``legs`` must contain the ``_ROUTE_LEG_KEY`` columns; other columns are passed through.
    """
    legs = _get_trip_legs(feed) if legs is None else legs
    passthrough_cols = [name for name in legs.columns if name not in _ROUTE_LEG_KEY]
    legs = views.with_route_columns(legs, feed, "route_type", how="left")
    stops = views.stops(feed).select("stop_id", "station_id", "position")
    for prefix in ("from_", "to_"):
        legs = lookup_join(legs, with_prefix(stops, prefix), f"{prefix}stop_id", "left")

    stations = array("from_station_id", "to_station_id")
    distances_km = (
        col("track_km"),
        distance_m(col("from_position"), col("to_position")) / 1000,
    )
    return legs.select(
        *passthrough_cols,
        struct(*_ROUTE_LEG_KEY).alias("way"),
        *(sort_array(stations)[i].alias(name) for i, name in enumerate(_SEGMENT_KEY)),
        "route_id",
        "route_type",
        coalesce(
            *(when(km.between(0.001, _MAX_LEG_KM), km) for km in distances_km)
        ).alias("km"),
    )


def predict_leg_run_times(
    spark: SparkSession, source: Source, *, store: str | None = None
) -> DataFrame:
    """Train on 80% of trips and predict run times for all legs, including untimed ones.

    The model is saved to a store along with its holdout error and that of a global median baseline.
    Features and predictions are computed once per distinct route leg, then joined back to the legs.
    """
    feed = open_feed(spark, source)
    target = Store(spark, store)
    legs = materialize(_get_trip_legs(feed))
    features = materialize(build_leg_features(feed, _aggregate_run_times(legs)))
    model = RunTimeModel.fit(features.select("*", inline("runs")), target)
    estimates = materialize(model.predict(features).select("way", "predicted_seconds"))
    joined_df = lookup_join(
        legs.withColumn("way", struct(*_ROUTE_LEG_KEY)), estimates, "way", "left"
    )
    predictions = materialize(
        joined_df.select(
            "trip_id",
            "stop_sequence",
            "held_out",
            "actual_seconds",
            "predicted_seconds",
        )
    )
    actual = col("actual_seconds")
    report_errors(
        target,
        predictions,
        "mean absolute error in seconds",
        model_error=F.abs(col("predicted_seconds") - actual),
        baseline_error=F.abs(model.median_seconds - actual),
    )
    return predictions


def _get_trip_legs(feed: Feed) -> DataFrame:
    run_seconds = col("run_seconds")
    return feed.with_trip(views.legs(feed), "route_id", "row_id").select(
        "trip_id",
        "stop_sequence",
        is_held_out(col("row_id")).alias("held_out"),
        when(run_seconds > 0, run_seconds).alias("actual_seconds"),
        *_ROUTE_LEG_KEY,
    )


def _aggregate_run_times(legs: DataFrame) -> DataFrame:
    """Build a run time histogram (``runs``) per route leg, with holdout run times set to null."""
    training_seconds = when(~col("held_out"), col("actual_seconds")).alias(
        "actual_seconds"
    )
    counts = legs.groupBy(*_ROUTE_LEG_KEY, training_seconds).agg(
        count("*").alias("legs")
    )
    histogram = collect_list(struct("actual_seconds", "legs")).alias("runs")
    return counts.groupBy(*_ROUTE_LEG_KEY).agg(histogram)
