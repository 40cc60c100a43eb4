"""Predict wheelchair accessibility for trips where the feed leaves it unspecified."""

from __future__ import annotations

from uuid import uuid4

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    avg,
    col,
    count,
    explode,
    lit,
    log,
    nvl,
    pmod,
    when,
    zeroifnull,
)

from signalbox.functions.times import clock_hour, parse_time
from signalbox.operators.relational import literal_rows, lookup_join
from signalbox.plans import views
from signalbox.plans.models.evaluation import is_held_out, report_errors
from signalbox.plans.reports.destinations import trip_origins
from signalbox.scratch import materialize
from signalbox.sources.feed import Source, open_feed
from signalbox.sources.store import Store

_NUM_FOLDS = 5
_PRIOR_TRIPS = 2.0
_NUM_HASHED_FEATURES = 4_096
_CATEGORICAL_COLUMNS = ["agency_id", "route_type", "start_hour", "bikes_allowed"]


class WheelchairModel:
    """Logistic regression on a trip's agency, route type, start hour, bicycle policy and route.

    Routes are target-encoded as the fraction of their labelled trips that are accessible. The
    encoding uses a lookup table, so the number of coefficients does not grow with the route count.
    """

    def __init__(self, store: Store):
        snapshot = store.snapshot()
        self._route_counts = snapshot.read("route_counts")
        self.base_rate, model_dir = snapshot.read("regression").first()
        self._regression = model_dir and LogisticRegressionModel.load(
            store.folder.path_of(model_dir)
        )

    @classmethod
    def fit(cls, trips: DataFrame, store: Store) -> WheelchairModel:
        """Train on the labelled rows of :func:`build_trip_features` and save the model."""
        label, fold = col("label"), col("fold")
        train_df = trips.dropna(subset="known_accessible").withColumns(
            {
                "label": col("known_accessible").cast("double"),
                "fold": pmod(F.hash("trip_id"), lit(_NUM_FOLDS)),
            }
        )
        num_examples, base_rate = train_df.agg(
            count(label), nvl(avg(label), lit(0.5))
        ).first()

        model_dir = None
        if num_examples and 0 < base_rate < 1:
            # Use out-of-fold route counts so a trip's own label does not leak into its features.
            other_folds = explode(array_remove(lit(list(range(_NUM_FOLDS))), fold))
            counts = _label_counts(
                train_df.withColumn("fold", other_folds), "route_id", "fold"
            )
            with_counts = lookup_join(train_df, counts, ["route_id", "fold"], "left")
            model_dir = f"_models/{uuid4().hex}"
            regression = LogisticRegression(regParam=0.001, tol=1e-3)
            regression.fit(_vectorize(with_counts, base_rate)).save(
                store.folder.path_of(model_dir)
            )
        metadata = literal_rows(
            store.spark, [(base_rate, model_dir)], "base_rate double, folder string"
        )
        store.publish(
            route_counts=_label_counts(train_df, "route_id"), regression=metadata
        )
        return cls(store)

    def predict(self, trips: DataFrame) -> DataFrame:
        """Add an accessibility ``probability`` column to rows of :func:`build_trip_features`."""
        if self._regression is None:
            return trips.withColumn("probability", lit(self.base_rate))
        with_counts = lookup_join(trips, self._route_counts, "route_id", "left")
        scored = self._regression.transform(_vectorize(with_counts, self.base_rate))
        return scored.select(
            *trips.columns, vector_to_array("probability")[1].alias("probability")
        )


def build_trip_features(spark: SparkSession, source: Source) -> DataFrame:
    """Return each trip's model features and its ``known_accessible`` label, null if unspecified."""
    feed = open_feed(spark, source)
    trips = feed.records("trips").join(trip_origins(spark, feed), "trip_id", "left")
    code = col("wheelchair_accessible")
    label = when(
        code.isin(views.AMENITY_YES, views.AMENITY_NO), code == views.AMENITY_YES
    )
    return views.with_route_columns(
        trips, feed, "agency_id", "route_type", how="left"
    ).select(
        "trip_id",
        label.alias("known_accessible"),
        (label.isNotNull() & is_held_out(col("row_id"))).alias("held_out"),
        "route_id",
        "agency_id",
        "route_type",
        clock_hour(parse_time(col("departure_time"))).alias("start_hour"),
        "bikes_allowed",
    )


def predict_wheelchair_access(
    spark: SparkSession, source: Source, *, store: str | None = None
) -> DataFrame:
    """Train on 80% of the labelled trips and predict an accessibility probability for every trip.

    Saves the model to the store, along with its holdout error and that of a base-rate baseline.
    """
    model_store = Store(spark, store)
    trips = materialize(build_trip_features(spark, source))
    model = WheelchairModel.fit(trips.filter(~col("held_out")), model_store)
    predictions = model.predict(trips).select(
        "trip_id", "known_accessible", "held_out", "probability"
    )
    label = col("known_accessible").cast("double")
    report_errors(
        model_store,
        predictions,
        "mean squared error",
        model_error=(col("probability") - label) ** 2,
        baseline_error=(model.base_rate - label) ** 2,
    )
    return predictions


def _label_counts(trips: DataFrame, *group_cols: str) -> DataFrame:
    grouped = trips.groupBy(*group_cols)
    return grouped.agg(F.sum("label").alias("accessible"), count("*").alias("known"))


def _vectorize(trips: DataFrame, base_rate: float) -> DataFrame:
    """Add the ``features`` vector, smoothing routes with few trips towards the base rate."""
    accessible_count = zeroifnull("accessible")
    labelled_count = zeroifnull("known")
    smoothed_rate = (accessible_count + _PRIOR_TRIPS * base_rate) / (
        labelled_count + _PRIOR_TRIPS
    )
    hasher = FeatureHasher(
        inputCols=["route_odds", *_CATEGORICAL_COLUMNS],
        categoricalCols=_CATEGORICAL_COLUMNS,
        numFeatures=_NUM_HASHED_FEATURES,
        outputCol="features",
    )
    return hasher.transform(
        trips.withColumn("route_odds", log(smoothed_rate / (1 - smoothed_rate)))
    )
