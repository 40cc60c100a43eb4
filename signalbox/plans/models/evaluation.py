"""Trip-level holdout split and model evaluation."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, count, lit

from signalbox.sources.store import Store

logger = logging.getLogger(__name__)

_HOLD_OUT_ONE_IN = 5


def is_held_out(trip_row_id: Column) -> Column:
    """Return whether a trip is in the holdout set, which is scored but excluded from training."""
    return trip_row_id % _HOLD_OUT_ONE_IN == 0


def report_errors(
    store: Store,
    predictions: DataFrame,
    metric: str,
    model_error: Column,
    baseline_error: Column,
) -> None:
    """Log the mean errors over the ``held_out`` rows and write them to the ``evaluation`` table."""
    errors = predictions.filter("held_out").agg(
        lit(metric).alias("metric"),
        count(model_error).alias("held_out_rows"),
        avg(model_error).alias("model"),
        avg(baseline_error).alias("baseline"),
    )
    result = store.publish(evaluation=errors).read("evaluation").first()
    logger.info("%s over %d held-out rows: model %s, baseline %s", *result)
