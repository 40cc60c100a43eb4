"""Localized stop names for passenger displays."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, explode, lit, min_by, when

from signalbox.defaults import DISPLAY_LANGUAGES
from signalbox.operators.relational import lookup_join
from signalbox.sources.feed import Source, open_feed


def localized_stop_names(
    spark: SparkSession, source: Source, *, languages: Sequence[str] = DISPLAY_LANGUAGES
) -> DataFrame:
    """Return the display name of every stop in each language.

    Prefers a translation matched by stop id, then one matched by stop name, and falls back to the
    original name.
    """
    feed = open_feed(spark, source)
    candidates = feed.table("translations").filter(
        (col("table_name") == "stops")
        & (col("field_name") == "stop_name")
        & col("language").isin(list(languages))
        & col("translation").isNotNull()
    )

    def get_first_translations(
        df: DataFrame, match_col: str, join_key: str, output_col: str
    ) -> DataFrame:
        grouped = df.groupBy(col(match_col).alias(join_key), "language")
        return grouped.agg(min_by("translation", "row_id").alias(output_col))

    by_record = get_first_translations(candidates, "record_id", "stop_id", "by_record")
    value_candidates = candidates.filter(col("record_id").isNull())
    by_value = get_first_translations(
        value_candidates, "field_value", "stop_name", "by_value"
    )

    names = feed.records("stops").withColumn("language", explode(lit(list(languages))))
    names = lookup_join(names, by_record, ["stop_id", "language"], "left")
    names = lookup_join(names, by_value, ["stop_name", "language"], "left")
    name_source = (
        when(col("by_record").isNotNull(), "record")
        .when(col("by_value").isNotNull(), "value")
        .otherwise("original")
    )
    return names.select(
        "stop_id",
        "language",
        coalesce("by_record", "by_value", "stop_name").alias("display_name"),
        name_source.alias("name_source"),
    )
