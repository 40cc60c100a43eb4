"""Station network structure: connected components, PageRank and spatial proximity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, lit

from signalbox.operators.graphs import connected_components, page_rank
from signalbox.operators.relational import lookup_join, union_all
from signalbox.operators.similarity import find_pairs_within_distance
from signalbox.plans import views
from signalbox.plans.network.station_graph import station_graph
from signalbox.scratch import materialize
from signalbox.sources.feed import Feed, Source, open_feed


def network_components(spark: SparkSession, source: Source) -> DataFrame:
    """Find the connected components of served stations, linked by trips or possible transfers.

    Each component is identified by its smallest station id.
    """
    feed = open_feed(spark, source)
    graph = station_graph(feed)
    is_possible = ~col("transfer_type").eqNullSafe(views.TRANSFER_IMPOSSIBLE)
    possible_transfers = feed.table("transfers").filter(is_possible)
    transfer_edges = _linked_station_pairs(possible_transfers, feed).toDF(
        "source", "target"
    )
    for endpoint_col in transfer_edges.columns:
        transfer_edges = lookup_join(
            transfer_edges, graph.nodes.toDF(endpoint_col), endpoint_col
        )

    labels = materialize(
        connected_components(graph.nodes, union_all([graph.edges, transfer_edges]))
    )
    components = labels.groupBy("component").agg(
        F.min("node").alias("component_id"), count("*").alias("component_size")
    )
    return lookup_join(labels, components, "component").select(
        col("node").alias("station_id"), "component_id", "component_size"
    )


def station_rank(
    spark: SparkSession, source: Source, *, damping: float = 0.85
) -> DataFrame:
    """Score stations by PageRank over the flow of trains, to show where disruption matters most."""
    graph = station_graph(open_feed(spark, source))
    return page_rank(graph.nodes, graph.edges, damping).withColumnRenamed(
        "node", "station_id"
    )


def nearby_stations(
    spark: SparkSession, source: Source, *, metres: float = 400.0
) -> DataFrame:
    """Find station pairs within walking distance and flag those linked by a transfer."""
    feed = open_feed(spark, source)
    stations = views.stops(feed).filter(col("parent_station").isNull())
    points = stations.select(col("stop_id").alias("id"), "position").dropna()
    transfer_pairs = _linked_station_pairs(feed.table("transfers"), feed).withColumn(
        "has_transfer", lit(True)
    )
    return (
        find_pairs_within_distance(points, metres)
        .toDF("station_a", "station_b", "distance_m")
        .join(transfer_pairs, ["station_a", "station_b"], "left")
        .fillna({"has_transfer": False})
    )


def _linked_station_pairs(transfers: DataFrame, feed: Feed) -> DataFrame:
    """Return the distinct undirected station pairs linked by a transfer, smaller id first."""
    endpoint_cols = ["from_station_id", "to_station_id"]
    return (
        views.filter_interstation_links(transfers, feed)
        .select(
            least(*endpoint_cols).alias("station_a"),
            greatest(*endpoint_cols).alias("station_b"),
        )
        .distinct()
    )
