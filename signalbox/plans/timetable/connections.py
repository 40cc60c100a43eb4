"""Direct connections between stations and feasibility of published transfers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    lit,
    max_by,
    min_by,
    sequence,
    sort_array,
    stack,
    struct,
    transform,
    try_subtract,
    when,
    zeroifnull,
)

from signalbox.functions.numbers import floor_div
from signalbox.operators.calendars import with_shared_days
from signalbox.operators.ordered import (
    with_running_aggregates,
    last_known,
    next_known,
    next_row,
    row_index,
)
from signalbox.operators.relational import lookup_join, union_all
from signalbox.plans import views
from signalbox.scratch import materialize
from signalbox.sources.feed import Feed, Source, open_feed

_CALLS_PER_CHUNK = 400

# Calls are shuffled as one array per field, which is much smaller than an array of structs.
_CALL_FIELDS = {
    **dict.fromkeys(("position", "arrival", "departure"), "int"),
    **dict.fromkeys(("can_board", "can_alight"), "boolean"),
    **dict.fromkeys(("is_first_boarding", "is_last_alighting"), "boolean"),
    "station_id": "string",
}


def direct_connections(spark: SparkSession, source: Source) -> DataFrame:
    """List directly connected station pairs with their trip count and fastest travel time.

    The output requires pairing the stations of each trip. Trips with the same stations and running
    times are expanded once, and rides are aggregated map-side, so each task shuffles only one row
    per station pair.
    """
    board, alight = col("board"), col("alight")
    rides = (
        _build_chunk_pairs(open_feed(spark, source))
        .select("trips", explode("boarding_calls").alias("board"), "alighting_calls")
        .filter(board["can_board"])
        .select("trips", board, explode("alighting_calls").alias("alight"))
        .filter(alight["can_alight"] & (board["position"] < alight["position"]))
        .filter(board["station_id"] != alight["station_id"])
    )
    # Count only the longest ride per station pair to avoid double-counting looping trips.
    trip_count = when(
        board["is_first_boarding"] & alight["is_last_alighting"], col("trips")
    )
    travel_seconds = alight["arrival"] - board["departure"]
    return rides.groupBy(
        board["station_id"].alias("from_station_id"),
        alight["station_id"].alias("to_station_id"),
    ).agg(
        F.sum(trip_count).alias("trip_count"),
        F.min(when(travel_seconds >= 0, travel_seconds))
        .cast("bigint")
        .alias("fastest_seconds"),
    )


def transfer_feasibility(spark: SparkSession, source: Source) -> DataFrame:
    """Check whether each published transfer between two trips is feasible.

    Uses the inbound trip's last call and the outbound trip's first call at their transfer stops.
    ``slack_seconds`` is the available time minus the rule's minimum transfer time.
    """
    feed = open_feed(spark, source)
    is_allowed = ~col("transfer_type").eqNullSafe(views.TRANSFER_IMPOSSIBLE)
    rules = materialize(
        _with_endpoint_visits(feed.records("transfers").filter(is_allowed), feed)
    )
    available_seconds = col("to_visit.departure") - col("from_visit.arrival")
    slack = try_subtract(available_seconds, coalesce("min_transfer_time", lit(0)))
    status = (
        when(col("from_visit").isNull() | col("to_visit").isNull(), "no_call")
        .when(slack.isNull(), "untimed")
        .when(col("shared_days") == 0, "no_shared_day")
        .when(slack < 0, "too_tight")
        .otherwise("ok")
    )
    transfers = with_shared_days(
        rules, views.service_days(feed), "from_service_id", "to_service_id"
    )
    return transfers.select(
        "row_id",
        "from_trip_id",
        "to_trip_id",
        slack.alias("slack_seconds"),
        "shared_days",
        status.alias("status"),
    )


def _build_chunk_pairs(feed: Feed) -> DataFrame:
    """Return ``boarding_calls`` and ``alighting_calls`` array pairs with their ``trips`` count.

    Single-chunk trips are deduplicated by pattern. Trips too long for one task have several chunks,
    each paired with itself and every later chunk so the pairs can be processed in separate tasks.
    """
    chunks = materialize(_chunk_trip_calls(feed))
    calls = col("calls")
    is_whole_trip = col("is_whole_trip")
    patterns = (
        chunks.filter(is_whole_trip)
        .groupBy(calls)
        .agg(count("*").alias("trips"))
        .select("trips", calls.alias("boarding_calls"))
    )
    long_trip_chunks = chunks.filter(~is_whole_trip)
    boarding_chunk_id = explode(sequence(lit(0), "stretch")).alias("stretch")
    alighting_chunks = long_trip_chunks.select(
        "trip_id", boarding_chunk_id, calls.alias("alighting_calls")
    )
    long_trip_pairs = (
        long_trip_chunks.select("trip_id", "stretch", calls.alias("boarding_calls"))
        .join(alighting_chunks, ["trip_id", "stretch"])
        .select(lit(1).alias("trips"), "boarding_calls", "alighting_calls")
    )
    # These small rows explode into many rides, so pin the partition count to avoid AQE coalescing.
    num_partitions = int(chunks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairs = union_all([patterns, long_trip_pairs])
    repartitioned = pairs.repartition(
        num_partitions, "boarding_calls", "alighting_calls"
    )

    def zip_call_fields(fields: Column) -> Column:
        return arrays_zip(*(fields[name].alias(name) for name in _CALL_FIELDS))

    return repartitioned.select(
        "trips",
        zip_call_fields(col("boarding_calls")).alias("boarding_calls"),
        zip_call_fields(coalesce("alighting_calls", "boarding_calls")).alias(
            "alighting_calls"
        ),
    )


def _chunk_trip_calls(feed: Feed) -> DataFrame:
    """Split trips into bounded chunks of ``calls``. Single-chunk trips use start-relative times."""
    calls = views.with_station(feed.with_short_trip_ids(views.calls(feed)), feed)
    indexed = feed.along_trips(
        calls, position=row_index(), next=next_row("stop_sequence")
    )
    visits = with_running_aggregates(
        indexed,
        ["trip_id", "station_id"],
        ["stop_sequence"],
        sliced=feed.has_long_trips,
        boards_earlier=last_known(when(col("can_board"), True)),
        alights_later=next_known(when(col("can_alight"), True)),
    )
    call_struct = struct(
        *("position", "station_id", "arrival", "departure", "can_board", "can_alight"),
        col("boards_earlier").isNull().alias("is_first_boarding"),
        col("alights_later").isNull().alias("is_last_alighting"),
    )
    chunk_id = floor_div(col("position"), _CALLS_PER_CHUNK).alias("stretch")
    is_whole_trip = (F.min("position") == 0) & bool_or(col("next").isNull())
    chunks = visits.groupBy("trip_id", chunk_id).agg(
        sort_array(collect_list(call_struct)).alias("calls"),
        is_whole_trip.alias("is_whole_trip"),
        zeroifnull(when(is_whole_trip, F.min("departure"))).alias("start"),
    )

    def to_relative_times(call: Column) -> Column:
        arrival, departure = (
            call[name] - col("start") for name in ("arrival", "departure")
        )
        return call.withField("arrival", arrival).withField("departure", departure)

    normalized = chunks.withColumn("calls", transform("calls", to_relative_times)).drop(
        "start"
    )
    fields = (
        col("calls")[n].cast(f"array<{dtype}>").alias(n)
        for n, dtype in _CALL_FIELDS.items()
    )
    return normalized.withColumn("calls", struct(*fields))


def _with_endpoint_visits(rules: DataFrame, feed: Feed) -> DataFrame:
    """Add the ``visit`` and ``service_id`` of each rule's ``from_`` and ``to_`` trip, if any.

    Both endpoints are looked up in one join so the calls are scanned only once.
    """
    rule_cols = ["row_id", "from_trip_id", "to_trip_id", "min_transfer_time"]
    stack_args = (
        arg
        for end in ("from", "to")
        for arg in (lit(end), f"{end}_trip_id", f"{end}_stop_id")
    )
    endpoints = rules.select(
        *rule_cols, stack(lit(2), *stack_args).alias("end", "trip_id", "stop_id")
    )
    times = struct(
        max_by("arrival", "stop_sequence").alias("arrival"),
        min_by("departure", "stop_sequence").alias("departure"),
    )
    visits = (
        views.calls(feed)
        .join(endpoints.select("trip_id").distinct(), "trip_id", "left_semi")
        .groupBy("trip_id", "stop_id")
        .agg(times.alias("visit"))
    )
    joined = lookup_join(endpoints, visits, ["trip_id", "stop_id"], "left")
    return (
        lookup_join(
            joined,
            feed.records("trips").select("trip_id", "service_id"),
            "trip_id",
            "left",
        )
        .groupBy(*rule_cols)
        .pivot("end", ["from", "to"])
        .agg(first("visit").alias("visit"), first("service_id").alias("service_id"))
    )
