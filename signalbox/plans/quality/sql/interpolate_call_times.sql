WITH timed AS (
    SELECT trip_id, place, coalesce(departure, arrival) AS seconds FROM calls WHERE seconds NOTNULL
)
SELECT
    c.trip_id,
    c.stop_sequence,
    coalesce(
        c.departure,
        c.arrival,
        a.seconds
            + floor((b.seconds - a.seconds) * (c.place - a.place) / (b.place - a.place))::BIGINT
    ) AS time_seconds,
    CASE
        WHEN coalesce(c.departure, c.arrival) IS NOT NULL THEN 'given'
        WHEN time_seconds IS NOT NULL THEN 'interpolated'
        ELSE 'unknown'
    END AS time_source
FROM calls c
ASOF LEFT JOIN timed a ON a.trip_id = c.trip_id AND c.place > a.place
ASOF LEFT JOIN timed b ON b.trip_id = c.trip_id AND c.place < b.place
