WITH central AS (
    SELECT stop_id
    FROM places
    WHERE regexp_matches(
        translate(stop_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        'quenmarth-central|quenmarthe-centre|kwenmart-centraal'
    )
)
SELECT platform_code, count(*) AS departure_count
FROM clean_stop_times JOIN places USING (stop_id)
WHERE parent_station IN (FROM central) AND platform_code IS NOT NULL
GROUP BY ALL
ORDER BY departure_count DESC, platform_code
LIMIT 3
