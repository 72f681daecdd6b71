-- Station trips with each trip's latest update applied: its values replace the trip's rows, a withdrawal removes them.
SELECT * FROM station_trips WHERE trip_code NOT IN (SELECT trip_code FROM station_trip_updates)
UNION ALL
SELECT * EXCLUDE (update_id, delivered_utc, withdrawn)
FROM (
    SELECT * FROM station_trip_updates
    QUALIFY row_number() OVER (PARTITION BY trip_code ORDER BY delivered_utc DESC, update_id DESC) = 1
)
WHERE NOT withdrawn
