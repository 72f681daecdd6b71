-- Station visits whose time zone differs from the most frequent zone of earlier visits to the station.
WITH visits AS (
    SELECT stationcode, trip_code, sampledatelocal, latitude, longitude FROM station_trips
    UNION
    SELECT stationcode, trip_code, sampledatelocal, latitude, longitude FROM station_trip_updates
),
placed AS (
    SELECT v.*, COALESCE(z.tz, CASE
        WHEN floor(v.longitude / 15 + 0.5) > 0 THEN 'Etc/GMT-' || CAST(floor(v.longitude / 15 + 0.5) AS INTEGER)
        WHEN floor(v.longitude / 15 + 0.5) < 0 THEN 'Etc/GMT+' || CAST(-floor(v.longitude / 15 + 0.5) AS INTEGER)
        ELSE 'Etc/GMT' END) AS tz
    FROM visits v
    LEFT JOIN zone_boxes_fine z
        ON v.latitude >= z.lat_min AND v.latitude < z.lat_max AND v.longitude >= z.lon_min AND v.longitude < z.lon_max
    WHERE v.stationcode IS NOT NULL AND v.sampledatelocal IS NOT NULL AND v.latitude IS NOT NULL AND v.longitude IS NOT NULL
),
earlier AS (
    SELECT t.stationcode, t.sampledatelocal, p.tz, count(*) AS n
    FROM (SELECT DISTINCT stationcode, sampledatelocal FROM placed) t
    JOIN placed p ON p.stationcode = t.stationcode AND p.sampledatelocal < t.sampledatelocal
    GROUP BY ALL
),
usual AS (
    SELECT stationcode, sampledatelocal, tz AS usual_tz FROM earlier
    QUALIFY row_number() OVER (PARTITION BY stationcode, sampledatelocal ORDER BY n DESC, tz) = 1
)
SELECT stationcode, trip_code, sampledatelocal, latitude, longitude, tz, usual_tz
FROM placed JOIN usual USING (stationcode, sampledatelocal)
WHERE tz <> usual_tz
