-- Zone of every distinct sample position: the covering box's zone, else the nautical zone.
WITH points AS (
    SELECT DISTINCT 'station_trips' AS source, trip_code AS sample_key, latitude, longitude
    FROM station_trips WHERE latitude IS NOT NULL AND longitude IS NOT NULL
    UNION
    SELECT DISTINCT 'tow_samples', sample, latitude, longitude
    FROM tow_samples WHERE latitude IS NOT NULL AND longitude IS NOT NULL
),
boxes AS (SELECT DISTINCT * FROM zone_boxes)
SELECT p.source, p.sample_key, p.latitude, p.longitude,
       COALESCE(b.tz, CASE WHEN n > 0 THEN 'Etc/GMT-' || n WHEN n < 0 THEN 'Etc/GMT+' || (-n) ELSE 'Etc/GMT' END)
           AS tz,
       b.tz IS NOT NULL AS in_box
FROM (SELECT *, CAST(floor(longitude / 15 + 0.5) AS BIGINT) AS n FROM points) p
LEFT JOIN boxes b
  ON p.latitude >= b.lat_min AND p.latitude < b.lat_max AND p.longitude >= b.lon_min AND p.longitude < b.lon_max
