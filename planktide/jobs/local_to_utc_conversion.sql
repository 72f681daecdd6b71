-- UTC instant of each station trip's local time in its zone, marking skipped and repeated clock times.
-- DuckDB reads a repeated local time as its later instant and shifts a skipped one forward;
-- the earlier reading of a repeated time uses the offset in force three hours before.
WITH trips AS (
    SELECT DISTINCT t.trip_code, t.sampledatelocal,
           COALESCE(b.tz, CASE WHEN n > 0 THEN 'Etc/GMT-' || n WHEN n < 0 THEN 'Etc/GMT+' || (-n)
                               ELSE 'Etc/GMT' END) AS tz
    FROM (SELECT *, CAST(floor(longitude / 15 + 0.5) AS BIGINT) AS n FROM station_trips
          WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND sampledatelocal IS NOT NULL) t
    LEFT JOIN (SELECT DISTINCT * FROM zone_boxes) b
      ON t.latitude >= b.lat_min AND t.latitude < b.lat_max AND t.longitude >= b.lon_min AND t.longitude < b.lon_max
),
converted AS (
    SELECT *, timezone(tz, sampledatelocal) AS u, timezone(tz, timezone(tz, sampledatelocal)) AS back FROM trips
),
cases AS (
    SELECT *,
           timezone('UTC', sampledatelocal - (timezone(tz, u - INTERVAL 3 HOURS)
                                              - timezone('UTC', u - INTERVAL 3 HOURS))) AS earlier
    FROM converted
)
SELECT trip_code, sampledatelocal, tz,
       CASE WHEN back = sampledatelocal THEN u
            ELSE list_min(list_filter(generate_series(date_trunc('minute', u - (back - sampledatelocal)), u,
                                                      INTERVAL 1 MINUTE),
                                      lambda m: timezone(tz, m) >= sampledatelocal)) END AS utc,
       CASE WHEN back <> sampledatelocal THEN 'skipped'
            WHEN earlier <> u AND timezone(tz, earlier) = sampledatelocal THEN 'repeated'
            ELSE 'normal' END AS clock_case
FROM cases
