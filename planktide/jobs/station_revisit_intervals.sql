-- Each station visit with the previous visit of its station and the days between them.
SELECT stationcode, trip_code, sampledatelocal,
       lag(trip_code) OVER w AS prev_trip,
       (epoch_us(sampledatelocal) - epoch_us(lag(sampledatelocal) OVER w)) / 86400000000.0 AS gap_days
FROM (SELECT DISTINCT trip_code, stationcode, sampledatelocal FROM station_trips WHERE sampledatelocal IS NOT NULL)
WINDOW w AS (PARTITION BY stationcode ORDER BY sampledatelocal, trip_code)
