-- Each tow sample with the previous sample of its trip, the great-circle km and minutes between them.
SELECT sample, trip_code, prev_sample,
       CASE WHEN prev_sample IS NOT NULL THEN 2 * 6371.0 * asin(least(1.0, sqrt(
           pow(sin(radians(latitude - prev_lat) / 2), 2)
           + cos(radians(prev_lat)) * cos(radians(latitude)) * pow(sin(radians(longitude - prev_lon) / 2), 2)))) END
           AS km,
       (epoch_us(sampledateutc) - epoch_us(prev_time)) / 60000000.0 AS minutes
FROM (
    SELECT sample, trip_code, latitude, longitude, sampledateutc,
           lag(sample) OVER w AS prev_sample, lag(latitude) OVER w AS prev_lat,
           lag(longitude) OVER w AS prev_lon, lag(sampledateutc) OVER w AS prev_time
    FROM tow_samples
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND sampledateutc IS NOT NULL
    WINDOW w AS (PARTITION BY trip_code ORDER BY sampledateutc, sample)
)
