-- Tow samples with missing values interpolated between the nearest segments on both sides that have them.
WITH t AS (SELECT s.*, g.segment_no AS n, epoch_us(s.sampledateutc)::HUGEINT AS us FROM tow_samples s LEFT JOIN tow_segments g USING (sample)),
near AS (
  SELECT t.*,
    (SELECT {'n': b.n, 'v': b.latitude} FROM t b WHERE b.trip_code = t.trip_code AND b.n < t.n AND b.latitude IS NOT NULL ORDER BY b.n DESC, b.sample LIMIT 1) AS lat0,
    (SELECT {'n': b.n, 'v': b.latitude} FROM t b WHERE b.trip_code = t.trip_code AND b.n > t.n AND b.latitude IS NOT NULL ORDER BY b.n, b.sample LIMIT 1) AS lat1,
    (SELECT {'n': b.n, 'v': b.longitude} FROM t b WHERE b.trip_code = t.trip_code AND b.n < t.n AND b.longitude IS NOT NULL ORDER BY b.n DESC, b.sample LIMIT 1) AS lon0,
    (SELECT {'n': b.n, 'v': b.longitude} FROM t b WHERE b.trip_code = t.trip_code AND b.n > t.n AND b.longitude IS NOT NULL ORDER BY b.n, b.sample LIMIT 1) AS lon1,
    (SELECT {'n': b.n, 'v': b.us} FROM t b WHERE b.trip_code = t.trip_code AND b.n < t.n AND b.us IS NOT NULL ORDER BY b.n DESC, b.sample LIMIT 1) AS us0,
    (SELECT {'n': b.n, 'v': b.us} FROM t b WHERE b.trip_code = t.trip_code AND b.n > t.n AND b.us IS NOT NULL ORDER BY b.n, b.sample LIMIT 1) AS us1
  FROM t),
filled AS (
  SELECT *, lat0.v + (lat1.v - lat0.v) * (n - lat0.n) / (lat1.n - lat0.n) AS lat, lon0.v + (lon1.v - lon0.v) * (n - lon0.n) / (lon1.n - lon0.n) AS lon,
         (us0.v * (us1.n - us0.n) + (us1.v - us0.v) * (n - us0.n)) // ((us1.n - us0.n) * 1000000) AS s
  FROM near)
SELECT sample, trip_code, n AS segment_no, coalesce(latitude, lat) AS Latitude, coalesce(longitude, lon) AS Longitude,
       coalesce(sampledateutc, to_timestamp(s::BIGINT)) AS SampleDateUTC,
       (latitude IS NULL AND lat IS NOT NULL) OR (longitude IS NULL AND lon IS NOT NULL) AS position_filled,
       sampledateutc IS NULL AND s IS NOT NULL AS time_filled
FROM filled
