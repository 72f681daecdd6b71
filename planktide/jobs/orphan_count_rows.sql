-- Count rows whose raw key names no sample at all (a null key names nothing).
SELECT 'station_phyto' AS survey, c.trip_code AS sample_key, count(*) AS rows
FROM station_phyto_counts c
WHERE NOT EXISTS (SELECT 1 FROM station_trips s WHERE s.trip_code = c.trip_code)
GROUP BY c.trip_code
UNION ALL
SELECT 'tow_phyto', c.sample, count(*)
FROM tow_phyto_counts c
WHERE NOT EXISTS (SELECT 1 FROM tow_samples s WHERE s.sample = c.sample)
GROUP BY c.sample
UNION ALL
SELECT 'station_zoo', c.trip_code, count(*)
FROM station_zoo_counts c
WHERE NOT EXISTS (SELECT 1 FROM station_trips s WHERE s.trip_code = c.trip_code)
GROUP BY c.trip_code
UNION ALL
SELECT 'tow_zoo', c.sample, count(*)
FROM tow_zoo_counts c
WHERE NOT EXISTS (SELECT 1 FROM tow_samples s WHERE s.sample = c.sample)
GROUP BY c.sample
