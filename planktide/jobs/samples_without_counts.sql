-- Sample keys of the sample tables that no row of a survey's count table names.
SELECT DISTINCT 'station_phyto' AS survey, s.trip_code AS sample_key
FROM station_trips s
WHERE NOT EXISTS (SELECT 1 FROM station_phyto_counts c WHERE c.trip_code = s.trip_code)
UNION ALL
SELECT DISTINCT 'station_zoo', s.trip_code
FROM station_trips s
WHERE NOT EXISTS (SELECT 1 FROM station_zoo_counts c WHERE c.trip_code = s.trip_code)
UNION ALL
SELECT DISTINCT 'tow_phyto', s.sample
FROM tow_samples s
WHERE NOT EXISTS (SELECT 1 FROM tow_phyto_counts c WHERE c.sample = s.sample)
UNION ALL
SELECT DISTINCT 'tow_zoo', s.sample
FROM tow_samples s
WHERE NOT EXISTS (SELECT 1 FROM tow_zoo_counts c WHERE c.sample = s.sample)
