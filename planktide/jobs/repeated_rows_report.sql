-- Rows and distinct rows (all columns, nulls equal) of each raw table.
SELECT 'station_trips' AS table_name, (SELECT count(*) FROM station_trips) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM station_trips)) AS distinct_rows
UNION ALL
SELECT 'tow_samples' AS table_name, (SELECT count(*) FROM tow_samples) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM tow_samples)) AS distinct_rows
UNION ALL
SELECT 'station_phyto_counts' AS table_name, (SELECT count(*) FROM station_phyto_counts) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM station_phyto_counts)) AS distinct_rows
UNION ALL
SELECT 'tow_phyto_counts' AS table_name, (SELECT count(*) FROM tow_phyto_counts) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM tow_phyto_counts)) AS distinct_rows
UNION ALL
SELECT 'station_zoo_counts' AS table_name, (SELECT count(*) FROM station_zoo_counts) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM station_zoo_counts)) AS distinct_rows
UNION ALL
SELECT 'tow_zoo_counts' AS table_name, (SELECT count(*) FROM tow_zoo_counts) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM tow_zoo_counts)) AS distinct_rows
UNION ALL
SELECT 'taxon_changelog' AS table_name, (SELECT count(*) FROM taxon_changelog) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM taxon_changelog)) AS distinct_rows
UNION ALL
SELECT 'daily_phyto_flat' AS table_name, (SELECT count(*) FROM daily_phyto_flat) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM daily_phyto_flat)) AS distinct_rows
UNION ALL
SELECT 'phyto_flat' AS table_name, (SELECT count(*) FROM phyto_flat) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM phyto_flat)) AS distinct_rows
UNION ALL
SELECT 'zoo_flat' AS table_name, (SELECT count(*) FROM zoo_flat) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM zoo_flat)) AS distinct_rows
UNION ALL
SELECT 'zone_boxes' AS table_name, (SELECT count(*) FROM zone_boxes) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM zone_boxes)) AS distinct_rows
