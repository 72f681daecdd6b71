-- Records occurring two or more times in a flat source (all columns, nulls equal), with their copies.
SELECT 'daily_phyto_flat' AS source, latitude, longitude, sample_date AS time, taxon_name,
       abundance AS value, count(*) AS copies
FROM daily_phyto_flat
GROUP BY ALL HAVING count(*) >= 2
UNION ALL
SELECT 'phyto_flat', CAST(latitude AS VARCHAR), CAST(longitude AS VARCHAR), sample_time_utc, taxon_name,
       cells_l, count(*)
FROM phyto_flat
GROUP BY latitude, longitude, sample_time_utc, taxon_name, cells_l, project_id HAVING count(*) >= 2
UNION ALL
SELECT 'zoo_flat', CAST(latitude AS VARCHAR), CAST(longitude AS VARCHAR), sample_time_utc, taxon_name,
       abundance_m3, count(*)
FROM zoo_flat
GROUP BY latitude, longitude, sample_time_utc, taxon_name, functional_group, abundance_m3, projectnumber
HAVING count(*) >= 2
