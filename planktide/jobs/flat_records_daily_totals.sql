-- Per flat source and UTC day: rows, rows without a value, and the total of the values.
SELECT 'daily_phyto_flat' AS source, CAST(sample_date AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n_rows,
       count(*) FILTER (WHERE abundance IS NULL) AS n_null_values, sum(abundance) AS total
FROM daily_phyto_flat GROUP BY 2
UNION ALL
SELECT 'phyto_flat', CAST(sample_time_utc AT TIME ZONE 'UTC' AS DATE), count(*),
       count(*) FILTER (WHERE cells_l IS NULL), sum(cells_l)
FROM phyto_flat GROUP BY 2
UNION ALL
SELECT 'zoo_flat', CAST(sample_time_utc AT TIME ZONE 'UTC' AS DATE), count(*),
       count(*) FILTER (WHERE abundance_m3 IS NULL), sum(abundance_m3)
FROM zoo_flat GROUP BY 2
