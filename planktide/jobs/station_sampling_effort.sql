-- Distinct trips per station and local year, in all and by sample kind.
SELECT stationcode, CAST(year(sampledatelocal) AS INTEGER) AS year,
       count(DISTINCT trip_code) AS n_trips,
       count(DISTINCT trip_code) FILTER (WHERE sampletype LIKE '%P%') AS n_phyto,
       count(DISTINCT trip_code) FILTER (WHERE sampletype LIKE '%Z%') AS n_zoo
FROM station_trips
WHERE sampledatelocal IS NOT NULL
GROUP BY stationcode, year(sampledatelocal)
