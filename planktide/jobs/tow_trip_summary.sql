-- Per tow trip: samples, time span, bounding box and samples of each kind.
SELECT trip_code, count(*) AS n_samples, min(sampledateutc) AS first_utc, max(sampledateutc) AS last_utc,
       min(latitude) AS lat_min, max(latitude) AS lat_max, min(longitude) AS lon_min, max(longitude) AS lon_max,
       count(*) FILTER (WHERE sampletype LIKE '%P%') AS n_phyto,
       count(*) FILTER (WHERE sampletype LIKE '%Z%') AS n_zoo
FROM tow_samples
GROUP BY trip_code
