-- Tow places and times shared by two or more samples.
SELECT latitude AS Latitude, longitude AS Longitude, sampledateutc AS SampleDateUTC,
       count(*) AS n_samples, count(DISTINCT trip_code) AS n_trips
FROM tow_samples
GROUP BY latitude, longitude, sampledateutc
HAVING count(*) >= 2
