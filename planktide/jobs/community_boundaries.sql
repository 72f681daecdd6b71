-- Dissimilarity of neighbouring cells, from a dense table of every event and taxon of a survey.
-- uses: phyto_all_surveys, zoo_all_surveys
WITH rows_ AS (
  SELECT 'phyto' AS kingdom, ProjectNumber, Latitude, Longitude, SampleDateUTC, TaxonName AS taxon, Cells_L AS v FROM phyto_all_surveys
  UNION ALL
  SELECT 'zoo', ProjectNumber, Latitude, Longitude, SampleDateUTC, Species, ZAbund_m3 FROM zoo_all_surveys),
placed AS (
  SELECT kingdom, coalesce(ProjectNumber, -1) AS p, Latitude, Longitude, SampleDateUTC AS t, taxon, v,
         floor(Latitude)::INT AS lat, floor(Longitude)::INT AS lon
  FROM rows_ WHERE Latitude IS NOT NULL AND Longitude IS NOT NULL),
events AS (SELECT DISTINCT kingdom, p, lat, lon, Latitude, Longitude, t FROM placed),
taxa AS (SELECT DISTINCT kingdom, p, taxon FROM placed WHERE taxon IS NOT NULL AND taxon <> 'No taxa'),
largest AS (SELECT kingdom, p, Latitude, Longitude, t, taxon, max(v) AS v, true AS here FROM placed GROUP BY ALL),
-- every event with every taxon of its survey
dense AS (
  SELECT e.kingdom, e.p, e.lat, e.lon, x.taxon,
         avg(CASE WHEN l.here IS NULL THEN 0 WHEN l.v >= 0 THEN ln(1 + l.v) END) AS m
  FROM events e JOIN taxa x USING (kingdom, p)
  LEFT JOIN largest l ON l.kingdom = e.kingdom AND l.p = e.p AND l.Latitude = e.Latitude AND l.Longitude = e.Longitude
    AND l.t IS NOT DISTINCT FROM e.t AND l.taxon = x.taxon
  GROUP BY ALL),
cells AS (SELECT DISTINCT kingdom, p, lat, lon FROM events),
edges AS (
  SELECT a.kingdom, a.p, a.lat, a.lon, CASE WHEN b.lat > a.lat THEN 'north' ELSE 'east' END AS side, b.lat AS lat2, b.lon AS lon2
  FROM cells a JOIN cells b ON a.kingdom = b.kingdom AND a.p = b.p
    AND ((b.lat = a.lat + 1 AND b.lon = a.lon) OR (b.lat = a.lat AND b.lon = CASE WHEN a.lon = 179 THEN -180 ELSE a.lon + 1 END)))
SELECT e.kingdom, nullif(e.p, -1) AS ProjectNumber, e.lat AS lat_cell, e.lon AS lon_cell, e.side,
       sum(abs(a.m - b.m)) / nullif(sum(a.m + b.m), 0) AS dissimilarity
FROM edges e
LEFT JOIN dense a ON a.kingdom = e.kingdom AND a.p = e.p AND a.lat = e.lat AND a.lon = e.lon
LEFT JOIN dense b ON b.kingdom = e.kingdom AND b.p = e.p AND b.lat = e.lat2 AND b.lon = e.lon2 AND b.taxon = a.taxon
GROUP BY e.kingdom, e.p, e.lat, e.lon, e.side
