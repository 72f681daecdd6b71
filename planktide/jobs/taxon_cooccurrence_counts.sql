-- Pairs of tow zooplankton taxa counted at the same event, at twenty or more events.
-- uses: zoo_tow_abundance
WITH hits AS (
    SELECT DISTINCT Latitude, Longitude, SampleDateUTC, Species
    FROM zoo_tow_abundance
    WHERE ZAbund_m3 > 0 AND Species <> 'No taxa'
      AND Latitude IS NOT NULL AND Longitude IS NOT NULL AND SampleDateUTC IS NOT NULL
)
SELECT a.Species AS taxon_a, b.Species AS taxon_b, count(*) AS n_events
FROM hits a JOIN hits b
  ON a.Latitude = b.Latitude AND a.Longitude = b.Longitude AND a.SampleDateUTC = b.SampleDateUTC
 AND a.Species < b.Species
GROUP BY ALL
HAVING count(*) >= 20
