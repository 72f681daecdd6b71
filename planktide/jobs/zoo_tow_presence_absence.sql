-- Every tow event against every taxon of the tow zooplankton survey: present, not counted or absent.
-- uses: zoo_tow_abundance
WITH events AS (
    SELECT DISTINCT Latitude, Longitude, SampleDateUTC FROM zoo_tow_abundance
    WHERE Latitude IS NOT NULL AND Longitude IS NOT NULL AND SampleDateUTC IS NOT NULL
),
taxa AS (SELECT DISTINCT Species FROM zoo_tow_abundance WHERE Species <> 'No taxa'),
states AS (
    SELECT Latitude, Longitude, SampleDateUTC, Species, bool_or(ZAbund_m3 > 0) AS present,
           bool_or(ZAbund_m3 < 0) AS negative
    FROM zoo_tow_abundance GROUP BY ALL
)
SELECT e.Latitude, e.Longitude, e.SampleDateUTC, t.Species,
       CASE WHEN s.present THEN 'present' WHEN s.negative THEN 'not_counted' ELSE 'absent' END AS state
FROM events e CROSS JOIN taxa t
LEFT JOIN states s ON s.Latitude = e.Latitude AND s.Longitude = e.Longitude AND s.SampleDateUTC = e.SampleDateUTC
                  AND s.Species = t.Species
