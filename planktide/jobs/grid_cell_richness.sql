-- Distinct sampling events and distinct counted taxa per survey and whole-degree cell.
-- uses: phyto_all_surveys, zoo_all_surveys
WITH long AS (
    SELECT 'phyto' AS kingdom, ProjectNumber, Latitude, Longitude, SampleDateUTC, TaxonName AS taxon, Cells_L AS value
    FROM phyto_all_surveys
    UNION ALL
    SELECT 'zoo', ProjectNumber, Latitude, Longitude, SampleDateUTC, Species, ZAbund_m3
    FROM zoo_all_surveys
)
SELECT kingdom, ProjectNumber, CAST(floor(Latitude) AS INTEGER) AS lat_cell, CAST(floor(Longitude) AS INTEGER) AS lon_cell,
       count(DISTINCT (Latitude, Longitude, SampleDateUTC)) AS n_events,
       count(DISTINCT taxon) FILTER (WHERE value > 0 AND taxon <> 'No taxa') AS n_taxa
FROM long
WHERE Latitude IS NOT NULL AND Longitude IS NOT NULL
GROUP BY ALL
