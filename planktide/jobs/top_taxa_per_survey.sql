-- The ten taxa with the highest counted total per survey, ranked, ties by name.
-- uses: phyto_all_surveys, zoo_all_surveys
WITH long AS (
    SELECT 'phyto' AS kingdom, ProjectNumber, Latitude, Longitude, SampleDateUTC, TaxonName AS taxon, Cells_L AS value
    FROM phyto_all_surveys
    UNION ALL
    SELECT 'zoo', ProjectNumber, Latitude, Longitude, SampleDateUTC, Species, ZAbund_m3
    FROM zoo_all_surveys
)
SELECT kingdom, ProjectNumber, CAST(rnk AS INTEGER) AS rank, taxon, total
FROM (
    SELECT *, row_number() OVER (PARTITION BY kingdom, ProjectNumber ORDER BY total DESC, taxon) AS rnk
    FROM (SELECT kingdom, ProjectNumber, taxon, sum(value) AS total
          FROM long WHERE value > 0 AND taxon IS NOT NULL AND taxon <> 'No taxa' GROUP BY ALL)
)
WHERE rnk <= 10
