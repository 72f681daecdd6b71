-- Per survey and sampling event of the station and tow surveys: taxon rows, those not yet counted, and their share.
-- uses: phyto_all_surveys, zoo_all_surveys
WITH long AS (
    SELECT 'phyto' AS kingdom, ProjectNumber, Latitude, Longitude, SampleDateUTC, TaxonName AS taxon, Cells_L AS value
    FROM phyto_all_surveys
    UNION ALL
    SELECT 'zoo', ProjectNumber, Latitude, Longitude, SampleDateUTC, Species, ZAbund_m3
    FROM zoo_all_surveys
)
SELECT kingdom, ProjectNumber, Latitude, Longitude, SampleDateUTC, count(*) AS n_rows,
       count(*) FILTER (WHERE value < 0) AS n_not_counted,
       count(*) FILTER (WHERE value < 0) / count(*) AS share
FROM long
WHERE ProjectNumber IN (597, 599) AND taxon IS NOT NULL AND taxon <> 'No taxa'
GROUP BY ALL
