-- Per survey and UTC year: taxa counted for the first time, and distinct taxa counted up to that year.
-- uses: phyto_all_surveys, zoo_all_surveys
WITH long AS (
    SELECT 'phyto' AS kingdom, ProjectNumber, Latitude, Longitude, SampleDateUTC, TaxonName AS taxon, Cells_L AS value
    FROM phyto_all_surveys
    UNION ALL
    SELECT 'zoo', ProjectNumber, Latitude, Longitude, SampleDateUTC, Species, ZAbund_m3
    FROM zoo_all_surveys
),
counted AS (
    SELECT kingdom, ProjectNumber, taxon, CAST(year(SampleDateUTC AT TIME ZONE 'UTC') AS INTEGER) AS year
    FROM long WHERE value > 0 AND SampleDateUTC IS NOT NULL
)
SELECT y.kingdom, y.ProjectNumber, y.year,
       (SELECT count(*) FROM (SELECT taxon FROM counted c
                              WHERE c.kingdom = y.kingdom AND c.ProjectNumber IS NOT DISTINCT FROM y.ProjectNumber
                                AND c.taxon IS NOT NULL AND c.taxon <> 'No taxa'
                              GROUP BY taxon HAVING min(c.year) = y.year)) AS n_new_taxa,
       (SELECT count(DISTINCT taxon) FROM counted c
        WHERE c.kingdom = y.kingdom AND c.ProjectNumber IS NOT DISTINCT FROM y.ProjectNumber
          AND c.taxon IS NOT NULL AND c.taxon <> 'No taxa' AND c.year <= y.year) AS n_taxa_to_date
FROM (SELECT DISTINCT kingdom, ProjectNumber, year FROM counted) y
