-- Taxa counted by two or more surveys of their kingdom, with the sorted survey codes.
-- uses: phyto_all_surveys, zoo_all_surveys
WITH long AS (
    SELECT 'phyto' AS kingdom, ProjectNumber, Latitude, Longitude, SampleDateUTC, TaxonName AS taxon, Cells_L AS value
    FROM phyto_all_surveys
    UNION ALL
    SELECT 'zoo', ProjectNumber, Latitude, Longitude, SampleDateUTC, Species, ZAbund_m3
    FROM zoo_all_surveys
)
SELECT kingdom, taxon, CAST(len(projects) AS INTEGER) AS n_projects, projects
FROM (SELECT kingdom, taxon, list_sort(list_distinct(list(ProjectNumber))) AS projects
      FROM long WHERE value > 0 AND taxon IS NOT NULL AND taxon <> 'No taxa' GROUP BY ALL)
WHERE len(projects) >= 2
