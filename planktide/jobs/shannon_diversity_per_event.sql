-- Richness, Shannon diversity and total of the counted taxa at each sampling event of each survey.
-- uses: phyto_all_surveys, zoo_all_surveys
WITH long AS (
    SELECT 'phyto' AS kingdom, ProjectNumber, Latitude, Longitude, SampleDateUTC, TaxonName AS taxon, Cells_L AS value
    FROM phyto_all_surveys
    UNION ALL
    SELECT 'zoo', ProjectNumber, Latitude, Longitude, SampleDateUTC, Species, ZAbund_m3
    FROM zoo_all_surveys
),
per_taxon AS (
    SELECT kingdom, ProjectNumber, Latitude, Longitude, SampleDateUTC, taxon, sum(value) AS v
    FROM long WHERE value > 0 AND SampleDateUTC IS NOT NULL GROUP BY ALL
)
SELECT kingdom, ProjectNumber, Latitude, Longitude, SampleDateUTC, count(*) AS richness,
       -sum((v / t) * ln(v / t)) AS shannon, max(t) AS total
FROM (SELECT *, sum(v) OVER (PARTITION BY kingdom, ProjectNumber, Latitude, Longitude, SampleDateUTC) AS t
      FROM per_taxon)
GROUP BY kingdom, ProjectNumber, Latitude, Longitude, SampleDateUTC
