-- Least-squares line of the yearly mean log10 abundance on the year, per survey and taxon.
-- uses: phyto_all_surveys, zoo_all_surveys
WITH long AS (
    SELECT 'phyto' AS kingdom, ProjectNumber, Latitude, Longitude, SampleDateUTC, TaxonName AS taxon, Cells_L AS value
    FROM phyto_all_surveys
    UNION ALL
    SELECT 'zoo', ProjectNumber, Latitude, Longitude, SampleDateUTC, Species, ZAbund_m3
    FROM zoo_all_surveys
),
yearly AS (
    SELECT kingdom, ProjectNumber, taxon, year(SampleDateUTC AT TIME ZONE 'UTC') AS year, avg(log10(value)) AS y
    FROM long WHERE value > 0 AND SampleDateUTC IS NOT NULL GROUP BY ALL
)
SELECT kingdom, ProjectNumber, taxon, count(*) AS n_years,
       regr_slope(y, CAST(year AS DOUBLE)) AS slope, regr_intercept(y, CAST(year AS DOUBLE)) AS intercept
FROM yearly GROUP BY ALL
HAVING count(*) >= 3
