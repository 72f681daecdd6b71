-- Log names listed more than once within a survey, with their distinct dates and parents.
SELECT survey, NULLIF(TRIM(taxon_name), '') AS taxon_name, count(*) AS n_rows,
       count(DISTINCT startdate) AS n_start_dates,
       count(DISTINCT NULLIF(TRIM(parent_name), '')) AS n_parents
FROM taxon_changelog
GROUP BY survey, NULLIF(TRIM(taxon_name), '')
HAVING count(*) > 1
