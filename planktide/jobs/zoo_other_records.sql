-- Zooplankton records of other surveys: excluded names dropped, copepod orders merged, notes removed.
SELECT latitude AS Latitude, longitude AS Longitude, sample_time_utc AS SampleDateUTC,
       CASE WHEN functional_group IN ('Calanoid', 'Cyclopoid', 'Poecilostomatoida', 'Harpacticoid')
            THEN 'Copepod' ELSE functional_group END AS TaxonGroup,
       regexp_replace(name, '\s*\([^)]+\)', '', 'g') AS Species,
       abundance_m3 AS ZAbund_m3, projectnumber AS ProjectNumber
FROM (SELECT *, NULLIF(TRIM(taxon_name), '') AS name FROM zoo_flat)
WHERE name IS NULL OR NOT regexp_matches(name, 'invalid|complex')
