-- Change-log rows whose trimmed name and trimmed parent are both present and differ.
SELECT survey, NULLIF(TRIM(taxon_name), '') AS TaxonName, startdate AS StartDate,
       NULLIF(TRIM(parent_name), '') AS ParentName
FROM taxon_changelog
WHERE NULLIF(TRIM(taxon_name), '') <> NULLIF(TRIM(parent_name), '')
