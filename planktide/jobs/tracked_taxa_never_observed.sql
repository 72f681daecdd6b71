-- Changed log names of a survey that no trimmed raw name of that survey's counts equals.
-- uses: raw_counts_combined, changed_taxa
SELECT c.survey, c.TaxonName AS taxon_name, count(*) AS n_log_rows
FROM changed_taxa c
WHERE NOT EXISTS (SELECT 1 FROM raw_counts_combined r WHERE r.survey = c.survey AND r.TaxonName = c.TaxonName)
GROUP BY c.survey, c.TaxonName
