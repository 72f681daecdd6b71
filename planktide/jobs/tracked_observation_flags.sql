-- Every raw count row, flagged when its trimmed name is a changed (tracked) name of its survey.
-- uses: raw_counts_combined
SELECT r.*, COALESCE(r.TaxonName IN (
           SELECT NULLIF(TRIM(l.taxon_name), '') FROM taxon_changelog l
           WHERE l.survey = r.survey
             AND NULLIF(TRIM(l.taxon_name), '') <> NULLIF(TRIM(l.parent_name), '')), FALSE) AS tracked
FROM raw_counts_combined r
