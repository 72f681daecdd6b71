-- Raw rows per survey by the first species-level rule they fail (or kept).
-- uses: raw_counts_combined
SELECT survey, reason, count(*) AS n_rows
FROM (
    SELECT survey,
           CASE WHEN Species IS NULL THEN 'null_species'
                WHEN Species = 'spp.' THEN 'exact_spp'
                WHEN survey LIKE '%phyto' AND (regexp_matches(Species, '/') OR regexp_matches(Species, 'cf.')
                     OR regexp_matches(Species, 'complex') OR regexp_matches(Species, 'type')) THEN 'pattern'
                WHEN survey LIKE '%zoo' AND (regexp_matches(Species, 'cf.') OR regexp_matches(Species, 'grp'))
                     THEN 'pattern'
                ELSE 'kept' END AS reason
    FROM raw_counts_combined
)
GROUP BY survey, reason
