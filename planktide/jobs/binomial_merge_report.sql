-- Distinct raw names and rows behind each binomial, per survey.
-- uses: raw_counts_combined
SELECT survey,
       COALESCE(split_part(Genus, ' ', 1), 'NA') || ' ' || COALESCE(split_part(Species, ' ', 1), 'NA') AS binomial,
       count(DISTINCT TaxonName) AS n_names, count(*) AS n_rows
FROM raw_counts_combined
GROUP BY ALL
