-- Totals per sample and trimmed name over all tow phytoplankton count rows (0 when all values are null).
SELECT sample, NULLIF(TRIM(taxon_name), '') AS taxon_name,
       COALESCE(sum(phyto_abundance_m3), 0.0) AS total, count(*) AS n_rows
FROM tow_phyto_counts
GROUP BY sample, NULLIF(TRIM(taxon_name), '')
