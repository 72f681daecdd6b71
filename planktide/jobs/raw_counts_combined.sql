-- All raw count rows of the four count tables, tagged by survey, taxon text trimmed.
SELECT 'station_phyto' AS survey, trip_code AS sample_key,
       NULLIF(TRIM(taxon_name), '') AS TaxonName, NULLIF(TRIM(taxon_group), '') AS TaxonGroup,
       NULLIF(TRIM(genus), '') AS Genus, NULLIF(TRIM(species), '') AS Species, cell_l AS abundance
FROM station_phyto_counts
UNION ALL
SELECT 'tow_phyto', sample, NULLIF(TRIM(taxon_name), ''), NULLIF(TRIM(taxon_group), ''),
       NULLIF(TRIM(genus), ''), NULLIF(TRIM(species), ''), phyto_abundance_m3
FROM tow_phyto_counts
UNION ALL
SELECT 'station_zoo', trip_code, NULLIF(TRIM(taxon_name), ''), NULLIF(TRIM(taxon_group), ''),
       NULLIF(TRIM(genus), ''), NULLIF(TRIM(species), ''), zoop_abundance_m3
FROM station_zoo_counts
UNION ALL
SELECT 'tow_zoo', sample, NULLIF(TRIM(taxon_name), ''), NULLIF(TRIM(taxon_group), ''),
       NULLIF(TRIM(genus), ''), NULLIF(TRIM(species), ''), zoop_abundance_m3
FROM tow_zoo_counts
