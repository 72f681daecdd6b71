-- Station zooplankton raw counts, text trimmed, in the shared column names.
SELECT NULLIF(TRIM(trip_code), '') AS BGCcode, NULLIF(TRIM(taxon_name), '') AS TaxonName,
       NULLIF(TRIM(taxon_group), '') AS TaxonGroup, NULLIF(TRIM(genus), '') AS Genus,
       NULLIF(TRIM(species), '') AS Species, NULLIF(TRIM(copepod), '') AS Copepod,
       zoop_abundance_m3 AS ZAbund_m3
FROM station_zoo_counts
