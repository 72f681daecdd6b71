-- All four phytoplankton sources stacked by column name, duplicates kept.
-- uses: phyto_other_records, phyto_daily_records, phyto_tow_abundance, phyto_station_abundance
SELECT * FROM phyto_other_records
UNION ALL BY NAME SELECT * FROM phyto_daily_records
UNION ALL BY NAME SELECT * FROM phyto_tow_abundance
UNION ALL BY NAME SELECT * FROM phyto_station_abundance
