-- Tow events given a 'No taxa' marker, decided on raw count rows before any filter.
-- uses: tow_sample_calendar
SELECT 'phyto' AS kingdom, s.Latitude, s.Longitude, s.SampleDateUTC, CAST(NULL AS DOUBLE) AS abundance
FROM tow_sample_calendar s
WHERE s.SAMPLETYPE LIKE '%P%' AND NOT EXISTS (SELECT 1 FROM tow_phyto_counts c WHERE c.sample = s.Sample)
UNION ALL
SELECT 'phyto', s.Latitude, s.Longitude, s.SampleDateUTC, c.phyto_abundance_m3
FROM tow_sample_calendar s JOIN tow_phyto_counts c ON c.sample = s.Sample
WHERE s.SAMPLETYPE LIKE '%P%' AND NULLIF(TRIM(c.taxon_name), '') IS NULL
UNION ALL
SELECT DISTINCT 'zoo', s.Latitude, s.Longitude, s.SampleDateUTC, CAST(NULL AS DOUBLE)
FROM tow_sample_calendar s
WHERE s.SAMPLETYPE LIKE '%Z%'
  AND (NOT EXISTS (SELECT 1 FROM tow_zoo_counts c WHERE c.sample = s.Sample)
       OR EXISTS (SELECT 1 FROM tow_zoo_counts c WHERE c.sample = s.Sample AND NULLIF(TRIM(c.taxon_group), '') IS NULL))
