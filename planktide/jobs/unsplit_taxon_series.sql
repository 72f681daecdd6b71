-- Counts per survey event and root taxon, from rows attached to samples one by one.
-- uses: station_samples_phyto, station_samples_zoo, tow_sample_calendar, raw_counts_combined, taxon_parent_chain
WITH samples AS (
  SELECT 'station_phyto' AS survey, BGCcode AS k, Latitude, Longitude, SampleDateUTC FROM station_samples_phyto
  UNION SELECT 'station_zoo', BGCcode, Latitude, Longitude, SampleDateUTC FROM station_samples_zoo
  UNION SELECT 'tow_phyto', Sample, Latitude, Longitude, SampleDateUTC FROM tow_sample_calendar WHERE SAMPLETYPE LIKE '%P%'
  UNION SELECT 'tow_zoo', Sample, Latitude, Longitude, SampleDateUTC FROM tow_sample_calendar WHERE SAMPLETYPE LIKE '%Z%')
SELECT s.survey, s.Latitude, s.Longitude, s.SampleDateUTC, coalesce(p.root_name, c.TaxonName) AS taxon,
       coalesce(sum(c.abundance), 0) AS abundance, count(DISTINCT c.TaxonName) AS n_names
FROM samples s JOIN raw_counts_combined c ON c.survey = s.survey AND c.sample_key = s.k
LEFT JOIN taxon_parent_chain p ON p.survey = c.survey AND p.taxon_name = c.TaxonName
WHERE c.TaxonName IS NOT NULL AND s.Latitude IS NOT NULL AND s.Longitude IS NOT NULL AND s.SampleDateUTC IS NOT NULL
GROUP BY ALL
