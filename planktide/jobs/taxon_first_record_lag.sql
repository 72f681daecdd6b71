-- Per survey and tracked taxon, the days from its start date to the first sample that counted it.
-- uses: changed_taxa
WITH seen AS (
    SELECT 'station_phyto' AS survey, trim(taxon_name) AS taxon_name, CAST(sampledatelocal AS DATE) AS day
    FROM station_phyto_counts JOIN station_trips USING (trip_code) WHERE cell_l > 0
    UNION ALL
    SELECT 'station_zoo', trim(taxon_name), CAST(sampledatelocal AS DATE)
    FROM station_zoo_counts JOIN station_trips USING (trip_code) WHERE zoop_abundance_m3 > 0
    UNION ALL
    SELECT 'tow_phyto', trim(taxon_name), CAST(make_timestamp(epoch_us(sampledateutc)) AS DATE)
    FROM tow_phyto_counts JOIN tow_samples USING (sample) WHERE phyto_abundance_m3 > 0
    UNION ALL
    SELECT 'tow_zoo', trim(taxon_name), CAST(make_timestamp(epoch_us(sampledateutc)) AS DATE)
    FROM tow_zoo_counts JOIN tow_samples USING (sample) WHERE zoop_abundance_m3 > 0
),
starts AS (SELECT survey, TaxonName AS taxon_name, min(StartDate) AS start_date FROM changed_taxa GROUP BY ALL),
firsts AS (SELECT survey, taxon_name, min(day) AS first_date FROM seen GROUP BY ALL)
SELECT survey, taxon_name, start_date, first_date, CAST(first_date - start_date AS INTEGER) AS lag_days
FROM starts LEFT JOIN firsts USING (survey, taxon_name)
