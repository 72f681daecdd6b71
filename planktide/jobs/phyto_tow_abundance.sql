-- Tow phytoplankton abundance per litre per event and binomial, with sentinels and 'No taxa' markers.
-- uses: tow_sample_calendar
WITH obs AS (
    SELECT NULLIF(TRIM(sample), '') AS k, NULLIF(TRIM(taxon_name), '') AS name,
           NULLIF(TRIM(taxon_group), '') AS grp, NULLIF(TRIM(genus), '') AS genus,
           NULLIF(TRIM(species), '') AS species, phyto_abundance_m3 AS v
    FROM tow_phyto_counts
),
log AS (
    SELECT NULLIF(TRIM(taxon_name), '') AS name, startdate AS sd, NULLIF(TRIM(parent_name), '') AS parent
    FROM taxon_changelog WHERE survey = 'tow_phyto'
),
changed AS (SELECT DISTINCT name FROM log WHERE name <> parent),
kept AS (
    SELECT k, name, grp AS grp, species, v,
           COALESCE(split_part(genus, ' ', 1), 'NA') || ' ' || COALESCE(split_part(species, ' ', 1), 'NA') AS binomial,
           name IN (SELECT name FROM changed) IS TRUE AS is_tracked
    FROM obs
    WHERE grp IS NULL OR grp NOT IN ('Ciliate', 'Other')
),
stable AS (
    SELECT * FROM kept
    WHERE NOT is_tracked AND species IS NOT NULL AND species <> 'spp.'
      AND NOT regexp_matches(species, '/|cf.|complex|type')
),
tracked AS (
    SELECT * FROM kept
    WHERE is_tracked AND species IS NOT NULL AND species <> 'spp.'
      AND NOT regexp_matches(species, '/|cf.|complex|type')
),
samples AS (SELECT * FROM tow_sample_calendar WHERE SAMPLETYPE LIKE '%P%'),
stable_events AS (
    SELECT BGCcode, Latitude, Longitude, SampleDateUTC, Year, Month, Day, Time_24hr, binomial, sum(v) AS v
    FROM (
        SELECT s.BGCcode, s.Latitude, s.Longitude, s.SampleDateUTC, s.Year, s.Month, s.Day, s.Time_24hr, t.binomial, t.v
        FROM (SELECT k, binomial, COALESCE(sum(v), 0) AS v FROM stable GROUP BY k, binomial) t
        LEFT JOIN samples s ON s.Sample IS NOT DISTINCT FROM t.k
    )
    GROUP BY BGCcode, Latitude, Longitude, SampleDateUTC, Year, Month, Day, Time_24hr, binomial
),
tracked_totals AS (
    SELECT t.k, l.sd, t.binomial, COALESCE(sum(t.v), 0) AS v
    FROM tracked t LEFT JOIN log l ON l.name = t.binomial
    GROUP BY t.k, l.sd, t.binomial
),
firsts AS (
    SELECT binomial, sd
    FROM (SELECT *, row_number() OVER (PARTITION BY binomial ORDER BY k NULLS LAST, sd NULLS LAST) AS rn FROM tracked_totals)
    WHERE rn = 1
),
tracked_events AS (
    SELECT BGCcode, Latitude, Longitude, SampleDateUTC, Year, Month, Day, Time_24hr, binomial, sum(v) AS v
    FROM (
        SELECT s.BGCcode, s.Latitude, s.Longitude, s.SampleDateUTC, s.Year, s.Month, s.Day, s.Time_24hr, t.binomial, t.v
        FROM samples s JOIN tracked_totals t ON s.Sample IS NOT DISTINCT FROM t.k
        UNION ALL
        SELECT s.BGCcode, s.Latitude, s.Longitude, s.SampleDateUTC, s.Year, s.Month, s.Day, s.Time_24hr, f.binomial, -999.0
        FROM samples s JOIN firsts f ON (s.SampleDateUTC AT TIME ZONE 'UTC') < CAST(f.sd AS TIMESTAMP)
        WHERE NOT EXISTS (SELECT 1 FROM tracked_totals t
                          WHERE t.k IS NOT DISTINCT FROM s.Sample AND t.binomial = f.binomial)
    )
    GROUP BY BGCcode, Latitude, Longitude, SampleDateUTC, Year, Month, Day, Time_24hr, binomial
),
best AS (
    SELECT BGCcode, Latitude, Longitude, SampleDateUTC, Year, Month, Day, Time_24hr, binomial, max(v) AS v
    FROM (SELECT * FROM stable_events UNION ALL SELECT * FROM tracked_events)
    GROUP BY BGCcode, Latitude, Longitude, SampleDateUTC, Year, Month, Day, Time_24hr, binomial
)
SELECT Latitude, Longitude, SampleDateUTC, binomial AS TaxonName, CASE WHEN v = -999 THEN v ELSE v / 1000 END AS Cells_L, 597 AS ProjectNumber
FROM best
UNION ALL
SELECT s.Latitude, s.Longitude, s.SampleDateUTC, 'No taxa', NULL, 597
FROM samples s WHERE NOT EXISTS (SELECT 1 FROM obs o WHERE o.k IS NOT DISTINCT FROM s.Sample)
UNION ALL
SELECT s.Latitude, s.Longitude, s.SampleDateUTC, 'No taxa', o.v, 597
FROM samples s JOIN obs o ON o.k IS NOT DISTINCT FROM s.Sample
WHERE o.name IS NULL
