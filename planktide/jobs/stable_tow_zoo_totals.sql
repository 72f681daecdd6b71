-- Stable-branch tow zooplankton totals per event, group and binomial, before sentinels and maxima.
-- uses: tow_sample_calendar
WITH obs AS (
    SELECT NULLIF(TRIM(sample), '') AS k, NULLIF(TRIM(taxon_name), '') AS name,
           NULLIF(TRIM(taxon_group), '') AS grp, NULLIF(TRIM(genus), '') AS genus,
           NULLIF(TRIM(species), '') AS species, zoop_abundance_m3 AS v
    FROM tow_zoo_counts
),
log AS (
    SELECT NULLIF(TRIM(taxon_name), '') AS name, startdate AS sd, NULLIF(TRIM(parent_name), '') AS parent
    FROM taxon_changelog WHERE survey = 'tow_zoo'
),
changed AS (SELECT DISTINCT name FROM log WHERE name <> parent),
kept AS (
    SELECT k, name, grp AS grp, species, v,
           COALESCE(split_part(genus, ' ', 1), 'NA') || ' ' || COALESCE(split_part(species, ' ', 1), 'NA') AS binomial,
           name IN (SELECT name FROM changed) IS TRUE AS is_tracked
    FROM obs
    WHERE grp IN ('Copepod', 'Ciliophora', 'Cladoceran') OR COALESCE(regexp_matches(name, 'Dolio'), FALSE)
),
stable AS (
    SELECT * FROM kept
    WHERE NOT is_tracked AND species IS NOT NULL AND species <> 'spp.'
      AND NOT regexp_matches(species, 'cf.|grp')
),
tracked AS (
    SELECT * FROM kept
    WHERE is_tracked AND species IS NOT NULL AND species <> 'spp.'
      AND NOT regexp_matches(species, 'cf.|grp')
),
samples AS (SELECT * FROM tow_sample_calendar WHERE SAMPLETYPE LIKE '%Z%'),
stable_events AS (
    SELECT Latitude, Longitude, SampleDateUTC, grp, binomial, sum(v) AS v
    FROM (
        SELECT s.Latitude, s.Longitude, s.SampleDateUTC, t.grp, t.binomial, t.v
        FROM (SELECT k, grp, binomial, COALESCE(sum(v), 0) AS v FROM stable GROUP BY k, grp, binomial) t
        LEFT JOIN samples s ON s.Sample IS NOT DISTINCT FROM t.k
    )
    WHERE grp IS NOT NULL
    GROUP BY Latitude, Longitude, SampleDateUTC, grp, binomial
),
tracked_totals AS (
    SELECT t.k, l.sd, t.grp, t.binomial, COALESCE(sum(t.v), 0) AS v
    FROM tracked t LEFT JOIN log l ON l.name = t.name
    GROUP BY t.k, l.sd, t.grp, t.binomial
),
firsts AS (
    SELECT binomial, sd, grp
    FROM (SELECT *, row_number() OVER (PARTITION BY binomial ORDER BY k NULLS LAST, sd NULLS LAST, grp NULLS LAST) AS rn FROM tracked_totals)
    WHERE rn = 1
),
tracked_events AS (
    SELECT Latitude, Longitude, SampleDateUTC, grp, binomial, sum(v) AS v
    FROM (
        SELECT s.Latitude, s.Longitude, s.SampleDateUTC, t.grp, t.binomial, t.v
        FROM samples s JOIN tracked_totals t ON s.Sample IS NOT DISTINCT FROM t.k
        UNION ALL
        SELECT s.Latitude, s.Longitude, s.SampleDateUTC, f.grp, f.binomial, -999.0
        FROM samples s JOIN firsts f ON (s.SampleDateUTC AT TIME ZONE 'UTC') < CAST(f.sd AS TIMESTAMP)
        WHERE NOT EXISTS (SELECT 1 FROM tracked_totals t
                          WHERE t.k IS NOT DISTINCT FROM s.Sample AND t.binomial = f.binomial)
    )
    GROUP BY Latitude, Longitude, SampleDateUTC, grp, binomial
),
best AS (
    SELECT Latitude, Longitude, SampleDateUTC, grp, binomial, max(v) AS v
    FROM (SELECT * FROM stable_events UNION ALL SELECT * FROM tracked_events)
    GROUP BY Latitude, Longitude, SampleDateUTC, grp, binomial
)
SELECT Latitude, Longitude, SampleDateUTC, grp AS TaxonGroup, binomial AS Species, v AS ZAbund_m3
FROM stable_events
