-- Station trips and tracked binomials given the -999 sentinel (trip clock before the binomial's start date).
-- uses: station_samples_phyto
WITH obs AS (
    SELECT NULLIF(TRIM(trip_code), '') AS k, NULLIF(TRIM(taxon_name), '') AS name,
           NULLIF(TRIM(taxon_group), '') AS grp, NULLIF(TRIM(genus), '') AS genus,
           NULLIF(TRIM(species), '') AS species, cell_l AS v
    FROM station_phyto_counts
),
log AS (
    SELECT NULLIF(TRIM(taxon_name), '') AS name, startdate AS sd, NULLIF(TRIM(parent_name), '') AS parent
    FROM taxon_changelog WHERE survey = 'station_phyto'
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
      AND NOT regexp_matches(species, '/|complex|type')
),
samples AS (SELECT * FROM station_samples_phyto),
stable_events AS (
    SELECT BGCcode, Station, Latitude, Longitude, SampleDateUTC, binomial, sum(v) AS v
    FROM (
        SELECT t.k AS BGCcode, s.Station, s.Latitude, s.Longitude, s.SampleDateUTC, t.binomial, t.v
        FROM (SELECT k, binomial, COALESCE(sum(v), 0) AS v FROM stable GROUP BY k, binomial) t
        LEFT JOIN samples s ON s.BGCcode IS NOT DISTINCT FROM t.k
    )
    GROUP BY BGCcode, Station, Latitude, Longitude, SampleDateUTC, binomial
),
tracked_totals AS (
    SELECT t.k, l.sd, t.binomial, COALESCE(sum(t.v), 0) AS v
    FROM tracked t LEFT JOIN log l ON l.name = t.name
    GROUP BY t.k, l.sd, t.binomial
),
firsts AS (
    SELECT binomial, sd
    FROM (SELECT *, row_number() OVER (PARTITION BY binomial ORDER BY k NULLS LAST, sd NULLS LAST) AS rn FROM tracked_totals)
    WHERE rn = 1
),
tracked_events AS (
    SELECT BGCcode, Station, Latitude, Longitude, SampleDateUTC, binomial, sum(v) AS v
    FROM (
        SELECT s.BGCcode, s.Station, s.Latitude, s.Longitude, s.SampleDateUTC, t.binomial, t.v
        FROM samples s JOIN tracked_totals t ON s.BGCcode IS NOT DISTINCT FROM t.k
        UNION ALL
        SELECT s.BGCcode, s.Station, s.Latitude, s.Longitude, s.SampleDateUTC, f.binomial, -999.0
        FROM samples s JOIN firsts f ON s.SampleDateLocal < CAST(f.sd AS TIMESTAMP)
        WHERE NOT EXISTS (SELECT 1 FROM tracked_totals t
                          WHERE t.k IS NOT DISTINCT FROM s.BGCcode AND t.binomial = f.binomial)
    )
    GROUP BY BGCcode, Station, Latitude, Longitude, SampleDateUTC, binomial
),
best AS (
    SELECT BGCcode, Station, Latitude, Longitude, SampleDateUTC, binomial, max(v) AS v
    FROM (SELECT * FROM stable_events UNION ALL SELECT * FROM tracked_events)
    GROUP BY BGCcode, Station, Latitude, Longitude, SampleDateUTC, binomial
)
SELECT DISTINCT s.BGCcode, f.binomial AS TaxonName, f.sd AS StartDate, s.SampleDateLocal
FROM samples s JOIN firsts f ON s.SampleDateLocal < CAST(f.sd AS TIMESTAMP)
WHERE NOT EXISTS (SELECT 1 FROM tracked_totals t WHERE t.k IS NOT DISTINCT FROM s.BGCcode AND t.binomial = f.binomial)
