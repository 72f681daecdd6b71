-- Each survey's sample-by-taxon matrix as one map per survey and sampling event: the maximum
-- value per taxon, null where that maximum is negative (not counted); 'No taxa' is no column.
-- uses: phyto_all_surveys
WITH cells AS (
    SELECT ProjectNumber, Latitude, Longitude, SampleDateUTC, TaxonName AS taxon,
           CASE WHEN max(Cells_L) >= 0 THEN max(Cells_L) END AS v
    FROM phyto_all_surveys
    WHERE TaxonName IS NOT NULL AND TaxonName <> 'No taxa'
    GROUP BY ALL
),
maps AS (
    SELECT ProjectNumber, Latitude, Longitude, SampleDateUTC, map_from_entries(list((taxon, v))) AS cells
    FROM cells GROUP BY ALL
)
SELECT k.ProjectNumber, k.Latitude, k.Longitude, k.SampleDateUTC, COALESCE(m.cells, MAP {}) AS cells
FROM (SELECT DISTINCT ProjectNumber, Latitude, Longitude, SampleDateUTC FROM phyto_all_surveys) k
LEFT JOIN maps m
  ON k.ProjectNumber IS NOT DISTINCT FROM m.ProjectNumber AND k.Latitude IS NOT DISTINCT FROM m.Latitude
 AND k.Longitude IS NOT DISTINCT FROM m.Longitude AND k.SampleDateUTC IS NOT DISTINCT FROM m.SampleDateUTC
