-- Per survey: log rows, tracked and stable names, and rows missing a parent or a name.
WITH log AS (
    SELECT survey, NULLIF(TRIM(taxon_name), '') AS name, NULLIF(TRIM(parent_name), '') AS parent
    FROM taxon_changelog
),
tracked AS (
    SELECT DISTINCT survey, name FROM log WHERE parent IS NOT NULL AND parent <> name
)
SELECT l.survey,
       count(*) AS n_rows,
       (SELECT count(*) FROM tracked t WHERE t.survey = l.survey) AS n_tracked,
       count(DISTINCT l.name) FILTER (WHERE l.name IS NOT NULL AND NOT EXISTS (
           SELECT 1 FROM tracked t WHERE t.survey = l.survey AND t.name = l.name)) AS n_stable,
       count(*) FILTER (WHERE l.parent IS NULL) AS n_null_parent,
       count(*) FILTER (WHERE l.name IS NULL) AS n_null_name
FROM log l
GROUP BY l.survey
