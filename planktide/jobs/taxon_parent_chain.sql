-- Each logged name of a survey followed up its parent links to the coarsest name the log reaches.
WITH RECURSIVE parents AS (
    SELECT survey, NULLIF(TRIM(taxon_name), '') AS name, min(NULLIF(TRIM(parent_name), '')) AS parent
    FROM taxon_changelog
    WHERE NULLIF(TRIM(taxon_name), '') IS NOT NULL
    GROUP BY ALL
),
walk(survey, taxon_name, cur, depth, path, outcome, root_name) AS (
    SELECT survey, name, name, 0, [name], NULL::VARCHAR, NULL::VARCHAR FROM parents
    UNION ALL
    SELECT w.survey, w.taxon_name, p.parent,
           CASE WHEN p.parent IS NULL OR p.parent = w.cur THEN w.depth ELSE w.depth + 1 END,
           list_append(w.path, p.parent),
           CASE WHEN p.parent IS NULL OR p.parent = w.cur THEN 'root'
                WHEN NOT EXISTS (SELECT 1 FROM parents q WHERE q.survey = w.survey AND q.name = p.parent) THEN 'root'
                WHEN list_contains(w.path, p.parent) THEN 'cyclic' END,
           CASE WHEN p.parent IS NULL OR p.parent = w.cur THEN w.cur
                WHEN NOT EXISTS (SELECT 1 FROM parents q WHERE q.survey = w.survey AND q.name = p.parent)
                     THEN p.parent END
    FROM walk w JOIN parents p ON p.survey = w.survey AND p.name = w.cur
    WHERE w.outcome IS NULL
)
SELECT survey, taxon_name, root_name, CAST(depth AS INTEGER) AS depth, outcome = 'cyclic' AS cyclic
FROM walk
WHERE outcome IS NOT NULL
