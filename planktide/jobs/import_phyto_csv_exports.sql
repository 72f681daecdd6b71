-- Records of delivered CSV files with as many fields as their header, typed.
WITH records AS (
  SELECT file_name, list_filter(list_transform(regexp_extract_all(content, '((?:"[^"]*"|[^"\n])*)(?:\n|\z)', 1), lambda r: regexp_replace(r, '\r\z', '')), lambda r: r <> '') AS r
  FROM phyto_csv_exports),
fields AS (
  SELECT file_name, list_transform(regexp_extract_all(',' || r[1], ',((?:"[^"]*"|[^",])*)', 1), lambda f: upper(trim(replace(f, '"', '')))) AS head,
         regexp_extract_all(',' || unnest(r[2:]), ',((?:"[^"]*"|[^",])*)', 1) AS f
  FROM records),
plain AS (
  SELECT file_name, head, list_transform(f, lambda x: nullif(trim(CASE WHEN x LIKE '"%' THEN replace(x[2:-2], '""', '"') ELSE x END), '')) AS f
  FROM fields WHERE len(f) = len(head))
SELECT file_name, TRY_CAST(f[list_position(head, 'LATITUDE')] AS DOUBLE) AS Latitude, TRY_CAST(f[list_position(head, 'LONGITUDE')] AS DOUBLE) AS Longitude,
       TRY_CAST(f[list_position(head, 'SAMPLE_TIME_UTC')] AS TIMESTAMP) AS SampleDateUTC, f[list_position(head, 'TAXON_NAME')] AS TaxonName,
       TRY_CAST(f[list_position(head, 'CELLS_L')] AS DOUBLE) AS Cells_L, TRY_CAST(f[list_position(head, 'PROJECT_ID')] AS INT) AS ProjectNumber
FROM plain
