-- Positions outside every zone box, per source and whole-degree cell and nautical zone.
-- uses: assign_time_zone
SELECT source, CAST(floor(latitude) AS INTEGER) AS lat_cell, CAST(floor(longitude) AS INTEGER) AS lon_cell,
       count(DISTINCT sample_key) AS n_points, tz
FROM assign_time_zone
WHERE NOT in_box
GROUP BY ALL
