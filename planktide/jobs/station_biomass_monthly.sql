-- Mean biomass per station and local month over the distinct trip rows.
SELECT stationcode, CAST(year(sampledatelocal) AS INTEGER) AS year, CAST(month(sampledatelocal) AS INTEGER) AS month,
       count(*) AS n_trips, avg(biomass_mgm3) AS mean_biomass
FROM (SELECT DISTINCT * FROM station_trips)
WHERE sampledatelocal IS NOT NULL AND biomass_mgm3 IS NOT NULL
GROUP BY stationcode, year(sampledatelocal), month(sampledatelocal)
