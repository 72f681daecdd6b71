-- Station trips with trimmed text (empty text as null) and the shared column names.
SELECT NULLIF(TRIM(trip_code), '') AS BGCcode,
       NULLIF(TRIM(sampletype), '') AS SAMPLETYPE,
       NULLIF(TRIM(projectname), '') AS ProjectName,
       NULLIF(TRIM(stationname), '') AS Station,
       NULLIF(TRIM(stationcode), '') AS StationCode,
       latitude AS Latitude,
       longitude AS Longitude,
       sampledatelocal AS SampleDateLocal,
       biomass_mgm3 AS Biomass_mgm3
FROM station_trips
