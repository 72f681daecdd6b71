-- Tow samples renamed, with the UTC calendar parts and time of day of the sampling instant.
SELECT sample AS Sample,
       trip_code AS BGCcode,
       sampletype AS SAMPLETYPE,
       latitude AS Latitude,
       longitude AS Longitude,
       sampledateutc AS SampleDateUTC,
       CAST(year(sampledateutc AT TIME ZONE 'UTC') AS INTEGER) AS Year,
       CAST(month(sampledateutc AT TIME ZONE 'UTC') AS INTEGER) AS Month,
       CAST(day(sampledateutc AT TIME ZONE 'UTC') AS INTEGER) AS Day,
       strftime(sampledateutc AT TIME ZONE 'UTC', '%H:%M:%S') AS Time_24hr
FROM tow_samples
