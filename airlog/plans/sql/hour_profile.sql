-- hour_profile: DuckDB statement of the query's result over the stored tables.
SELECT Network, CAST(floor(CASE WHEN regexp_full_match(trim(AirTime, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '([01]?[0-9]|2[0-3]):([0-5]?[0-9])(:([0-5]?[0-9]))?') THEN CAST(regexp_extract(trim(AirTime, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '^([01]?[0-9]|2[0-3]):([0-5]?[0-9])(:([0-5]?[0-9]))?$', 1) AS BIGINT) * 3600 + CAST(regexp_extract(trim(AirTime, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '^([01]?[0-9]|2[0-3]):([0-5]?[0-9])(:([0-5]?[0-9]))?$', 2) AS BIGINT) * 60 + coalesce(TRY_CAST(nullif(regexp_extract(trim(AirTime, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '^([01]?[0-9]|2[0-3]):([0-5]?[0-9])(:([0-5]?[0-9]))?$', 4), '') AS BIGINT), 0) WHEN regexp_full_match(trim(AirTime, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '(0?[1-9]|1[0-2]):([0-5]?[0-9]):([0-5]?[0-9])\s+([AaPp])[Mm]') THEN (CAST(regexp_extract(trim(AirTime, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '^(0?[1-9]|1[0-2]):([0-5]?[0-9]):([0-5]?[0-9])\s+([AaPp])[Mm]$', 1) AS BIGINT) % 12 + CASE WHEN upper(regexp_extract(trim(AirTime, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '^(0?[1-9]|1[0-2]):([0-5]?[0-9]):([0-5]?[0-9])\s+([AaPp])[Mm]$', 4)) = 'P' THEN 12 ELSE 0 END) * 3600 + CAST(regexp_extract(trim(AirTime, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '^(0?[1-9]|1[0-2]):([0-5]?[0-9]):([0-5]?[0-9])\s+([AaPp])[Mm]$', 2) AS BIGINT) * 60 + CAST(regexp_extract(trim(AirTime, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '^(0?[1-9]|1[0-2]):([0-5]?[0-9]):([0-5]?[0-9])\s+([AaPp])[Mm]$', 3) AS BIGINT) END / 3600) AS BIGINT) AS hour, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(DISTINCT (Station, AirDate, AirTime, Product)) AS BIGINT) AS spots
FROM unified GROUP BY ALL
