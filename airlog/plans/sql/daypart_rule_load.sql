-- daypart_rule_load: DuckDB statement of the query's result over the stored tables.
WITH
x AS (SELECT 1)
SELECT rule_no, trim(ntwrk, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)) AS ntwrk, trim(time_zone, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)) AS time_zone, trim(dow, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)) AS dow,
       CASE WHEN regexp_full_match(trim(start_time, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '([01]?[0-9]|2[0-3]):([0-5]?[0-9])(:([0-5]?[0-9]))?') THEN CAST(regexp_extract(trim(start_time, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '^([01]?[0-9]|2[0-3]):([0-5]?[0-9])(:([0-5]?[0-9]))?$', 1) AS BIGINT) * 3600 + CAST(regexp_extract(trim(start_time, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '^([01]?[0-9]|2[0-3]):([0-5]?[0-9])(:([0-5]?[0-9]))?$', 2) AS BIGINT) * 60 + coalesce(TRY_CAST(nullif(regexp_extract(trim(start_time, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '^([01]?[0-9]|2[0-3]):([0-5]?[0-9])(:([0-5]?[0-9]))?$', 4), '') AS BIGINT), 0) WHEN regexp_full_match(trim(start_time, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '(0?[1-9]|1[0-2]):([0-5]?[0-9]):([0-5]?[0-9])\s+([AaPp])[Mm]') THEN (CAST(regexp_extract(trim(start_time, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '^(0?[1-9]|1[0-2]):([0-5]?[0-9]):([0-5]?[0-9])\s+([AaPp])[Mm]$', 1) AS BIGINT) % 12 + CASE WHEN upper(regexp_extract(trim(start_time, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '^(0?[1-9]|1[0-2]):([0-5]?[0-9]):([0-5]?[0-9])\s+([AaPp])[Mm]$', 4)) = 'P' THEN 12 ELSE 0 END) * 3600 + CAST(regexp_extract(trim(start_time, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '^(0?[1-9]|1[0-2]):([0-5]?[0-9]):([0-5]?[0-9])\s+([AaPp])[Mm]$', 2) AS BIGINT) * 60 + CAST(regexp_extract(trim(start_time, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '^(0?[1-9]|1[0-2]):([0-5]?[0-9]):([0-5]?[0-9])\s+([AaPp])[Mm]$', 3) AS BIGINT) END AS start_sec, CASE WHEN regexp_full_match(trim(end_time, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '([01]?[0-9]|2[0-3]):([0-5]?[0-9])(:([0-5]?[0-9]))?') THEN CAST(regexp_extract(trim(end_time, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '^([01]?[0-9]|2[0-3]):([0-5]?[0-9])(:([0-5]?[0-9]))?$', 1) AS BIGINT) * 3600 + CAST(regexp_extract(trim(end_time, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '^([01]?[0-9]|2[0-3]):([0-5]?[0-9])(:([0-5]?[0-9]))?$', 2) AS BIGINT) * 60 + coalesce(TRY_CAST(nullif(regexp_extract(trim(end_time, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '^([01]?[0-9]|2[0-3]):([0-5]?[0-9])(:([0-5]?[0-9]))?$', 4), '') AS BIGINT), 0) WHEN regexp_full_match(trim(end_time, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '(0?[1-9]|1[0-2]):([0-5]?[0-9]):([0-5]?[0-9])\s+([AaPp])[Mm]') THEN (CAST(regexp_extract(trim(end_time, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '^(0?[1-9]|1[0-2]):([0-5]?[0-9]):([0-5]?[0-9])\s+([AaPp])[Mm]$', 1) AS BIGINT) % 12 + CASE WHEN upper(regexp_extract(trim(end_time, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '^(0?[1-9]|1[0-2]):([0-5]?[0-9]):([0-5]?[0-9])\s+([AaPp])[Mm]$', 4)) = 'P' THEN 12 ELSE 0 END) * 3600 + CAST(regexp_extract(trim(end_time, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '^(0?[1-9]|1[0-2]):([0-5]?[0-9]):([0-5]?[0-9])\s+([AaPp])[Mm]$', 2) AS BIGINT) * 60 + CAST(regexp_extract(trim(end_time, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '^(0?[1-9]|1[0-2]):([0-5]?[0-9]):([0-5]?[0-9])\s+([AaPp])[Mm]$', 3) AS BIGINT) END AS end_sec, daypart,
       coalesce(CASE WHEN regexp_full_match(trim(start_time, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '([01]?[0-9]|2[0-3]):([0-5]?[0-9])(:([0-5]?[0-9]))?') THEN CAST(regexp_extract(trim(start_time, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '^([01]?[0-9]|2[0-3]):([0-5]?[0-9])(:([0-5]?[0-9]))?$', 1) AS BIGINT) * 3600 + CAST(regexp_extract(trim(start_time, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '^([01]?[0-9]|2[0-3]):([0-5]?[0-9])(:([0-5]?[0-9]))?$', 2) AS BIGINT) * 60 + coalesce(TRY_CAST(nullif(regexp_extract(trim(start_time, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '^([01]?[0-9]|2[0-3]):([0-5]?[0-9])(:([0-5]?[0-9]))?$', 4), '') AS BIGINT), 0) WHEN regexp_full_match(trim(start_time, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '(0?[1-9]|1[0-2]):([0-5]?[0-9]):([0-5]?[0-9])\s+([AaPp])[Mm]') THEN (CAST(regexp_extract(trim(start_time, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '^(0?[1-9]|1[0-2]):([0-5]?[0-9]):([0-5]?[0-9])\s+([AaPp])[Mm]$', 1) AS BIGINT) % 12 + CASE WHEN upper(regexp_extract(trim(start_time, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '^(0?[1-9]|1[0-2]):([0-5]?[0-9]):([0-5]?[0-9])\s+([AaPp])[Mm]$', 4)) = 'P' THEN 12 ELSE 0 END) * 3600 + CAST(regexp_extract(trim(start_time, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '^(0?[1-9]|1[0-2]):([0-5]?[0-9]):([0-5]?[0-9])\s+([AaPp])[Mm]$', 2) AS BIGINT) * 60 + CAST(regexp_extract(trim(start_time, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '^(0?[1-9]|1[0-2]):([0-5]?[0-9]):([0-5]?[0-9])\s+([AaPp])[Mm]$', 3) AS BIGINT) END <= CASE WHEN regexp_full_match(trim(end_time, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '([01]?[0-9]|2[0-3]):([0-5]?[0-9])(:([0-5]?[0-9]))?') THEN CAST(regexp_extract(trim(end_time, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '^([01]?[0-9]|2[0-3]):([0-5]?[0-9])(:([0-5]?[0-9]))?$', 1) AS BIGINT) * 3600 + CAST(regexp_extract(trim(end_time, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '^([01]?[0-9]|2[0-3]):([0-5]?[0-9])(:([0-5]?[0-9]))?$', 2) AS BIGINT) * 60 + coalesce(TRY_CAST(nullif(regexp_extract(trim(end_time, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '^([01]?[0-9]|2[0-3]):([0-5]?[0-9])(:([0-5]?[0-9]))?$', 4), '') AS BIGINT), 0) WHEN regexp_full_match(trim(end_time, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '(0?[1-9]|1[0-2]):([0-5]?[0-9]):([0-5]?[0-9])\s+([AaPp])[Mm]') THEN (CAST(regexp_extract(trim(end_time, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '^(0?[1-9]|1[0-2]):([0-5]?[0-9]):([0-5]?[0-9])\s+([AaPp])[Mm]$', 1) AS BIGINT) % 12 + CASE WHEN upper(regexp_extract(trim(end_time, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '^(0?[1-9]|1[0-2]):([0-5]?[0-9]):([0-5]?[0-9])\s+([AaPp])[Mm]$', 4)) = 'P' THEN 12 ELSE 0 END) * 3600 + CAST(regexp_extract(trim(end_time, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '^(0?[1-9]|1[0-2]):([0-5]?[0-9]):([0-5]?[0-9])\s+([AaPp])[Mm]$', 2) AS BIGINT) * 60 + CAST(regexp_extract(trim(end_time, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '^(0?[1-9]|1[0-2]):([0-5]?[0-9]):([0-5]?[0-9])\s+([AaPp])[Mm]$', 3) AS BIGINT) END, false) AS usable
FROM daypart_rules
