-- daypart_rule_audit: DuckDB statement of the query's result over the stored tables.
WITH
loaded AS (
  SELECT rule_no, trim(ntwrk, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)) AS ntwrk, trim(time_zone, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)) AS tz, trim(dow, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)) AS dow,
         CASE WHEN regexp_full_match(trim(start_time, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '([01]?[0-9]|2[0-3]):([0-5]?[0-9])(:([0-5]?[0-9]))?') THEN CAST(regexp_extract(trim(start_time, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '^([01]?[0-9]|2[0-3]):([0-5]?[0-9])(:([0-5]?[0-9]))?$', 1) AS BIGINT) * 3600 + CAST(regexp_extract(trim(start_time, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '^([01]?[0-9]|2[0-3]):([0-5]?[0-9])(:([0-5]?[0-9]))?$', 2) AS BIGINT) * 60 + coalesce(TRY_CAST(nullif(regexp_extract(trim(start_time, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '^([01]?[0-9]|2[0-3]):([0-5]?[0-9])(:([0-5]?[0-9]))?$', 4), '') AS BIGINT), 0) WHEN regexp_full_match(trim(start_time, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '(0?[1-9]|1[0-2]):([0-5]?[0-9]):([0-5]?[0-9])\s+([AaPp])[Mm]') THEN (CAST(regexp_extract(trim(start_time, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '^(0?[1-9]|1[0-2]):([0-5]?[0-9]):([0-5]?[0-9])\s+([AaPp])[Mm]$', 1) AS BIGINT) % 12 + CASE WHEN upper(regexp_extract(trim(start_time, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '^(0?[1-9]|1[0-2]):([0-5]?[0-9]):([0-5]?[0-9])\s+([AaPp])[Mm]$', 4)) = 'P' THEN 12 ELSE 0 END) * 3600 + CAST(regexp_extract(trim(start_time, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '^(0?[1-9]|1[0-2]):([0-5]?[0-9]):([0-5]?[0-9])\s+([AaPp])[Mm]$', 2) AS BIGINT) * 60 + CAST(regexp_extract(trim(start_time, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '^(0?[1-9]|1[0-2]):([0-5]?[0-9]):([0-5]?[0-9])\s+([AaPp])[Mm]$', 3) AS BIGINT) END AS s, CASE WHEN regexp_full_match(trim(end_time, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '([01]?[0-9]|2[0-3]):([0-5]?[0-9])(:([0-5]?[0-9]))?') THEN CAST(regexp_extract(trim(end_time, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '^([01]?[0-9]|2[0-3]):([0-5]?[0-9])(:([0-5]?[0-9]))?$', 1) AS BIGINT) * 3600 + CAST(regexp_extract(trim(end_time, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '^([01]?[0-9]|2[0-3]):([0-5]?[0-9])(:([0-5]?[0-9]))?$', 2) AS BIGINT) * 60 + coalesce(TRY_CAST(nullif(regexp_extract(trim(end_time, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '^([01]?[0-9]|2[0-3]):([0-5]?[0-9])(:([0-5]?[0-9]))?$', 4), '') AS BIGINT), 0) WHEN regexp_full_match(trim(end_time, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '(0?[1-9]|1[0-2]):([0-5]?[0-9]):([0-5]?[0-9])\s+([AaPp])[Mm]') THEN (CAST(regexp_extract(trim(end_time, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '^(0?[1-9]|1[0-2]):([0-5]?[0-9]):([0-5]?[0-9])\s+([AaPp])[Mm]$', 1) AS BIGINT) % 12 + CASE WHEN upper(regexp_extract(trim(end_time, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '^(0?[1-9]|1[0-2]):([0-5]?[0-9]):([0-5]?[0-9])\s+([AaPp])[Mm]$', 4)) = 'P' THEN 12 ELSE 0 END) * 3600 + CAST(regexp_extract(trim(end_time, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '^(0?[1-9]|1[0-2]):([0-5]?[0-9]):([0-5]?[0-9])\s+([AaPp])[Mm]$', 2) AS BIGINT) * 60 + CAST(regexp_extract(trim(end_time, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '^(0?[1-9]|1[0-2]):([0-5]?[0-9]):([0-5]?[0-9])\s+([AaPp])[Mm]$', 3) AS BIGINT) END AS e
  FROM daypart_rules
),
usable_rules AS (SELECT * FROM loaded WHERE s <= e),
secs AS (SELECT rule_no, ntwrk, tz, dow, unnest(generate_series(s, e)) AS x FROM usable_rules),
covered AS (
  SELECT sc.rule_no, count(DISTINCT sc.x) AS n
  FROM secs sc JOIN usable_rules ea ON ea.ntwrk = sc.ntwrk AND ea.tz = sc.tz AND ea.dow = sc.dow
       AND ea.rule_no < sc.rule_no AND sc.x BETWEEN ea.s AND ea.e
  GROUP BY sc.rule_no
)
SELECT rule_no, true AS usable, CAST(n AS BIGINT) AS shadowed_sec FROM covered
UNION ALL
SELECT rule_no, false, CAST(0 AS BIGINT) FROM loaded WHERE NOT coalesce(s <= e, false)
