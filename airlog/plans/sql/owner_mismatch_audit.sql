-- owner_mismatch_audit: DuckDB statement of the query's result over the stored tables.
WITH
o AS (SELECT trim(ono_station, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)) AS k, arg_min_null(trim(group_owner, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), line_no) AS g FROM group_owners WHERE ono_station IS NOT NULL GROUP BY 1)
SELECT m.line_no, m.call_sign, trim(m.owner, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)) AS owner, o.g AS group_owner
FROM station_master m JOIN o ON m.call_sign = o.k WHERE trim(m.owner, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)) IS DISTINCT FROM o.g
