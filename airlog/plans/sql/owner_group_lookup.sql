-- owner_group_lookup: DuckDB statement of the query's result over the stored tables.
SELECT w.Station, o.Group_Owners AS group_owner, coalesce(o.Group_Owners, 'Unassigned') AS GroupOwners,
       CAST(count(*) AS BIGINT) AS lines
FROM weekly w LEFT JOIN owner o ON w.Station = o.k GROUP BY ALL
