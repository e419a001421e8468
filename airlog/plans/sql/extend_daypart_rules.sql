-- extend_daypart_rules: DuckDB statement of the query's result over the stored tables.
WITH
adds(i, ntwrk, time_zone, dow) AS (VALUES
    (1, 'PRM', 'ET', 'Mon'),
    (2, 'PRM', 'ET', 'Tue'),
    (3, 'PRM', 'ET', 'Wed'),
    (4, 'PRM', 'ET', 'Thu'),
    (5, 'PRM', 'ET', 'Fri'),
    (6, 'PRM', 'ET', 'Sat'),
    (7, 'PRM', 'ET', 'Sun'),
    (8, 'PRM', 'CT', 'Mon'),
    (9, 'PRM', 'CT', 'Tue'),
    (10, 'PRM', 'CT', 'Wed'),
    (11, 'PRM', 'CT', 'Thu'),
    (12, 'PRM', 'CT', 'Fri'),
    (13, 'PRM', 'CT', 'Sat'),
    (14, 'PRM', 'CT', 'Sun'),
    (15, 'PRM', 'MT', 'Mon'),
    (16, 'PRM', 'MT', 'Tue'),
    (17, 'PRM', 'MT', 'Wed'),
    (18, 'PRM', 'MT', 'Thu'),
    (19, 'PRM', 'MT', 'Fri'),
    (20, 'PRM', 'MT', 'Sat'),
    (21, 'PRM', 'MT', 'Sun'),
    (22, 'PRM', 'PT', 'Mon'),
    (23, 'PRM', 'PT', 'Tue'),
    (24, 'PRM', 'PT', 'Wed'),
    (25, 'PRM', 'PT', 'Thu'),
    (26, 'PRM', 'PT', 'Fri'),
    (27, 'PRM', 'PT', 'Sat'),
    (28, 'PRM', 'PT', 'Sun'),
    (29, 'PRX', 'ET', 'Mon'),
    (30, 'PRX', 'ET', 'Tue'),
    (31, 'PRX', 'ET', 'Wed'),
    (32, 'PRX', 'ET', 'Thu'),
    (33, 'PRX', 'ET', 'Fri'),
    (34, 'PRX', 'ET', 'Sat'),
    (35, 'PRX', 'ET', 'Sun'),
    (36, 'PRX', 'CT', 'Mon'),
    (37, 'PRX', 'CT', 'Tue'),
    (38, 'PRX', 'CT', 'Wed'),
    (39, 'PRX', 'CT', 'Thu'),
    (40, 'PRX', 'CT', 'Fri'),
    (41, 'PRX', 'CT', 'Sat'),
    (42, 'PRX', 'CT', 'Sun'),
    (43, 'PRX', 'MT', 'Mon'),
    (44, 'PRX', 'MT', 'Tue'),
    (45, 'PRX', 'MT', 'Wed'),
    (46, 'PRX', 'MT', 'Thu'),
    (47, 'PRX', 'MT', 'Fri'),
    (48, 'PRX', 'MT', 'Sat'),
    (49, 'PRX', 'MT', 'Sun'),
    (50, 'PRX', 'PT', 'Mon'),
    (51, 'PRX', 'PT', 'Tue'),
    (52, 'PRX', 'PT', 'Wed'),
    (53, 'PRX', 'PT', 'Thu'),
    (54, 'PRX', 'PT', 'Fri'),
    (55, 'PRX', 'PT', 'Sat'),
    (56, 'PRX', 'PT', 'Sun')
)
SELECT rule_no, ntwrk, time_zone, dow, start_time, end_time, daypart FROM daypart_rules
UNION ALL
SELECT (SELECT max(rule_no) FROM daypart_rules) + i, ntwrk, time_zone, dow, '00:00:00', '01:59:59', 'After Midnight' FROM adds
