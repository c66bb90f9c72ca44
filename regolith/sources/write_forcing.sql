-- forcing series as file lines: header, then time and value with seven decimals
WITH f AS (SELECT * FROM forcing_rows)
SELECT DISTINCT scenario, site, variable, CAST(0 AS BIGINT) AS line_no,
       '# time(yr)' || chr(9) || regexp_extract(header, '^# time\(yr\)(?:\t| / )(.*)$', 1) AS line FROM f
UNION ALL
SELECT scenario, site, variable, row_number() OVER (PARTITION BY scenario, site, variable ORDER BY step) AS line_no,
       coalesce(printf('%.7f', time_yr), 'NaN') || chr(9) || coalesce(printf('%.7f', value), 'NaN') AS line FROM f
