-- interval lengths from the next start, with mismatch flags
WITH s AS (SELECT DISTINCT ON (schedule_fn, row_no) * FROM dust_schedule),
l AS (SELECT *, coalesce(lead(yr_start) OVER (PARTITION BY schedule_fn ORDER BY yr_start, row_no), 15.0) - yr_start AS length FROM s)
SELECT schedule_fn, row_no, yr_start, length, abs(length - duration) > 1e-9 AS mismatch FROM l
