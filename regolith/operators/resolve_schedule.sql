-- dust schedules with numeric cells overriding the run's values
WITH m AS (SELECT batch, row_no, nullif(regexp_replace(regexp_replace(newrun_id, '^\s+|\s+$', '', 'g'), '^''(.*)''$', '\1'), 'NA') AS newrun_id, nullif(regexp_replace(regexp_replace(site, '^\s+|\s+$', '', 'g'), '^''(.*)''$', '\1'), 'NA') AS site, nullif(regexp_replace(regexp_replace(dustsp, '^\s+|\s+$', '', 'g'), '^''(.*)''$', '\1'), 'NA') AS dustsp,
        dustrate, dustrate_2nd, dustrad, duration, nullif(regexp_replace(regexp_replace(climatedir, '^\s+|\s+$', '', 'g'), '^''(.*)''$', '\1'), 'NA') AS climatedir, nullif(regexp_replace(regexp_replace(dust_ts_fn, '^\s+|\s+$', '', 'g'), '^''(.*)''$', '\1'), 'NA') AS dust_ts_fn, max_time
    FROM run_manifest),
s AS (SELECT DISTINCT ON (schedule_fn, row_no) * FROM dust_schedule),
j AS (SELECT m.batch, m.row_no, s.row_no AS interval, s.yr_start, s.dustsp,
        CASE WHEN regexp_matches(trim(s.dustrate), '^[-+0-9.eE]+$') THEN TRY_CAST(trim(s.dustrate) AS DOUBLE) END AS r,
        CASE WHEN regexp_matches(trim(s.dustrad), '^[-+0-9.eE]+$') THEN TRY_CAST(trim(s.dustrad) AS DOUBLE) END AS d,
        m.dustrate AS mr, m.dustrad AS md
      FROM m JOIN s ON m.dust_ts_fn = s.schedule_fn)
SELECT batch, row_no, interval, yr_start, dustsp, coalesce(r, mr) AS dustrate, coalesce(d, CAST(md AS DOUBLE)) AS dustrad,
       r IS NULL AS inherited_rate, d IS NULL AS inherited_rad FROM j
