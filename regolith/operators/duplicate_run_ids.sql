-- run ids on more than one row of a batch
WITH m AS (SELECT batch, row_no, nullif(regexp_replace(regexp_replace(newrun_id, '^\s+|\s+$', '', 'g'), '^''(.*)''$', '\1'), 'NA') AS newrun_id, nullif(regexp_replace(regexp_replace(site, '^\s+|\s+$', '', 'g'), '^''(.*)''$', '\1'), 'NA') AS site, nullif(regexp_replace(regexp_replace(dustsp, '^\s+|\s+$', '', 'g'), '^''(.*)''$', '\1'), 'NA') AS dustsp,
        dustrate, dustrate_2nd, dustrad, duration, nullif(regexp_replace(regexp_replace(climatedir, '^\s+|\s+$', '', 'g'), '^''(.*)''$', '\1'), 'NA') AS climatedir, nullif(regexp_replace(regexp_replace(dust_ts_fn, '^\s+|\s+$', '', 'g'), '^''(.*)''$', '\1'), 'NA') AS dust_ts_fn, max_time
    FROM run_manifest)
SELECT batch, newrun_id, count(*) AS n_rows, min(row_no) AS first_row_no FROM m GROUP BY ALL HAVING count(*) > 1
