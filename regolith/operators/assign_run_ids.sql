-- field and lab directory names of each manifest row
WITH m AS (SELECT batch, row_no, nullif(regexp_replace(regexp_replace(newrun_id, '^\s+|\s+$', '', 'g'), '^''(.*)''$', '\1'), 'NA') AS newrun_id, nullif(regexp_replace(regexp_replace(site, '^\s+|\s+$', '', 'g'), '^''(.*)''$', '\1'), 'NA') AS site, nullif(regexp_replace(regexp_replace(dustsp, '^\s+|\s+$', '', 'g'), '^''(.*)''$', '\1'), 'NA') AS dustsp,
        dustrate, dustrate_2nd, dustrad, duration, nullif(regexp_replace(regexp_replace(climatedir, '^\s+|\s+$', '', 'g'), '^''(.*)''$', '\1'), 'NA') AS climatedir, nullif(regexp_replace(regexp_replace(dust_ts_fn, '^\s+|\s+$', '', 'g'), '^''(.*)''$', '\1'), 'NA') AS dust_ts_fn, max_time
    FROM run_manifest)
SELECT batch, row_no, newrun_id, newrun_id || '_' || dustsp || '_field_tau' || replace(CASE WHEN duration = floor(duration) THEN printf('%.1f', duration) ELSE rtrim(printf('%.10f', duration), '0') END, '.', 'p') AS field_dir,
       newrun_id || '_' || dustsp || '_lab_tau' || replace(CASE WHEN duration = floor(duration) THEN printf('%.1f', duration) ELSE rtrim(printf('%.10f', duration), '0') END, '.', 'p') AS lab_dir FROM m
