-- segment starts every 2.5 years of multi-year runs
WITH m AS (SELECT batch, row_no, nullif(regexp_replace(regexp_replace(newrun_id, '^\s+|\s+$', '', 'g'), '^''(.*)''$', '\1'), 'NA') AS newrun_id, nullif(regexp_replace(regexp_replace(site, '^\s+|\s+$', '', 'g'), '^''(.*)''$', '\1'), 'NA') AS site, nullif(regexp_replace(regexp_replace(dustsp, '^\s+|\s+$', '', 'g'), '^''(.*)''$', '\1'), 'NA') AS dustsp,
        dustrate, dustrate_2nd, dustrad, duration, nullif(regexp_replace(regexp_replace(climatedir, '^\s+|\s+$', '', 'g'), '^''(.*)''$', '\1'), 'NA') AS climatedir, nullif(regexp_replace(regexp_replace(dust_ts_fn, '^\s+|\s+$', '', 'g'), '^''(.*)''$', '\1'), 'NA') AS dust_ts_fn, max_time
    FROM run_manifest),
c AS (SELECT batch, row_no, CAST(floor(max_time / 2.5 + 1e-9) AS INT) AS n FROM m WHERE max_time > 0)
SELECT batch, row_no, CAST(g.i AS INT) AS iter, (g.i - 1) * 2.5 AS start_year FROM c, range(1, 10000) g(i) WHERE g.i <= n
