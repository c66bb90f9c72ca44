-- manifest rows with an output directory of the same base in the batch
WITH m AS (SELECT batch, row_no, nullif(regexp_replace(regexp_replace(newrun_id, '^\s+|\s+$', '', 'g'), '^''(.*)''$', '\1'), 'NA') AS newrun_id, nullif(regexp_replace(regexp_replace(site, '^\s+|\s+$', '', 'g'), '^''(.*)''$', '\1'), 'NA') AS site, nullif(regexp_replace(regexp_replace(dustsp, '^\s+|\s+$', '', 'g'), '^''(.*)''$', '\1'), 'NA') AS dustsp,
        dustrate, dustrate_2nd, dustrad, duration, nullif(regexp_replace(regexp_replace(climatedir, '^\s+|\s+$', '', 'g'), '^''(.*)''$', '\1'), 'NA') AS climatedir, nullif(regexp_replace(regexp_replace(dust_ts_fn, '^\s+|\s+$', '', 'g'), '^''(.*)''$', '\1'), 'NA') AS dust_ts_fn, max_time
    FROM run_manifest),
c AS (SELECT split_part(path, '/', 2) AS batch, split_part(path, '/', 3) AS run_dir, path AS run_path
    FROM run_files WHERE is_dir AND starts_with(path, 'runs/') AND len(string_split(path, '/')) = 3),
b AS (SELECT batch, CASE WHEN regexp_matches(run_dir, '^(.+)_([^_]+)_(field|lab)_tau([0-9]+(p[0-9]+)?)$') THEN regexp_extract(run_dir, '^(.+)_([^_]+)_(field|lab)_tau([0-9]+(p[0-9]+)?)$', 1)
                         WHEN regexp_matches(run_dir, '^(.+)_([^_]+)_startyear-([0-9]+(p[0-9]+)?)_iter-([0-9]+)_(field|lab)$') THEN regexp_extract(run_dir, '^(.+)_([^_]+)_startyear-([0-9]+(p[0-9]+)?)_iter-([0-9]+)_(field|lab)$', 1) END AS base FROM c)
SELECT m.batch, m.row_no, m.newrun_id, count(*) AS n_dirs FROM m JOIN b ON b.batch = m.batch AND b.base = m.newrun_id
GROUP BY m.batch, m.row_no, m.newrun_id
