-- run directories with their parsed names
WITH c AS (SELECT split_part(path, '/', 2) AS batch, split_part(path, '/', 3) AS run_dir, path AS run_path
    FROM run_files WHERE is_dir AND starts_with(path, 'runs/') AND len(string_split(path, '/')) = 3),
p AS (SELECT *, regexp_matches(run_dir, '^(.+)_([^_]+)_(field|lab)_tau([0-9]+(p[0-9]+)?)$') AS pl, regexp_matches(run_dir, '^(.+)_([^_]+)_startyear-([0-9]+(p[0-9]+)?)_iter-([0-9]+)_(field|lab)$') AS sg FROM c)
SELECT batch, run_dir,
  CASE WHEN pl THEN regexp_extract(run_dir, '^(.+)_([^_]+)_(field|lab)_tau([0-9]+(p[0-9]+)?)$', 1) WHEN sg THEN regexp_extract(run_dir, '^(.+)_([^_]+)_startyear-([0-9]+(p[0-9]+)?)_iter-([0-9]+)_(field|lab)$', 1) END AS base,
  CASE WHEN pl THEN regexp_extract(run_dir, '^(.+)_([^_]+)_(field|lab)_tau([0-9]+(p[0-9]+)?)$', 2) WHEN sg THEN regexp_extract(run_dir, '^(.+)_([^_]+)_startyear-([0-9]+(p[0-9]+)?)_iter-([0-9]+)_(field|lab)$', 2) END AS dustsp,
  CASE WHEN pl THEN regexp_extract(run_dir, '^(.+)_([^_]+)_(field|lab)_tau([0-9]+(p[0-9]+)?)$', 3) WHEN sg THEN regexp_extract(run_dir, '^(.+)_([^_]+)_startyear-([0-9]+(p[0-9]+)?)_iter-([0-9]+)_(field|lab)$', 6) END AS domain,
  CASE WHEN pl THEN false WHEN sg THEN true END AS is_segment,
  CASE WHEN pl THEN 0.0 WHEN sg THEN CAST(replace(regexp_extract(run_dir, '^(.+)_([^_]+)_startyear-([0-9]+(p[0-9]+)?)_iter-([0-9]+)_(field|lab)$', 3), 'p', '.') AS DOUBLE) END AS start_year,
  CASE WHEN sg THEN CAST(regexp_extract(run_dir, '^(.+)_([^_]+)_startyear-([0-9]+(p[0-9]+)?)_iter-([0-9]+)_(field|lab)$', 5) AS INT) END AS iter,
  CASE WHEN pl THEN CAST(replace(regexp_extract(run_dir, '^(.+)_([^_]+)_(field|lab)_tau([0-9]+(p[0-9]+)?)$', 4), 'p', '.') AS DOUBLE) END AS duration,
  pl OR sg AS is_valid
FROM p
