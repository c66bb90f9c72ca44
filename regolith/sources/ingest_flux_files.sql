-- flux lines parsed to one row per line and term
WITH l AS (SELECT DISTINCT ON (run_dir, file_name, row_no) * FROM flux_rows),
p AS (SELECT *, CASE WHEN ends_with(run_dir, '_lab') THEN 'lab' WHEN ends_with(run_dir, '_field') THEN 'field' WHEN contains(run_dir, '_lab_tau') THEN 'lab' WHEN contains(run_dir, '_field_tau') THEN 'field' END AS domain FROM l WHERE regexp_matches(file_name, '^(int_)?([^-]+)-(.+)\.txt$'))
SELECT run_dir, domain,
  coalesce(CAST(replace(nullif(regexp_extract(run_dir, '_startyear-([0-9]+(p[0-9]+)?)', 1), ''), 'p', '.') AS DOUBLE), 0.0) AS start_year,
  CAST(nullif(regexp_extract(run_dir, '_iter-([0-9]+)', 1), '') AS INT) AS iter,
  CASE WHEN starts_with(file_name, 'int_') THEN 'int_flx' ELSE 'flx' END AS flx_type,
  regexp_extract(file_name, '^(int_)?([^-]+)-(.+)\.txt$', 2) AS family, regexp_extract(file_name, '^(int_)?([^-]+)-(.+)\.txt$', 3) AS species,
  row_no, time, kv.key AS term, kv.value AS value
FROM (SELECT *, unnest(map_entries(terms)) AS kv FROM p) WHERE domain IS NOT NULL
