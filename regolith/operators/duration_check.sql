-- did each plain field run reach its target duration
WITH c AS (SELECT split_part(path, '/', 2) AS batch, split_part(path, '/', 3) AS run_dir, path AS run_path
    FROM run_files WHERE is_dir AND starts_with(path, 'runs/') AND len(string_split(path, '/')) = 3),
r AS (SELECT run_dir, CAST(replace(regexp_extract(run_dir, '^(.+)_([^_]+)_(field|lab)_tau([0-9]+(p[0-9]+)?)$', 4), 'p', '.') AS DOUBLE) AS target FROM c
      WHERE regexp_matches(run_dir, '^(.+)_([^_]+)_(field|lab)_tau([0-9]+(p[0-9]+)?)$') AND regexp_extract(run_dir, '^(.+)_([^_]+)_(field|lab)_tau([0-9]+(p[0-9]+)?)$', 3) = 'field'),
l AS (SELECT run_dir, max(time) AS last_time FROM flux_rows WHERE file_name = 'flx_aq-ca.txt' GROUP BY run_dir)
SELECT r.run_dir, target, last_time,
  CASE WHEN last_time IS NULL THEN 'missing' WHEN abs((last_time - target) / target) * 100 < 0.1 THEN 'pass' ELSE 'fail' END AS status
FROM r LEFT JOIN l USING (run_dir)
