-- five completeness checks per run directory
WITH c AS (SELECT split_part(path, '/', 2) AS batch, split_part(path, '/', 3) AS run_dir, path AS run_path
    FROM run_files WHERE is_dir AND starts_with(path, 'runs/') AND len(string_split(path, '/')) = 3),
ch AS (SELECT path AS child, split_part(path, '/', 1) || '/' || split_part(path, '/', 2) || '/' || split_part(path, '/', 3) AS run_path,
         split_part(path, '/', 4) AS name FROM run_files WHERE is_dir AND starts_with(path, 'runs/') AND len(string_split(path, '/')) = 4),
ne AS (SELECT DISTINCT array_to_string(string_split(path, '/')[1:4], '/') AS child FROM run_files WHERE starts_with(path, 'runs/') AND len(string_split(path, '/')) > 4),
ed AS (SELECT c.run_dir, c.run_path,
         coalesce((SELECT bool_or(name = 'flx') FROM ch WHERE ch.run_path = c.run_path), false) AS has_flx,
         coalesce((SELECT bool_or(name = 'prof') FROM ch WHERE ch.run_path = c.run_path), false) AS has_prof,
         CAST((SELECT count(*) FROM ch WHERE ch.run_path = c.run_path AND name <> '.ipynb_checkpoints' AND child NOT IN (SELECT child FROM ne)) AS INT) AS n_empty
       FROM c),
r AS (SELECT run_dir, CAST(replace(regexp_extract(run_dir, '^(.+)_([^_]+)_(field|lab)_tau([0-9]+(p[0-9]+)?)$', 4), 'p', '.') AS DOUBLE) AS target FROM c
      WHERE regexp_matches(run_dir, '^(.+)_([^_]+)_(field|lab)_tau([0-9]+(p[0-9]+)?)$') AND regexp_extract(run_dir, '^(.+)_([^_]+)_(field|lab)_tau([0-9]+(p[0-9]+)?)$', 3) = 'field'),
l AS (SELECT run_dir, max(time) AS last_time FROM flux_rows WHERE file_name = 'flx_aq-ca.txt' GROUP BY run_dir),
dc AS (SELECT r.run_dir, CASE WHEN last_time IS NULL THEN 'missing' WHEN abs((last_time - target) / target) * 100 < 0.1 THEN 'pass' ELSE 'fail' END AS status
       FROM r LEFT JOIN l USING (run_dir)),
b AS (SELECT run_dir, count(*) AS n FROM (SELECT split_part(path, '/', 3) AS run_dir, path FROM run_files
    WHERE NOT is_dir AND starts_with(path, 'runs/') AND len(string_split(path, '/')) > 4
      AND regexp_matches(content, '^[ \t\n\r]*$') AND NOT ends_with(lower(path), '.save')) GROUP BY run_dir),
x AS (SELECT ed.*, coalesce(dc.status, 'skipped') AS duration_status, CAST(coalesce(b.n, 0) AS INT) AS n_blank,
        EXISTS (SELECT 1 FROM run_files f WHERE f.path = ed.run_path || '/completed.res' AND NOT f.is_dir) AS completed
      FROM ed LEFT JOIN dc USING (run_dir) LEFT JOIN b USING (run_dir))
SELECT run_dir, duration_status, n_blank, has_flx, has_prof, n_empty, completed,
       duration_status IN ('pass', 'skipped') AND n_blank = 0 AND has_flx AND has_prof AND n_empty = 0 AS passed FROM x
