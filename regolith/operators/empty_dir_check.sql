-- flx and prof folders and empty first-level folders per run
WITH c AS (SELECT split_part(path, '/', 2) AS batch, split_part(path, '/', 3) AS run_dir, path AS run_path
    FROM run_files WHERE is_dir AND starts_with(path, 'runs/') AND len(string_split(path, '/')) = 3),
ch AS (SELECT path AS child, split_part(path, '/', 1) || '/' || split_part(path, '/', 2) || '/' || split_part(path, '/', 3) AS run_path,
         split_part(path, '/', 4) AS name FROM run_files WHERE is_dir AND starts_with(path, 'runs/') AND len(string_split(path, '/')) = 4),
ne AS (SELECT DISTINCT array_to_string(string_split(path, '/')[1:4], '/') AS child FROM run_files WHERE starts_with(path, 'runs/') AND len(string_split(path, '/')) > 4),
ed AS (SELECT c.run_dir, c.run_path,
         coalesce((SELECT bool_or(name = 'flx') FROM ch WHERE ch.run_path = c.run_path), false) AS has_flx,
         coalesce((SELECT bool_or(name = 'prof') FROM ch WHERE ch.run_path = c.run_path), false) AS has_prof,
         CAST((SELECT count(*) FROM ch WHERE ch.run_path = c.run_path AND name <> '.ipynb_checkpoints' AND child NOT IN (SELECT child FROM ne)) AS INT) AS n_empty
       FROM c)
SELECT run_dir, has_flx, has_prof, n_empty FROM ed
