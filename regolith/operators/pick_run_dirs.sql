-- run directories at positions 1 to 10 of each batch in name order
WITH d AS (SELECT DISTINCT split_part(path, '/', 2) AS batch, split_part(path, '/', 3) AS run_dir
           FROM run_files WHERE is_dir AND starts_with(path, 'runs/') AND len(string_split(path, '/')) = 3)
SELECT batch, CAST(p AS INT) AS position, run_dir
FROM (SELECT *, row_number() OVER (PARTITION BY batch ORDER BY run_dir) AS p FROM d) WHERE p <= 10
