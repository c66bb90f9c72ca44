-- complete depth x time grid per run and family
WITH p AS (SELECT run_dir, file_name, row_no, depth, time, vals, regexp_extract(file_name, '^(.+)-([0-9]{3})\.txt$', 1) AS family,
        CAST(regexp_extract(file_name, '^(.+)-([0-9]{3})\.txt$', 2) AS INT) AS snapshot
    FROM profile_rows WHERE regexp_matches(file_name, '^(.+)-([0-9]{3})\.txt$')
      AND regexp_extract(file_name, '^(.+)-([0-9]{3})\.txt$', 1) NOT IN ('restart', 'save') AND NOT starts_with(file_name, 'prof_aq-DIC-')),
o AS (SELECT run_dir, family, time, depth, kv.key AS variable, arg_min(kv.value, (snapshot, row_no)) AS value
      FROM (SELECT *, unnest(map_entries(vals)) AS kv FROM p) GROUP BY ALL),
g AS (SELECT d.run_dir, d.family, t.time, d.depth, v.variable
      FROM (SELECT DISTINCT run_dir, family, depth FROM p) d
      JOIN (SELECT DISTINCT run_dir, family, time FROM p) t USING (run_dir, family)
      JOIN (SELECT DISTINCT run_dir, family, variable FROM o) v USING (run_dir, family)),
dense AS (SELECT g.*, o.value, o.variable IS NOT NULL AS present FROM g LEFT JOIN o USING (run_dir, family, time, depth, variable))
SELECT run_dir, family, time, depth, variable, value, present FROM dense
