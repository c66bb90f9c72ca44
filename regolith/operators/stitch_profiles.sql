-- segment profiles with whole-run time
WITH p AS (SELECT run_dir, file_name, row_no, depth, time, vals, regexp_extract(file_name, '^(.+)-([0-9]{3})\.txt$', 1) AS family,
        CAST(regexp_extract(file_name, '^(.+)-([0-9]{3})\.txt$', 2) AS INT) AS snapshot
    FROM profile_rows WHERE regexp_matches(file_name, '^(.+)-([0-9]{3})\.txt$')
      AND regexp_extract(file_name, '^(.+)-([0-9]{3})\.txt$', 1) NOT IN ('restart', 'save') AND NOT starts_with(file_name, 'prof_aq-DIC-'))
SELECT split_part(run_dir, '_startyear-', 1) AS base, CASE WHEN ends_with(run_dir, '_lab') THEN 'lab' WHEN ends_with(run_dir, '_field') THEN 'field' WHEN contains(run_dir, '_lab_tau') THEN 'lab' WHEN contains(run_dir, '_field_tau') THEN 'field' END AS domain, family,
       CAST(regexp_extract(run_dir, '_startyear-([0-9]+(p[0-9]+)?)_iter-([0-9]+)_', 3) AS INT) AS iter, snapshot, depth,
       time + CAST(replace(regexp_extract(run_dir, '_startyear-([0-9]+(p[0-9]+)?)_iter-([0-9]+)_', 1), 'p', '.') AS DOUBLE) AS time,
       kv.key AS variable, kv.value AS value
FROM (SELECT *, unnest(map_entries(vals)) AS kv FROM p) WHERE regexp_matches(run_dir, '_startyear-([0-9]+(p[0-9]+)?)_iter-([0-9]+)_')
