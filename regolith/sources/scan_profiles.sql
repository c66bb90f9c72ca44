-- profile lines as one row per variable
WITH p AS (SELECT run_dir, file_name, row_no, depth, time, vals, regexp_extract(file_name, '^(.+)-([0-9]{3})\.txt$', 1) AS family,
        CAST(regexp_extract(file_name, '^(.+)-([0-9]{3})\.txt$', 2) AS INT) AS snapshot
    FROM profile_rows WHERE regexp_matches(file_name, '^(.+)-([0-9]{3})\.txt$')
      AND regexp_extract(file_name, '^(.+)-([0-9]{3})\.txt$', 1) NOT IN ('restart', 'save') AND NOT starts_with(file_name, 'prof_aq-DIC-'))
SELECT run_dir, family, snapshot, row_no, depth, time, kv.key AS variable, kv.value AS value
FROM (SELECT *, unnest(map_entries(vals)) AS kv FROM p)
