-- aqueous profile at each run's last snapshot time, with pH
WITH p AS (SELECT run_dir, file_name, row_no, depth, time, vals, regexp_extract(file_name, '^(.+)-([0-9]{3})\.txt$', 1) AS family,
        CAST(regexp_extract(file_name, '^(.+)-([0-9]{3})\.txt$', 2) AS INT) AS snapshot
    FROM profile_rows WHERE regexp_matches(file_name, '^(.+)-([0-9]{3})\.txt$')
      AND regexp_extract(file_name, '^(.+)-([0-9]{3})\.txt$', 1) NOT IN ('restart', 'save') AND NOT starts_with(file_name, 'prof_aq-DIC-')),
a AS (SELECT * FROM p WHERE family = 'prof_aq')
SELECT run_dir, time, depth, vals['h'] AS h, CASE WHEN vals['h'] > 0 THEN -log10(vals['h']) END AS ph
FROM a WHERE time = (SELECT max(time) FROM a a2 WHERE a2.run_dir = a.run_dir)
