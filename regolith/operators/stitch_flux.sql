-- segments of multi-year runs joined into whole-run series
WITH l AS (SELECT DISTINCT ON (run_dir, file_name, row_no) run_dir, file_name, row_no, time, terms,
        CASE WHEN starts_with(file_name, 'int_') THEN 'int_flx' ELSE 'flx' END AS flx_type, regexp_extract(file_name, '^(int_)?([^-]+)-(.+)\.txt$', 2) AS family, regexp_extract(file_name, '^(int_)?([^-]+)-(.+)\.txt$', 3) AS species, CASE WHEN ends_with(run_dir, '_lab') THEN 'lab' WHEN ends_with(run_dir, '_field') THEN 'field' WHEN contains(run_dir, '_lab_tau') THEN 'lab' WHEN contains(run_dir, '_field_tau') THEN 'field' END AS domain
    FROM flux_rows WHERE regexp_matches(file_name, '^(int_)?([^-]+)-(.+)\.txt$') AND (ends_with(run_dir, '_lab') OR ends_with(run_dir, '_field') OR contains(run_dir, '_lab_tau') OR contains(run_dir, '_field_tau')) AND (regexp_matches(run_dir, '_startyear-([0-9]+(p[0-9]+)?)_iter-([0-9]+)_'))),
s AS (SELECT *, split_part(run_dir, '_startyear-', 1) AS base,
        CAST(replace(regexp_extract(run_dir, '_startyear-([0-9]+(p[0-9]+)?)_iter-([0-9]+)_', 1), 'p', '.') AS DOUBLE) AS start_year,
        CAST(regexp_extract(run_dir, '_startyear-([0-9]+(p[0-9]+)?)_iter-([0-9]+)_', 3) AS INT) AS iter FROM l),
n AS (SELECT *, row_number() OVER (PARTITION BY base, domain, flx_type, family, species ORDER BY start_year, row_no) AS new_row_no FROM s)
SELECT base, domain, flx_type, family, species, new_row_no AS row_no, iter, time + start_year AS time, kv.key AS term, kv.value AS value
FROM (SELECT *, unnest(map_entries(terms)) AS kv FROM n)
