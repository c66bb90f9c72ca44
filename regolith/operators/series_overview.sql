-- per series and term: time range, counts, maximum, near-zero flag
WITH l AS (SELECT DISTINCT ON (run_dir, file_name, row_no) run_dir, file_name, row_no, time, terms,
        CASE WHEN starts_with(file_name, 'int_') THEN 'int_flx' ELSE 'flx' END AS flx_type, regexp_extract(file_name, '^(int_)?([^-]+)-(.+)\.txt$', 2) AS family, regexp_extract(file_name, '^(int_)?([^-]+)-(.+)\.txt$', 3) AS species
    FROM flux_rows WHERE regexp_matches(file_name, '^(int_)?([^-]+)-(.+)\.txt$') AND (ends_with(run_dir, '_lab') OR ends_with(run_dir, '_field') OR contains(run_dir, '_lab_tau') OR contains(run_dir, '_field_tau')) AND (true)),
e AS (SELECT run_dir, flx_type, family, species, time, unnest(map_entries(terms)) AS kv FROM l)
SELECT run_dir, flx_type, family, species, kv.key AS term, min(time) AS t_min, max(time) AS t_max, count(*) AS n_lines,
       count(kv.value) AS n_values, max(kv.value) AS max_value,
       CASE WHEN max(kv.value) IS NOT NULL THEN max(kv.value) < 1e-6 END AS near_zero
FROM e GROUP BY ALL
