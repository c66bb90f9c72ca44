-- single unreadable cells of flux lines, from the balance of the other terms
WITH l AS (SELECT DISTINCT ON (run_dir, file_name, row_no) run_dir, file_name, row_no, time, terms,
        CASE WHEN starts_with(file_name, 'int_') THEN 'int_flx' ELSE 'flx' END AS flx_type, regexp_extract(file_name, '^(int_)?([^-]+)-(.+)\.txt$', 2) AS family, regexp_extract(file_name, '^(int_)?([^-]+)-(.+)\.txt$', 3) AS species
    FROM flux_rows WHERE regexp_matches(file_name, '^(int_)?([^-]+)-(.+)\.txt$') AND (ends_with(run_dir, '_lab') OR ends_with(run_dir, '_field') OR contains(run_dir, '_lab_tau') OR contains(run_dir, '_field_tau'))),
e AS (SELECT * EXCLUDE (terms), unnest(map_entries(terms)) AS kv FROM l)
SELECT run_dir, flx_type, family, species, row_no, time, arg_min(kv.key, kv.key) FILTER (WHERE kv.value IS NULL) AS term,
       coalesce(sum(CASE WHEN kv.key = 'res' THEN -kv.value ELSE kv.value END), 0) * CASE WHEN bool_or(kv.key = 'res' AND kv.value IS NULL) THEN 1 ELSE -1 END AS value
FROM e WHERE NOT contains(kv.key, '#') GROUP BY ALL HAVING count(*) - count(kv.value) = 1
