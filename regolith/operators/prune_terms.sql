-- negligible terms per series
WITH l AS (SELECT DISTINCT ON (run_dir, file_name, row_no) run_dir, file_name, row_no, time, terms,
        CASE WHEN starts_with(file_name, 'int_') THEN 'int_flx' ELSE 'flx' END AS flx_type, regexp_extract(file_name, '^(int_)?([^-]+)-(.+)\.txt$', 2) AS family, regexp_extract(file_name, '^(int_)?([^-]+)-(.+)\.txt$', 3) AS species
    FROM flux_rows WHERE regexp_matches(file_name, '^(int_)?([^-]+)-(.+)\.txt$') AND (ends_with(run_dir, '_lab') OR ends_with(run_dir, '_field') OR contains(run_dir, '_lab_tau') OR contains(run_dir, '_field_tau')) AND (true)),
e AS (SELECT run_dir, flx_type, family, species, unnest(map_entries(terms)) AS kv FROM l)
SELECT run_dir, flx_type, family, species, kv.key AS term, max(abs(kv.value)) AS max_abs,
       kv.key IN ('adv', 'tflx', 'res') OR coalesce(max(abs(kv.value)) > 1e-7, false) AS kept
FROM e GROUP BY run_dir, flx_type, family, species, kv.key
