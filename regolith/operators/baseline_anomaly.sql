-- anomalies of dif and adv against the series extreme
WITH l AS (SELECT DISTINCT ON (run_dir, file_name, row_no) run_dir, file_name, row_no, time, terms,
        CASE WHEN starts_with(file_name, 'int_') THEN 'int_flx' ELSE 'flx' END AS flx_type, regexp_extract(file_name, '^(int_)?([^-]+)-(.+)\.txt$', 2) AS family, regexp_extract(file_name, '^(int_)?([^-]+)-(.+)\.txt$', 3) AS species
    FROM flux_rows WHERE regexp_matches(file_name, '^(int_)?([^-]+)-(.+)\.txt$') AND (ends_with(run_dir, '_lab') OR ends_with(run_dir, '_field') OR contains(run_dir, '_lab_tau') OR contains(run_dir, '_field_tau')) AND (file_name IN ('flx_gas-pco2.txt', 'int_flx_gas-pco2.txt'))),
b AS (SELECT run_dir, flx_type, max(terms['dif']) AS bd, min(terms['adv']) AS ba FROM l GROUP BY ALL)
SELECT run_dir, flx_type, row_no, time, 'dif' AS term, bd AS baseline, terms['dif'] - bd AS anomaly FROM l JOIN b USING (run_dir, flx_type)
UNION ALL
SELECT run_dir, flx_type, row_no, time, 'adv' AS term, ba AS baseline, terms['adv'] - ba AS anomaly FROM l JOIN b USING (run_dir, flx_type)
