-- soil CO2 terms in t CO2/ha, integrated for running means
WITH l AS (SELECT DISTINCT ON (run_dir, file_name, row_no) run_dir, file_name, row_no, time, terms,
        CASE WHEN starts_with(file_name, 'int_') THEN 'int_flx' ELSE 'flx' END AS flx_type, regexp_extract(file_name, '^(int_)?([^-]+)-(.+)\.txt$', 2) AS family, regexp_extract(file_name, '^(int_)?([^-]+)-(.+)\.txt$', 3) AS species
    FROM flux_rows WHERE regexp_matches(file_name, '^(int_)?([^-]+)-(.+)\.txt$') AND (ends_with(run_dir, '_lab') OR ends_with(run_dir, '_field') OR contains(run_dir, '_lab_tau') OR contains(run_dir, '_field_tau')) AND (file_name IN ('flx_gas-pco2.txt', 'int_flx_gas-pco2.txt')))
SELECT run_dir, flx_type, row_no, time, kv.key AS term, kv.value * (CAST(44.01 AS DOUBLE) * CAST(0.01 AS DOUBLE)) * CASE WHEN flx_type = 'int_flx' THEN time ELSE 1.0 END AS value_t_ha,
       CASE WHEN flx_type = 'int_flx' THEN 'ton ha-1' ELSE 'ton ha-1 yr-1' END AS units
FROM (SELECT *, unnest(map_entries(terms)) AS kv FROM l)
