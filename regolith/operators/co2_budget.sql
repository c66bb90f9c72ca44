-- soil CO2 budget per line in t CO2/ha
WITH l AS (SELECT DISTINCT ON (run_dir, file_name, row_no) run_dir, file_name, row_no, time, terms,
        CASE WHEN starts_with(file_name, 'int_') THEN 'int_flx' ELSE 'flx' END AS flx_type, regexp_extract(file_name, '^(int_)?([^-]+)-(.+)\.txt$', 2) AS family, regexp_extract(file_name, '^(int_)?([^-]+)-(.+)\.txt$', 3) AS species
    FROM flux_rows WHERE regexp_matches(file_name, '^(int_)?([^-]+)-(.+)\.txt$') AND (ends_with(run_dir, '_lab') OR ends_with(run_dir, '_field') OR contains(run_dir, '_lab_tau') OR contains(run_dir, '_field_tau')) AND (file_name IN ('flx_gas-pco2.txt', 'int_flx_gas-pco2.txt'))),
f AS (SELECT *, (CAST(44.01 AS DOUBLE) * CAST(0.01 AS DOUBLE)) * CASE WHEN flx_type = 'int_flx' THEN time ELSE 1.0 END AS f, CASE WHEN terms['g1'] IS NULL AND terms['g2'] IS NULL AND terms['g3'] IS NULL THEN NULL ELSE coalesce(terms['g1'], 0.0) + coalesce(terms['g2'], 0.0) + coalesce(terms['g3'], 0.0) END AS resp, CASE WHEN terms['arg'] IS NULL AND terms['cc'] IS NULL AND terms['dlm'] IS NULL THEN NULL ELSE coalesce(terms['arg'], 0.0) + coalesce(terms['cc'], 0.0) + coalesce(terms['dlm'], 0.0) END AS inorg FROM l)
SELECT run_dir, flx_type, row_no, time,
       terms['dif'] * f AS co2flx_dif, terms['tflx'] * f AS co2flx_tflx, terms['adv'] * f AS co2flx_adv,
       resp * f AS co2flx_resp, inorg * f AS co2flx_inorg, (terms['adv'] + inorg) * f AS co2flx_adv_noinorg,
       CASE WHEN flx_type = 'int_flx' THEN 'ton ha-1' ELSE 'ton ha-1 yr-1' END AS units
FROM f
