-- carbonate alkalinity budget per line and its CO2 potential
WITH l AS (SELECT DISTINCT ON (run_dir, file_name, row_no) run_dir, file_name, row_no, time, terms,
        CASE WHEN starts_with(file_name, 'int_') THEN 'int_flx' ELSE 'flx' END AS flx_type, regexp_extract(file_name, '^(int_)?([^-]+)-(.+)\.txt$', 2) AS family, regexp_extract(file_name, '^(int_)?([^-]+)-(.+)\.txt$', 3) AS species
    FROM flux_rows WHERE regexp_matches(file_name, '^(int_)?([^-]+)-(.+)\.txt$') AND (ends_with(run_dir, '_lab') OR ends_with(run_dir, '_field') OR contains(run_dir, '_lab_tau') OR contains(run_dir, '_field_tau')) AND (file_name IN ('flx_co2sp-ALK.txt', 'int_flx_co2sp-ALK.txt'))),
f AS (SELECT *, CASE WHEN flx_type = 'int_flx' THEN time ELSE 1.0 END AS tf, terms['adv'] AS adv, terms['tflx'] AS tflx FROM l)
SELECT run_dir, flx_type, row_no, time, adv * tf AS calk_adv, tflx * tf AS calk_tflx, (adv + tflx) * tf AS calk_tot,
       adv * 88.02 * 0.01 * tf AS co2pot_adv_sil, adv * 44.01 * 0.01 * tf AS co2pot_adv_cc,
       (adv + tflx) * 88.02 * 0.01 * tf AS co2pot_tot_sil, (adv + tflx) * 44.01 * 0.01 * tf AS co2pot_tot_cc
FROM f
