-- rock applied, advected and dissolved per feedstock and time
WITH l AS (SELECT DISTINCT ON (run_dir, file_name, row_no) run_dir, file_name, row_no, time, terms,
        CASE WHEN starts_with(file_name, 'int_') THEN 'int_flx' ELSE 'flx' END AS flx_type, regexp_extract(file_name, '^(int_)?([^-]+)-(.+)\.txt$', 2) AS family, regexp_extract(file_name, '^(int_)?([^-]+)-(.+)\.txt$', 3) AS species
    FROM flux_rows WHERE regexp_matches(file_name, '^(int_)?([^-]+)-(.+)\.txt$') AND (ends_with(run_dir, '_lab') OR ends_with(run_dir, '_field') OR contains(run_dir, '_lab_tau') OR contains(run_dir, '_field_tau')) AND (regexp_matches(file_name, '^int_flx_sld-'))),
j AS (SELECT l.*, p.molar_mass AS m FROM l LEFT JOIN (SELECT * FROM species_props WHERE molar_mass IS NOT NULL) p ON l.species = p.species),
v AS (SELECT run_dir, species AS feedstock, row_no, time, m IS NOT NULL AS known,
        -terms['rain'] * time * m * 0.01 AS d, terms['adv'] * time * m * 0.01 AS a,
        element_at(terms, species)[1] * time * m * 0.01 AS x FROM j)
SELECT run_dir, feedstock, row_no, time, known, d AS dust_t_ha, a AS adv_t_ha, x AS dissolved_t_ha, d - a AS dust_minus_adv,
       CASE WHEN d <> 0 THEN a / d END AS frac_advected, CASE WHEN d <> 0 THEN (d - a - x) / d END AS frac_remaining,
       CASE WHEN d - a <> 0 THEN x / (d - a) END AS frac_remaining_dissolved, CASE WHEN d <> 0 THEN x / d END AS frac_total_dissolved
FROM v
