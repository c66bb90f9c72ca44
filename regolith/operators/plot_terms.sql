-- terms an overview plot shows per series, with the reasons for leaving the others out
WITH l AS (SELECT DISTINCT ON (run_dir, file_name, row_no) run_dir, file_name, row_no, time, terms,
        CASE WHEN starts_with(file_name, 'int_') THEN 'int_flx' ELSE 'flx' END AS flx_type, regexp_extract(file_name, '^(int_)?([^-]+)-(.+)\.txt$', 2) AS family, regexp_extract(file_name, '^(int_)?([^-]+)-(.+)\.txt$', 3) AS species
    FROM flux_rows WHERE regexp_matches(file_name, '^(int_)?([^-]+)-(.+)\.txt$') AND (ends_with(run_dir, '_lab') OR ends_with(run_dir, '_field') OR contains(run_dir, '_lab_tau') OR contains(run_dir, '_field_tau'))),
n AS (SELECT run_dir, flx_type, family, species, count(*) AS n_series_lines FROM l GROUP BY ALL),
e AS (SELECT run_dir, flx_type, family, species, unnest(map_entries(terms)) AS kv FROM l),
t AS (SELECT run_dir, flx_type, family, species, kv.key AS term, count(kv.value) AS n_values,
        count(*) FILTER (WHERE kv.value = 0) AS n_zero FROM e GROUP BY ALL),
f AS (SELECT t.*, n_values = 0 AS all_null, n_zero = n_series_lines AS all_zero,
        regexp_matches(term, '^[-+0-9.eE]+$') AND TRY_CAST(term AS DOUBLE) IS NOT NULL AS number_named, contains(term, '#') AS repeated
      FROM t JOIN n USING (run_dir, flx_type, family, species))
SELECT run_dir, flx_type, family, species, term, all_null, all_zero, number_named, repeated,
       NOT (all_null OR all_zero OR number_named OR repeated) AS plotted
FROM f
