-- CDR from the carbonate-species files: dif of co2g, adv of DIC, matched on run, flux type and time
WITH l AS (SELECT DISTINCT ON (run_dir, file_name, row_no) run_dir, file_name, row_no, time, terms,
        CASE WHEN starts_with(file_name, 'int_') THEN 'int_flx' ELSE 'flx' END AS flx_type, regexp_extract(file_name, '^(int_)?([^-]+)-(.+)\.txt$', 3) AS species
    FROM flux_rows WHERE regexp_matches(file_name, '^(int_)?([^-]+)-(.+)\.txt$') AND (ends_with(run_dir, '_lab') OR ends_with(run_dir, '_field') OR contains(run_dir, '_lab_tau') OR contains(run_dir, '_field_tau')) AND (file_name IN ('flx_co2sp-co2g.txt', 'int_flx_co2sp-co2g.txt', 'flx_co2sp-DIC.txt', 'int_flx_co2sp-DIC.txt'))),
dif AS (SELECT run_dir, flx_type, time, arg_min(d, row_no) AS d_dif FROM (
        SELECT *, terms['dif'] - max(terms['dif']) OVER (PARTITION BY run_dir, flx_type) AS d FROM l WHERE species = 'co2g') GROUP BY ALL),
adv AS (SELECT run_dir, flx_type, time, arg_min(d, row_no) AS d_adv FROM (
        SELECT *, terms['adv'] - min(terms['adv']) OVER (PARTITION BY run_dir, flx_type) AS d FROM l WHERE species = 'DIC') GROUP BY ALL),
j AS (SELECT coalesce(dif.run_dir, adv.run_dir) AS run_dir, coalesce(dif.flx_type, adv.flx_type) AS flx_type,
        coalesce(dif.time, adv.time) AS time, d_dif, d_adv
      FROM dif FULL OUTER JOIN adv ON dif.run_dir = adv.run_dir AND dif.flx_type = adv.flx_type AND dif.time = adv.time),
c AS (SELECT *, CASE WHEN CASE WHEN regexp_extract(run_dir, '^(.+)_([^_]+)_(field|lab)_tau([0-9]+(p[0-9]+)?)$', 2) <> '' THEN regexp_extract(run_dir, '^(.+)_([^_]+)_(field|lab)_tau([0-9]+(p[0-9]+)?)$', 2) WHEN regexp_extract(run_dir, '^(.+)_([^_]+)_startyear-([0-9]+(p[0-9]+)?)_iter-([0-9]+)_(field|lab)$', 2) <> '' THEN regexp_extract(run_dir, '^(.+)_([^_]+)_startyear-([0-9]+(p[0-9]+)?)_iter-([0-9]+)_(field|lab)$', 2) END = 'cc' THEN 0.5 ELSE 1.0 END AS half,
        CASE WHEN flx_type = 'int_flx' THEN time ELSE 1.0 END AS tf FROM j)
SELECT run_dir, flx_type, time,
       (-d_dif + d_adv * (1.0 - 0.0)) * half * (CAST(44.01 AS DOUBLE) * CAST(0.01 AS DOUBLE)) * tf AS cdr,
       d_adv * (1.0 - 0.0) * half * (CAST(44.01 AS DOUBLE) * CAST(0.01 AS DOUBLE)) * tf AS cdr_adv
FROM c
