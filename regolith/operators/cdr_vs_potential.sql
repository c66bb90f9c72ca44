-- cumulative CDR at each run's end and the theoretical maximum rate
WITH l AS (SELECT DISTINCT ON (run_dir, file_name, row_no) run_dir, file_name, row_no, time, terms,
        CASE WHEN starts_with(file_name, 'int_') THEN 'int_flx' ELSE 'flx' END AS flx_type, regexp_extract(file_name, '^(int_)?([^-]+)-(.+)\.txt$', 2) AS family, regexp_extract(file_name, '^(int_)?([^-]+)-(.+)\.txt$', 3) AS species
    FROM flux_rows WHERE regexp_matches(file_name, '^(int_)?([^-]+)-(.+)\.txt$') AND (ends_with(run_dir, '_lab') OR ends_with(run_dir, '_field') OR contains(run_dir, '_lab_tau') OR contains(run_dir, '_field_tau')) AND (file_name IN ('flx_gas-pco2.txt', 'int_flx_gas-pco2.txt'))),
b AS (SELECT run_dir, flx_type, max(terms['dif']) AS bd, min(terms['adv']) AS ba FROM l GROUP BY ALL),
c AS (SELECT l.*, terms['dif'] - b.bd AS d_dif, terms['adv'] - b.ba AS d_adv,
        CASE WHEN CASE WHEN regexp_extract(l.run_dir, '^(.+)_([^_]+)_(field|lab)_tau([0-9]+(p[0-9]+)?)$', 2) <> '' THEN regexp_extract(l.run_dir, '^(.+)_([^_]+)_(field|lab)_tau([0-9]+(p[0-9]+)?)$', 2) WHEN regexp_extract(l.run_dir, '^(.+)_([^_]+)_startyear-([0-9]+(p[0-9]+)?)_iter-([0-9]+)_(field|lab)$', 2) <> '' THEN regexp_extract(l.run_dir, '^(.+)_([^_]+)_startyear-([0-9]+(p[0-9]+)?)_iter-([0-9]+)_(field|lab)$', 2) END = 'cc' THEN 0.5 ELSE 1.0 END AS half
      FROM l JOIN b USING (run_dir, flx_type)),
e AS (SELECT run_dir, flx_type, row_no, time,
        (-d_dif + d_adv * (1.0 - 0.0)) * half * (CAST(44.01 AS DOUBLE) * CAST(0.01 AS DOUBLE)) AS m_cdr, d_adv * (1.0 - 0.0) * half * (CAST(44.01 AS DOUBLE) * CAST(0.01 AS DOUBLE)) AS m_cdr_adv FROM c),
last AS (SELECT run_dir, arg_max({'time': time, 'cdr': m_cdr * time, 'adv': m_cdr_adv * time}, (time, row_no)) AS x
         FROM e WHERE flx_type = 'int_flx' GROUP BY run_dir),
mc AS (SELECT batch, row_no, nullif(regexp_replace(regexp_replace(newrun_id, '^\s+|\s+$', '', 'g'), '^''(.*)''$', '\1'), 'NA') AS newrun_id, dustrate, dustrate_2nd FROM run_manifest),
mb AS (SELECT newrun_id, arg_min(dustrate, row_no) AS dustrate, arg_min(dustrate_2nd, row_no) AS dustrate_2nd
       FROM (SELECT * FROM mc QUALIFY row_number() OVER (PARTITION BY newrun_id ORDER BY row_no, batch) = 1) GROUP BY newrun_id)
SELECT last.run_dir, x.time AS time, x.cdr AS cdr_total, x.adv AS cdr_exported, mb.dustrate / 100.0 AS rate_t_ha_yr,
       mb.dustrate / 100.0 * CASE WHEN CASE WHEN regexp_extract(last.run_dir, '^(.+)_([^_]+)_(field|lab)_tau([0-9]+(p[0-9]+)?)$', 2) <> '' THEN regexp_extract(last.run_dir, '^(.+)_([^_]+)_(field|lab)_tau([0-9]+(p[0-9]+)?)$', 2) WHEN regexp_extract(last.run_dir, '^(.+)_([^_]+)_startyear-([0-9]+(p[0-9]+)?)_iter-([0-9]+)_(field|lab)$', 2) <> '' THEN regexp_extract(last.run_dir, '^(.+)_([^_]+)_startyear-([0-9]+(p[0-9]+)?)_iter-([0-9]+)_(field|lab)$', 2) END = 'cc' THEN 0.6 ELSE 0.3 END AS cdr_max_rate
FROM last LEFT JOIN mb ON mb.newrun_id = CASE WHEN regexp_matches(last.run_dir, '^(.+)_([^_]+)_(field|lab)_tau([0-9]+(p[0-9]+)?)$') THEN regexp_extract(last.run_dir, '^(.+)_([^_]+)_(field|lab)_tau([0-9]+(p[0-9]+)?)$', 1) WHEN regexp_matches(last.run_dir, '^(.+)_([^_]+)_startyear-([0-9]+(p[0-9]+)?)_iter-([0-9]+)_(field|lab)$') THEN regexp_extract(last.run_dir, '^(.+)_([^_]+)_startyear-([0-9]+(p[0-9]+)?)_iter-([0-9]+)_(field|lab)$', 1) END
