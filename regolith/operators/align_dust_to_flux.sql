-- cumulative dust interpolated on the rock flux times
WITH mc AS (SELECT batch, row_no, nullif(regexp_replace(regexp_replace(newrun_id, '^\s+|\s+$', '', 'g'), '^''(.*)''$', '\1'), 'NA') AS newrun_id, dustrate, dustrate_2nd FROM run_manifest),
mb AS (SELECT newrun_id, arg_min(dustrate, row_no) AS dustrate, arg_min(dustrate_2nd, row_no) AS dustrate_2nd
       FROM (SELECT * FROM mc QUALIFY row_number() OVER (PARTITION BY newrun_id ORDER BY row_no, batch) = 1) GROUP BY newrun_id),
d AS (SELECT run_dir, row_no, time, coalesce(relative, 0.0) AS rel, CASE WHEN regexp_matches(run_dir, '^(.+)_([^_]+)_(field|lab)_tau([0-9]+(p[0-9]+)?)$') THEN regexp_extract(run_dir, '^(.+)_([^_]+)_(field|lab)_tau([0-9]+(p[0-9]+)?)$', 1) WHEN regexp_matches(run_dir, '^(.+)_([^_]+)_startyear-([0-9]+(p[0-9]+)?)_iter-([0-9]+)_(field|lab)$') THEN regexp_extract(run_dir, '^(.+)_([^_]+)_startyear-([0-9]+(p[0-9]+)?)_iter-([0-9]+)_(field|lab)$', 1) END AS base FROM dust_series),
d2 AS (SELECT *, lag(time) OVER w AS pt, lag(rel) OVER w AS pr FROM d WINDOW w AS (PARTITION BY run_dir ORDER BY time, row_no)),
d3 AS (SELECT *, sum(CASE WHEN pt IS NULL THEN 0.0 ELSE (rel + pr) / 2.0 * (time - pt) END)
                   OVER (PARTITION BY run_dir ORDER BY time, row_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ir FROM d2),
da AS (SELECT d3.run_dir, d3.row_no, d3.time, rel * mb.dustrate AS dust1_g_m2_yr, rel * mb.dustrate_2nd AS dust2_g_m2_yr,
              ir * mb.dustrate AS int_dust1_g_m2, ir * mb.dustrate_2nd AS int_dust2_g_m2
       FROM d3 LEFT JOIN mb ON mb.newrun_id = d3.base),
p AS (SELECT run_dir, time, arg_min(int_dust1_g_m2, row_no) AS y FROM da GROUP BY run_dir, time),
t AS (SELECT DISTINCT run_dir, time FROM flux_rows WHERE regexp_matches(file_name, '^int_flx_sld-.+\.txt$') AND (ends_with(run_dir, '_lab') OR ends_with(run_dir, '_field') OR contains(run_dir, '_lab_tau') OR contains(run_dir, '_field_tau'))
      AND run_dir IN (SELECT run_dir FROM p)),
nb AS (SELECT t.run_dir, t.time,
         (SELECT max_by({'t': p.time, 'v': p.y}, p.time) FROM p WHERE p.run_dir = t.run_dir AND p.time <= t.time) AS lo,
         (SELECT min_by({'t': p.time, 'v': p.y}, p.time) FROM p WHERE p.run_dir = t.run_dir AND p.time >= t.time) AS hi
       FROM t)
SELECT run_dir, time, (CASE WHEN lo IS NULL THEN NULL WHEN hi IS NULL THEN lo.v WHEN hi.t = lo.t THEN lo.v
                            ELSE lo.v + (hi.v - lo.v) * (time - lo.t) / (hi.t - lo.t) END) / 100.0 AS int_dust_t_ha
FROM nb
