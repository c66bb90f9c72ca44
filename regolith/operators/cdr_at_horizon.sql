-- mean annual CDR by horizon, interpolated on cumulative removal
WITH l AS (SELECT DISTINCT ON (run_dir, file_name, row_no) run_dir, file_name, row_no, time, terms,
        CASE WHEN starts_with(file_name, 'int_') THEN 'int_flx' ELSE 'flx' END AS flx_type, regexp_extract(file_name, '^(int_)?([^-]+)-(.+)\.txt$', 2) AS family, regexp_extract(file_name, '^(int_)?([^-]+)-(.+)\.txt$', 3) AS species
    FROM flux_rows WHERE regexp_matches(file_name, '^(int_)?([^-]+)-(.+)\.txt$') AND (ends_with(run_dir, '_lab') OR ends_with(run_dir, '_field') OR contains(run_dir, '_lab_tau') OR contains(run_dir, '_field_tau')) AND (file_name IN ('flx_gas-pco2.txt', 'int_flx_gas-pco2.txt'))),
b AS (SELECT run_dir, flx_type, max(terms['dif']) AS bd, min(terms['adv']) AS ba FROM l GROUP BY ALL),
c AS (SELECT l.*, terms['dif'] - b.bd AS d_dif, terms['adv'] - b.ba AS d_adv,
        CASE WHEN CASE WHEN regexp_extract(l.run_dir, '^(.+)_([^_]+)_(field|lab)_tau([0-9]+(p[0-9]+)?)$', 2) <> '' THEN regexp_extract(l.run_dir, '^(.+)_([^_]+)_(field|lab)_tau([0-9]+(p[0-9]+)?)$', 2) WHEN regexp_extract(l.run_dir, '^(.+)_([^_]+)_startyear-([0-9]+(p[0-9]+)?)_iter-([0-9]+)_(field|lab)$', 2) <> '' THEN regexp_extract(l.run_dir, '^(.+)_([^_]+)_startyear-([0-9]+(p[0-9]+)?)_iter-([0-9]+)_(field|lab)$', 2) END = 'cc' THEN 0.5 ELSE 1.0 END AS half
      FROM l JOIN b USING (run_dir, flx_type)),
e AS (SELECT run_dir, flx_type, row_no, time,
        (-d_dif + d_adv * (1.0 - 0.0)) * half * (CAST(44.01 AS DOUBLE) * CAST(0.01 AS DOUBLE)) AS m_cdr, d_adv * (1.0 - 0.0) * half * (CAST(44.01 AS DOUBLE) * CAST(0.01 AS DOUBLE)) AS m_cdr_adv FROM c),
p AS (SELECT run_dir, time, arg_min(m_cdr, row_no) AS m FROM e WHERE flx_type = 'int_flx' GROUP BY run_dir, time),
q AS (SELECT run_dir, time, m * time AS total FROM p WHERE m IS NOT NULL),
h AS (SELECT run_dir, horizon FROM (SELECT DISTINCT run_dir FROM p), (VALUES (1.0), (5.0), (10.0), (15.0)) t(horizon)),
nb AS (SELECT h.run_dir, h.horizon,
         (SELECT max_by({'t': time, 'v': total}, time) FROM q WHERE q.run_dir = h.run_dir AND q.time <= h.horizon) AS lo,
         (SELECT min_by({'t': time, 'v': total}, time) FROM q WHERE q.run_dir = h.run_dir AND q.time >= h.horizon) AS hi,
         (SELECT min_by(total, time) FROM q WHERE q.run_dir = h.run_dir) AS first_v,
         (SELECT max_by(total, time) FROM q WHERE q.run_dir = h.run_dir) AS last_v
       FROM h)
SELECT run_dir, CAST(horizon AS DOUBLE) AS horizon,
       (CASE WHEN lo IS NULL THEN first_v WHEN hi IS NULL THEN last_v WHEN hi.t = lo.t THEN lo.v
             ELSE lo.v + (hi.v - lo.v) * (horizon - lo.t) / (hi.t - lo.t) END) / horizon AS cdr_mean
FROM nb
