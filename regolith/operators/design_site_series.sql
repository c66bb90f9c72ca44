-- rate ladder crossed with the sites
SELECT CAST(r.i * (SELECT count(*) FROM sites) + s.i + 1 AS BIGINT) AS row_no, s.site, r.v AS rate_t_ha, round(r.v * 100.0, 2) AS dustrate,
       'bas_' || s.site || '_app-' || replace(printf('%.1f', r.v), '.', 'p') AS newrun_id, s.cec, s.tph
FROM (SELECT site, cec, tph, row_number() OVER (ORDER BY site) - 1 AS i FROM sites) s,
     (VALUES (0, 1.0::DOUBLE), (1, 5.0::DOUBLE), (2, 10.0::DOUBLE), (3, 40.0::DOUBLE)) r(i, v)
