-- every site with every rate and grain size
SELECT CAST((s.i * 6 + r.i * 2 + d.i + 1) AS BIGINT) AS row_no, s.site, r.v AS dustrate, CAST(d.v AS BIGINT) AS dustrad,
       'gbas' AS dustsp, 15.0::DOUBLE AS duration, s.cec
FROM (SELECT site, cec, row_number() OVER (ORDER BY site) - 1 AS i FROM sites) s,
     (VALUES (0, 100.0::DOUBLE), (1, 500.0::DOUBLE), (2, 1000.0::DOUBLE)) r(i, v), (VALUES (0, 10), (1, 100)) d(i, v)
