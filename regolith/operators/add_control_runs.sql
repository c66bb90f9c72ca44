-- one zero-dust control per site, first among its rows
WITH d AS (SELECT CAST((s.i * 6 + r.i * 2 + g.i + 1) AS BIGINT) AS row_no, s.i, s.site, r.v AS dustrate, CAST(g.v AS BIGINT) AS dustrad
           FROM (SELECT site, row_number() OVER (ORDER BY site) - 1 AS i FROM sites) s,
                (VALUES (0, 100.0::DOUBLE), (1, 500.0::DOUBLE), (2, 1000.0::DOUBLE)) r(i, v), (VALUES (0, 10), (1, 100)) g(i, v)),
u AS (SELECT row_no, 1 AS o, site, dustrate, dustrad, false AS is_control FROM d
      UNION ALL SELECT row_no, 0 AS o, site, 0.0 AS dustrate, dustrad, true AS is_control FROM d WHERE row_no = i * 6 + 1)
SELECT CAST(row_number() OVER (ORDER BY row_no, o) AS BIGINT) AS row_no, site, dustrate, dustrad, is_control FROM u
