-- months that a cell lacks or that several pieces hold, found by listing every expected month
WITH r AS (SELECT *, year * 12 + month - 1 AS m FROM climate_pieces WHERE month BETWEEN 1 AND 12),
e AS (SELECT member, variable, lat, lon, unnest(range(a, b + 1)) AS m
      FROM (SELECT DISTINCT member, lat, lon FROM r) JOIN (SELECT DISTINCT member, variable FROM r) USING (member)
      JOIN (SELECT member, min(m) AS a, max(m) AS b FROM r GROUP BY member) USING (member)),
p AS (SELECT member, variable, lat, lon, m, count(DISTINCT piece) AS n, count(DISTINCT coalesce(CAST(value AS VARCHAR), 'none')) > 1 AS differ
      FROM r GROUP BY ALL),
f AS (SELECT e.*, CASE WHEN n IS NULL THEN 'missing' ELSE 'double' END AS kind, differ
      FROM e LEFT JOIN p USING (member, variable, lat, lon, m) WHERE n IS NULL OR n > 1),
g AS (SELECT *, m - row_number() OVER (PARTITION BY member, variable, lat, lon, kind ORDER BY m) AS island FROM f)
SELECT member, variable, lat, lon, kind, CAST(min(m) // 12 AS INT) AS first_year, CAST(min(m) % 12 + 1 AS INT) AS first_month,
       CAST(max(m) // 12 AS INT) AS last_year, CAST(max(m) % 12 + 1 AS INT) AS last_month, count(*) AS n_months,
       CASE WHEN kind = 'double' THEN bool_or(differ) END AS conflict
FROM g GROUP BY member, variable, lat, lon, kind, island
