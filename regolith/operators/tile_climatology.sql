-- monthly means of transient series repeated for 100 years
WITH f AS (SELECT * FROM forcing_rows WHERE ends_with(scenario, '1990-2020')),
m AS (SELECT scenario, site, variable, step % 12 + 1 AS month, avg(value) AS mean FROM f GROUP BY ALL),
k AS (SELECT DISTINCT scenario, site, variable FROM f),
s AS (SELECT k.*, CAST(g.step AS BIGINT) AS step FROM k, range(0, 1200) g(step))
SELECT s.scenario, s.site, s.variable, s.step, s.step * 100.0 / 1199.0 AS time_yr, m.mean AS value
FROM s LEFT JOIN m ON m.scenario = s.scenario AND m.site = s.site AND m.variable = s.variable AND m.month = s.step % 12 + 1
