-- climatological forcing per site: nearest cell, soil layer nearest 0.2 m, monthly means 2000-2020 tiled 100 years
WITH la AS (SELECT DISTINCT lat AS v FROM climate_cells), lo AS (SELECT DISTINCT ((lon + 180.0) % 360.0 + 360.0) % 360.0 - 180.0 AS v FROM climate_cells),
c AS (SELECT s.site, (SELECT arg_min(v, (abs(v - s.lat), -v)) FROM la) AS cell_lat,
             (SELECT arg_min(v, (abs(v - s.lon), -v)) FROM lo) AS cell_lon FROM sites s),
lv AS (SELECT member, arg_min(level, (abs(level_depth - 0.2), level_depth)) AS lvl FROM climate_cells
       WHERE variable = 'H2OSOI' AND level_depth IS NOT NULL GROUP BY member),
g AS (SELECT cc.member, CASE variable WHEN 'TS' THEN 'T_temp' WHEN 'QRUNOFF' THEN 'q_temp' ELSE 'Wet_temp' END AS fvar,
             year, month, lat, ((lon + 180.0) % 360.0 + 360.0) % 360.0 - 180.0 AS wlon, CASE variable WHEN 'TS' THEN value - 273.15 WHEN 'QRUNOFF' THEN CASE WHEN value * 86400.0 * 30.0 >= 0 THEN value * 86400.0 * 30.0 ELSE 1e-8 END WHEN 'H2OSOI' THEN CASE WHEN value * 1000.0 >= 0 THEN value * 1000.0 ELSE 1e-8 END END AS value
      FROM climate_cells cc LEFT JOIN lv ON lv.member = cc.member
      WHERE variable IN ('TS', 'QRUNOFF') OR (variable = 'H2OSOI' AND level = lv.lvl)),
m AS (SELECT c.site, g.fvar AS variable, g.month, avg(CASE WHEN g.year BETWEEN 2000 AND 2020 THEN g.value END) AS mean FROM c JOIN g ON g.lat = c.cell_lat AND g.wlon = c.cell_lon
      GROUP BY ALL),
k AS (SELECT DISTINCT m.site, v.variable FROM m, (VALUES ('T_temp'), ('q_temp'), ('Wet_temp')) v(variable))
SELECT k.site, k.variable, CAST(s.step AS BIGINT) AS step, s.step * 100.0 / 1199.0 AS time_yr, m.mean AS value
FROM k, range(0, 1200) s(step) LEFT JOIN m ON m.site = k.site AND m.variable = k.variable AND m.month = s.step % 12 + 1
