-- least-squares sine over the year, from sums over all values of a cell
WITH v AS (SELECT member, variable, level, lat, lon, month,
        CASE variable WHEN 'TS' THEN value - 273.15 WHEN 'PRECT' THEN value * 86400.0 * 365.0 * 1000.0 WHEN 'QFLX' THEN value * 86400.0 * 365.0
            WHEN 'QRUNOFF' THEN greatest(value * 86400.0 * 30.0, CASE WHEN value >= 0 THEN 0.0 ELSE 1e-8 END)
            WHEN 'H2OSOI' THEN greatest(value * 1000.0, CASE WHEN value >= 0 THEN 0.0 ELSE 1e-8 END) END AS y,
        2 * pi() / 365 * (dayofyear(make_date(2001, month, 1)) + dayofmonth(last_day(make_date(2001, month, 1))) / 2.0 - 0.5) AS w
    FROM climate_cells WHERE year IS NOT NULL AND value IS NOT NULL AND variable IN ('TS', 'PRECT', 'QFLX', 'QRUNOFF', 'H2OSOI')),
m AS (SELECT *, avg(y) OVER k AS my, avg(sin(w)) OVER k AS ms, avg(cos(w)) OVER k AS mc FROM v WINDOW k AS (PARTITION BY member, variable, level, lat, lon)),
s AS (SELECT member, variable, level, lat, lon, count(*) AS n, count(DISTINCT month) AS months, max(abs(y)) AS big, any_value(my) AS my, any_value(ms) AS ms,
        any_value(mc) AS mc, sum((sin(w) - ms) * (sin(w) - ms)) AS ss, sum((cos(w) - mc) * (cos(w) - mc)) AS cc, sum((sin(w) - ms) * (cos(w) - mc)) AS sc,
        sum((sin(w) - ms) * (y - my)) AS sy, sum((cos(w) - mc) * (y - my)) AS cy FROM m GROUP BY ALL),
f AS (SELECT *, CASE WHEN months >= 3 THEN (sy * cc - cy * sc) / (ss * cc - sc * sc) END AS a,
        CASE WHEN months >= 3 THEN (cy * ss - sy * sc) / (ss * cc - sc * sc) END AS b FROM s),
e AS (SELECT v.member, v.variable, v.level, v.lat, v.lon, sqrt(avg(pow(y - my - a * (sin(w) - f.ms) - b * (cos(w) - f.mc), 2))) AS rmse
      FROM (SELECT member, variable, level, lat, lon, y, w FROM v) v JOIN f ON v.member = f.member AND v.variable = f.variable
        AND v.level IS NOT DISTINCT FROM f.level AND v.lat = f.lat AND v.lon = f.lon GROUP BY ALL)
SELECT f.member, f.variable, f.level, f.lat, f.lon, n, my - a * ms - b * mc AS mean,
       CASE WHEN sqrt(a * a + b * b) < big * 1e-9 THEN 0.0 ELSE sqrt(a * a + b * b) END AS amplitude,
       CASE WHEN sqrt(a * a + b * b) >= big * 1e-9 AND sqrt(a * a + b * b) > 0 THEN (atan2(-b, a) * 365 / (2 * pi()) + 365) % 365 END AS phase_day,
       CASE WHEN rmse < big * 1e-9 THEN 0.0 ELSE rmse END AS rmse
FROM f JOIN e ON e.member = f.member AND e.variable = f.variable AND e.level IS NOT DISTINCT FROM f.level AND e.lat = f.lat AND e.lon = f.lon
