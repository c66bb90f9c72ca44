-- atmosphere variables and static land fields side by side
WITH w AS (SELECT member, year, month, lat, lon, max(CASE WHEN variable = 'TS' THEN value END) AS ts,
             max(CASE WHEN variable = 'PRECT' THEN value END) AS prect, max(CASE WHEN variable = 'QFLX' THEN value END) AS qflx
           FROM climate_cells WHERE year IS NOT NULL AND realm = 'atm' GROUP BY ALL),
s AS (SELECT lat, lon, max(CASE WHEN variable = 'landfrac' THEN value END) AS landfrac, max(CASE WHEN variable = 'area' THEN value END) AS area
      FROM climate_cells WHERE year IS NULL AND variable IN ('landfrac', 'area') GROUP BY ALL)
SELECT w.member, w.year, w.month, w.lat, w.lon, ts, prect, qflx, landfrac, area FROM w LEFT JOIN s USING (lat, lon)
