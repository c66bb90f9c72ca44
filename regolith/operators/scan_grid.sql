-- chosen variables and static fields of the grid
SELECT member, variable, year, month, lat, lon, level, value FROM climate_cells
WHERE (variable IN ('TS', 'QRUNOFF', 'H2OSOI') AND year BETWEEN 1990 AND 2029) OR variable IN ('landfrac', 'area')
