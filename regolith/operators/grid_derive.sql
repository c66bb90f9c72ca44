-- grid values in forcing units
SELECT member, variable, year, month, lat, lon, level, CASE variable WHEN 'TS' THEN value - 273.15 WHEN 'PRECT' THEN value * 86400.0 * 365.0 * 1000.0 WHEN 'QFLX' THEN value * 86400.0 * 365.0 WHEN 'QRUNOFF' THEN CASE WHEN value * 86400.0 * 30.0 >= 0 THEN value * 86400.0 * 30.0 ELSE 1e-8 END WHEN 'H2OSOI' THEN CASE WHEN value * 1000.0 >= 0 THEN value * 1000.0 ELSE 1e-8 END END AS value FROM climate_cells
    WHERE year IS NOT NULL AND variable IN ('TS', 'PRECT', 'QFLX', 'QRUNOFF', 'H2OSOI')
