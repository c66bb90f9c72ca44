-- model time of every monthly grid value
SELECT member, variable, level, lat, lon, year, month, ((year - 1990) * 12 + month - 1) * 40.0 / 479.0 AS time_yr
FROM climate_cells WHERE year IS NOT NULL
