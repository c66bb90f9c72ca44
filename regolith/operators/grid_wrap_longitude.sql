-- longitudes re-keyed to -180..180
SELECT member, variable, year, month, lat, ((lon + 180.0) % 360.0 + 360.0) % 360.0 - 180.0 AS lon_wrapped, level, value FROM climate_cells
