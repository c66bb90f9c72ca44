-- nearest grid latitude and longitude per site, each axis on its own
WITH la AS (SELECT DISTINCT lat AS v FROM climate_cells), lo AS (SELECT DISTINCT ((lon + 180.0) % 360.0 + 360.0) % 360.0 - 180.0 AS v FROM climate_cells),
pairs AS (SELECT DISTINCT lat AS cell_lat, ((lon + 180.0) % 360.0 + 360.0) % 360.0 - 180.0 AS cell_lon FROM climate_cells),
c AS (SELECT s.site,
        (SELECT arg_min(v, (abs(v - s.lat), -v)) FROM la) AS cell_lat,
        (SELECT arg_min(v, (abs(v - s.lon), -v)) FROM lo) AS cell_lon FROM sites s)
SELECT c.site, c.cell_lat, c.cell_lon, EXISTS (SELECT 1 FROM pairs p WHERE p.cell_lat = c.cell_lat AND p.cell_lon = c.cell_lon) AS has_cell
FROM c
