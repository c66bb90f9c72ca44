-- the cell with data nearest to each site, by comparing every site with every cell
WITH c AS (SELECT lat AS cell_lat, (lon + 180.0) % 360.0 - 180.0 AS cell_lon FROM climate_cells
           WHERE variable IN ('TS', 'QRUNOFF', 'H2OSOI') AND year IS NOT NULL AND value IS NOT NULL
           GROUP BY ALL HAVING count(DISTINCT variable) = 3),
d AS (SELECT site, cell_lat, cell_lon, 2 * 6371.0 * asin(least(1.0, sqrt(pow(sin(radians(cell_lat - lat) / 2), 2)
          + cos(radians(lat)) * cos(radians(cell_lat)) * pow(sin(radians(cell_lon - lon) / 2), 2)))) AS km FROM sites, c),
b AS (SELECT *, min(km) OVER (PARTITION BY site) AS least_km FROM d),
n AS (SELECT site, arg_min((cell_lat, cell_lon, km), (cell_lat, cell_lon)) AS p FROM b WHERE km < least_km + 1e-6 GROUP BY site)
SELECT site, p[1] AS cell_lat, p[2] AS cell_lon, p[3] AS distance_km FROM sites LEFT JOIN n USING (site)
