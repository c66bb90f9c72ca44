-- soil layer nearest 0.2 m per member
SELECT member, arg_min(level, (abs(level_depth - 0.2), level_depth)) AS level,
       arg_min(level_depth, (abs(level_depth - 0.2), level_depth)) AS level_depth, min(abs(level_depth - 0.2)) AS distance
FROM climate_cells WHERE variable = 'H2OSOI' AND level_depth IS NOT NULL GROUP BY member
