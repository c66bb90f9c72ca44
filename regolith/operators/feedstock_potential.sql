-- molar mass and CO2 potential of each rock
WITH o AS (SELECT DISTINCT ON (rock, oxide) * FROM rock_oxides),
g AS (SELECT rock, sum(cation_fraction / cations_per_oxide * oxide_mass) AS molar_mass,
        sum(CASE WHEN cation IN ('ca', 'mg', 'na', 'k') THEN cation_fraction * charge ELSE 0.0 END) AS q,
        bool_or(ends_with(oxide, 'CO3')) AS is_carbonate FROM o GROUP BY rock)
SELECT rock, molar_mass, CASE WHEN molar_mass <> 0 THEN 44.009 * q / molar_mass / CASE WHEN is_carbonate THEN 2.0 ELSE 1.0 END END AS potential, is_carbonate FROM g
