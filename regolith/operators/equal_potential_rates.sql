-- rates giving 1, 5 and 10 t CO2/ha of potential
WITH o AS (SELECT DISTINCT ON (rock, oxide) * FROM rock_oxides),
g AS (SELECT rock, sum(cation_fraction / cations_per_oxide * oxide_mass) AS molar_mass,
        sum(CASE WHEN cation IN ('ca', 'mg', 'na', 'k') THEN cation_fraction * charge ELSE 0.0 END) AS q,
        bool_or(ends_with(oxide, 'CO3')) AS is_carbonate FROM o GROUP BY rock),
p AS (SELECT rock, CASE WHEN molar_mass <> 0 THEN 44.009 * q / molar_mass / CASE WHEN is_carbonate THEN 2.0 ELSE 1.0 END END AS potential FROM g)
SELECT rock, t.target, CASE WHEN potential <> 0 THEN round_even(t.target / potential, 4) END AS rate_t_ha,
       CASE WHEN potential <> 0 THEN round_even(t.target / potential, 4) * 100.0 END AS rate_g_m2
FROM p, (VALUES (1.0::DOUBLE), (5.0::DOUBLE), (10.0::DOUBLE)) t(target)
