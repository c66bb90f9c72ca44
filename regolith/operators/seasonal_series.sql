-- synthetic seasonal soil moisture per site
SELECT site, CAST(g.step AS BIGINT) AS step, g.step / 12.0 AS time_yr,
       soilmoisture * 1000.0 + 0.3 * soilmoisture * 1000.0 * sin(2 * pi() * ((((g.step / 12.0) % 1.0) * 365.0) - 0.0) / 365.0) AS value
FROM sites, range(0, 120) g(step)
