-- forcing from each segment start, with time from that start
SELECT scenario, site, variable, t0, step, time_yr - t0 AS time_yr, value
FROM forcing_rows, (VALUES (0.0), (5.0), (10.0)) s(t0) WHERE time_yr >= t0
